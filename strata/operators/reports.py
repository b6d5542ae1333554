"""Report preparation: dated series, state gaps and map shades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Value ranges of the state map shades: (output column, input column, vmin, vmax).
SHADE_RANGES = (
    ("shade_pos", "pos_percent", 0.32, 0.39),
    ("shade_neg", "neg_percent", 0.90, 0.94),
    ("shade_gap", "difference", 0.49, 0.59),
)


def sentiment_time_series(by_day: DataFrame, exclude=("2018-12-31",)) -> DataFrame:
    """Daily shares as dates, without the excluded days and the null day."""
    return (by_day.where(F.col("date").isNotNull() & ~F.col("date").isin(list(exclude)))
            .select(F.to_date("date", "yyyy-MM-dd").alias("date"), "pos_percent", "neg_percent"))


def state_sentiment_gap(by_state: DataFrame) -> DataFrame:
    """Adds ``difference = neg_percent - pos_percent``."""
    return by_state.select("state", "pos_percent", "neg_percent",
                           (F.col("neg_percent") - F.col("pos_percent")).alias("difference"))


def shade(x: Column, vmin: float, vmax: float) -> Column:
    """``1 - sqrt((x - vmin) / (vmax - vmin))``; null below ``vmin``, negative above ``vmax``."""
    return F.when(x >= F.lit(vmin), F.lit(1.0) - F.sqrt((x - F.lit(vmin)) / F.lit(vmax - vmin)))


def state_shade(gap: DataFrame, ranges=SHADE_RANGES, skip=("District of Columbia",)) -> DataFrame:
    return gap.where(~F.col("state").isin(list(skip))).select(
        "state", *[shade(F.col(src), lo, hi).alias(out) for out, src, lo, hi in ranges])
