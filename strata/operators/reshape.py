"""Long-to-wide reshaping of key-value rows."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.constants import CULTURE_TAGS


def tag_pivot(keyvalues: DataFrame, tags=CULTURE_TAGS, key_col: str = "company",
              value_col: str = "value") -> DataFrame:
    """One row per key with a count of each listed tag value.

    All counts come from one grouped aggregation (partially aggregated per task),
    so the set of values never becomes part of the plan's partitioning and
    unlisted values cost nothing.  Matching is exact; keys with only unlisted or
    null values keep a row of zeros.
    """
    names = [name for name, _ in tags]
    if len(set(names)) != len(names):
        raise ValueError("tag columns must have distinct names")
    counts = [F.count_if(F.col(value_col) == F.lit(value)).alias(name) for name, value in tags]
    return keyvalues.groupBy(key_col).agg(*counts)


def common_tag_sets(keyvalues: DataFrame, least_percent: int = 5, least: int = 2, key_col: str = "company",
                    value_col: str = "value") -> DataFrame:
    """``tags, n_tags, n_companies`` for every set of two or more tags that enough companies share.

    Enough are ``least_percent`` percent of all companies, those without tags included, and at
    least ``least``.  Tags count as stored, once for each company, and are joined by commas in
    code-point order.

    Sets are grown from common ones only, in the conditional trees of FP-growth, which deals the
    companies out by tag.  So no set below the threshold is ever counted.
    """
    tags = keyvalues.groupBy(key_col).agg(F.collect_set(value_col).alias("items"))
    total, tagged = tags.agg(F.count(key_col), F.count_if((F.size("items") > 0) & F.col(key_col).isNotNull())).first()
    needed = max(least, -(-total * least_percent // 100))
    # The share is rounded up to whole companies again, so half a company less is safe.
    share = min((needed - 0.5) / max(tagged, 1), 1.0)
    model = FPGrowth(itemsCol="items", minSupport=share).fit(tags.where(F.col(key_col).isNotNull() & (F.size("items") > 0)).select("items"))
    return model.freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= needed)).select(
        F.array_join(F.array_sort("items"), ",").alias("tags"), F.size("items").alias("n_tags"), F.col("freq").alias("n_companies"))
