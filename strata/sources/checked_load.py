"""Loading a table under declared rules, with the rows that break one set aside."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.stages import StageStore


@dataclass(frozen=True)
class Rules:
    """``key`` is unique and not null; lengths are in code points; ``references`` name columns
    that are null or hold a value of the same column of another, loaded table."""
    key: str
    max_length: dict[str, int] = field(default_factory=dict)
    references: tuple[str, ...] = ()


def with_faults(df: DataFrame, rules: Rules, loaded: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add ``faults``, the columns of a row that break a rule.

    Every row of a repeated key is at fault, as none of them is the right one by any rule.
    ``loaded`` has the table that each reference points to.
    """
    repeated = df.groupBy(rules.key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    broken = {rules.key: F.col(rules.key).isNull() | F.col("_rows").isNotNull()}
    checked = df.join(repeated, rules.key, "left")
    for name in rules.references:
        known = loaded[name].select(name).distinct().withColumn(f"_known_{name}", F.lit(True))
        checked = checked.join(known, name, "left")
        broken[name] = F.col(name).isNotNull() & F.col(f"_known_{name}").isNull()
    for name, limit in rules.max_length.items():
        too_long = F.coalesce(F.char_length(name) > limit, F.lit(False))
        broken[name] = broken[name] | too_long if name in broken else too_long
    faults = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in broken.items()]))
    return checked.select(*df.columns, faults.alias("faults"))


def checked_load(store: StageStore, name: str, version: str, df: DataFrame, rules: Rules,
                 loaded: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the rows that keep ``rules`` as table ``name`` and the others, with their faults, beside it.

    Loading the same ``version`` again finds both tables finished and changes neither.
    """
    checked = with_faults(df, rules, loaded)
    accepted = store.table(name, version, lambda: checked.where(F.size("faults") == 0).drop("faults"))
    rejected = store.table(f"{name}_rejected", version, lambda: checked.where(F.size("faults") > 0))
    return accepted, rejected
