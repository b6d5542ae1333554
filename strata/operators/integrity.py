"""Integrity and normalisation checks run on real rows.

Parquet tables do not enforce keys, references, lengths or dependencies, so
these checks find the rows that break them.  An empty result means the rule
holds in the data at hand.  None of them materialises pairs of rows: the
lossless-join and multivalued-dependency checks count combinations per key with
grouped distinct counts, because a rejoin of two projections on a busy author
would emit the product of that author's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that are (partly) null or occur in more than one row: ``*key, n_rows``."""
    key = list(key)
    any_null = None
    for k in key:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where((F.col("n_rows") > 1) | any_null))


def foreign_key_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                        child_cols: Sequence[str]) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    parents = parent.select(F.col(parent_key).alias(child_key))
    return (child.where(F.col(child_key).isNotNull())
            .join(parents, child_key, "left_anti")
            .select(*child_cols))


def column_violations(table_name: str, df: DataFrame, not_null: Sequence[str] = (),
                      max_length: dict[str, int] | None = None) -> DataFrame:
    """Per declared column: ``table_name, column_name, null_violations, length_violations``.

    One aggregation pass over the table computes every count; a stack turns the
    single result row into one row per column.  Lengths count code points.
    """
    max_length = dict(max_length or {})
    columns = list(dict.fromkeys([*not_null, *max_length]))
    aggs = []
    for c in columns:
        nulls = F.count_if(F.col(c).isNull()) if c in not_null else F.lit(0).cast("long")
        longs = (F.count_if(F.char_length(F.col(c)) > max_length[c]) if c in max_length
                 else F.lit(0).cast("long"))
        aggs += [nulls.alias(f"n_{len(aggs)}"), longs.alias(f"n_{len(aggs) + 1}")]
    counts = df.agg(*aggs)
    stack_args = ", ".join(
        f"'{c}', n_{2 * i}, n_{2 * i + 1}" for i, c in enumerate(columns))
    return counts.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, null_violations, length_violations)"
    ).select(F.lit(table_name).alias("table_name"), "column_name",
             F.col("null_violations").cast("long"), F.col("length_violations").cast("long"))


def fd_violations(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str]) -> DataFrame:
    """Left-side values with more than one distinct right-side combination (nulls count)."""
    lhs, rhs = list(lhs), list(rhs)
    return (df.select(*lhs, *rhs).distinct()
            .groupBy(*lhs).agg(F.count(F.lit(1)).alias("n_values"))
            .where(F.col("n_values") > 1))


def decompose_table(df: DataFrame, projections: dict[str, Sequence[str]]) -> dict[str, DataFrame]:
    """Named, deduplicated projections of a wide table (nulls compare equal)."""
    return {name: df.select(*cols).distinct() for name, cols in projections.items()}


def _distinct_count(cols: Sequence[str]):
    # A struct holding nulls is itself not null, so null values count as values.
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def lossless_join_check(df: DataFrame, left: Sequence[str], right: Sequence[str]) -> DataFrame:
    """Spurious rows made by rejoining two projections, per value of their shared columns.

    With R the distinct rows over ``left`` and ``right``, the rejoin holds, for each
    shared value, every combination of that value's left-only and right-only parts;
    R's rows are among them.  So the spurious count is
    ``|left-only parts| * |right-only parts| - |R rows|`` per shared value.
    """
    shared = [c for c in left if c in right]
    if not shared:
        raise ValueError("the two projections share no column")
    left_only = [c for c in left if c not in shared]
    right_only = [c for c in right if c not in shared]
    every = shared + left_only + right_only
    counts = (df.select(*every).groupBy(*shared)
              .agg(_distinct_count(left_only or shared).alias("n_left"),
                   _distinct_count(right_only or shared).alias("n_right"),
                   _distinct_count(left_only + right_only or shared).alias("n_rows")))
    spurious = F.col("n_left") * F.col("n_right") - F.col("n_rows")
    return counts.select(*shared, spurious.alias("spurious")).where(F.col("spurious") > 0)


def mvd_missing_rows(df: DataFrame, lhs: Sequence[str], groups: Sequence[Sequence[str]]) -> DataFrame:
    """Rows implied by ``lhs ->> group_1 | group_2 | ...`` but absent, per ``lhs`` value.

    The dependency implies every combination of a key's distinct values of each
    group: their product.  Only counts are produced, never the implied rows.
    """
    lhs = list(lhs)
    groups = [list(g) for g in groups]
    every = [c for g in groups for c in g]
    aggs = [_distinct_count(g).alias(f"n_{i}") for i, g in enumerate(groups)]
    counts = df.groupBy(*lhs).agg(*aggs, _distinct_count(every).alias("n_rows"))
    implied = None
    for i in range(len(groups)):
        implied = F.col(f"n_{i}") if implied is None else implied * F.col(f"n_{i}")
    return (counts.select(*lhs, implied.alias("implied"), (implied - F.col("n_rows")).alias("missing"))
            .where(F.col("missing") > 0))
