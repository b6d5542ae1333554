"""Finding the structure of tables from their rows: dependencies within a table, references between tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import spread, written

# Rows compared on the driver to rule out dependencies before whole tables are read for them.
SAMPLE_ROWS = 20_000
# Of larger tables, about so many rows of whole groups rule out dependencies before all rows are grouped.
SIFTED_ROWS = 100_000
# Column sets whose groups are formed in one pass over the rows.
SETS_AT_ONCE = 32


def _codes(df: DataFrame) -> DataFrame:
    """Every value as a 64-bit hash, in columns v0, v1, ...; equal values and nulls are equal."""
    return df.select(*(F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(1), c)).otherwise(F.lit(0)).alias(f"v{i}") for i, c in enumerate(df.columns)))


def _inside(mask: int) -> list[str]:
    return [f"v{i}" for i in range(mask.bit_length()) if mask >> i & 1]


def _determined(codes: DataFrame, sets: list[int], one_in: int = 1) -> dict[int, tuple[int, int | None]]:
    """For each set of columns (sets are bit masks) the columns in which no two rows that agree on the set differ.

    With it comes the largest set of columns on which two different rows of that kind agree, if there are any.
    Only one in ``one_in`` groups of rows that agree on a set is looked at.
    """
    width = len(codes.columns)
    every = (1 << width) - 1

    def key(mask: int) -> Column:
        inside = _inside(mask)
        # Two hashes of different kind, as the groups of a large table are very many.
        return F.struct(F.lit(mask).alias("mask"), F.xxhash64(F.lit(0), *inside).alias("a"), F.hash(F.lit(0), *inside).alias("b"))

    constant = sum((F.when(F.min(f"v{i}") == F.max(f"v{i}"), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(width)), F.lit(0).cast("long"))
    keyed = codes.select("*", F.explode(F.array(*map(key, sets))).alias("key"))
    groups = keyed.where(F.pmod("key.a", F.lit(one_in)) == 0).groupBy("key").agg(constant.alias("constant"))
    agreed = F.max(F.when(F.col("constant") != every, F.struct(F.bit_count("constant"), "constant")))["constant"]
    return {r[0]: (r[1], r[2]) for r in groups.groupBy("key.mask").agg(F.bit_and("constant"), agreed).collect()}


def _key(mask: int) -> Column:
    return F.xxhash64(F.lit(mask), *_inside(mask))


class _Repeats:
    """The rows that may decide a set of columns: those that share its one or two most telling columns with another row.

    A row that stands alone in some columns stands alone in any set that holds them, and rules out nothing.
    """

    def __init__(self, codes: DataFrame):
        self.codes = codes
        width = len(codes.columns)
        bases = [1 << i for i in range(width)] + [1 << i | 1 << j for i, j in combinations(range(width), 2)]
        self.rows, *distinct = codes.agg(F.count(F.lit(1)), *(F.approx_count_distinct(_key(b)) for b in bases)).first()
        self.distinct = dict(zip(bases, distinct, strict=True))
        self.tables: dict[int | None, DataFrame] = {None: codes}

    def base(self, mask: int) -> int | None:
        """The part of ``mask`` by which rows are chosen, or None where they would be most of the table."""
        best = max((b for b in self.distinct if b & ~mask == 0), key=self.distinct.get, default=None)
        return best if best and 2 * self.distinct[best] > self.rows else None

    def table(self, base: int | None) -> DataFrame:
        if base not in self.tables:
            repeated = written(self.codes.groupBy(_key(base).alias("key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "repeated")
            self.tables[base] = written(self.codes.withColumn("key", _key(base)).join(repeated, "key", "left_semi").drop("key"), "repeats")
        return self.tables[base]


def _minimal_sets(width: int, target: int, failed: set[int], known: set[int]) -> Iterator[int]:
    """Sets of other columns that may determine ``target``, smallest first, and no part of which may.

    A set that lies within one of ``failed`` is ruled out.  Sets in ``known`` are certain, so nothing above them is minimal.
    """
    level, columns = [0], [i for i in range(width) if i != target]
    while level:
        further = []
        for mask in level:
            if any(mask & k == k for k in known):
                continue
            if any(mask & ~f == 0 for f in failed):
                further += [mask | 1 << i for i in columns if i > mask.bit_length() - 1]
            else:
                yield mask
        level = further


def dependencies(df: DataFrame) -> list[tuple[int, int, bool]]:
    """Every minimal functional dependency of ``df``, as (set of columns as a bit mask, determined column, whether the set is a key).

    Rows that agree on some columns rule out that those determine any column in which the rows
    differ.  A sample of rows rules out most sets that way, and a part of the groups of a set most of the
    rest.  What is left is checked on all rows that are not alone in a part of the set, smallest sets first,
    and what fails there rules out more.
    So the result holds for every row, while only few of the exponentially many sets are ever grouped.
    """
    width = len(df.columns)
    if width > 62:
        raise ValueError("dependencies are searched for among at most 62 columns")
    codes = written(_codes(spread(df)), "codes")
    failed: list[set[int]] = [set() for _ in range(width)]

    def rule_out(agreed: Iterable[int]) -> None:
        """Two different rows agree on the columns of each of these sets and on no other."""
        for mask in agreed:
            for i in range(width):
                if not mask >> i & 1:
                    failed[i].add(mask)

    sample = codes.limit(SAMPLE_ROWS).toPandas().to_numpy(np.int64).reshape(-1, width)
    for pair in combinations(range(width), min(width, 2)):  # rows next to each other in this order agree on the pair most often
        ordered = sample[np.lexsort([sample[:, i] for i in reversed(pair)])]
        rule_out(np.unique((ordered[1:] == ordered[:-1]) @ (1 << np.arange(width))).tolist())
    every = (1 << width) - 1
    one_in = max(1, codes.count() // SIFTED_ROWS)
    repeats = _Repeats(codes) if one_in > 1 else None
    sifted: set[int] = set()
    closures: dict[int, int] = {}

    def group(rows: DataFrame, sets: list[int], one_in: int = 1) -> dict[int, int]:
        found = _determined(rows, sets, one_in)
        rule_out(closure for closure, _ in found.values())
        rule_out(agreed for _, agreed in found.values() if agreed is not None)
        # Without rows, everything is determined.
        return {mask: found[mask][0] if mask in found else every for mask in sets}

    while True:
        candidates = {i: _candidates(width, i, failed[i], closures) for i in range(width)}
        unknown = sorted({m for sets in candidates.values() for m in sets} - closures.keys(), key=lambda m: (m.bit_count(), m))
        if not unknown:
            break
        if repeats and (new := [m for m in unknown if m not in sifted][:SETS_AT_ONCE]):
            group(codes, new, one_in)
            sifted.update(new)
            continue
        base = repeats.base(unknown[0]) if repeats else None
        alike = [m for m in unknown if not repeats or repeats.base(m) == base]
        closures |= group(repeats.table(base) if repeats else codes, alike[:SETS_AT_ONCE])
    return [(m, i, closures[m] == every) for i, sets in candidates.items() for m in sets]


def _candidates(width: int, target: int, failed: set[int], closures: dict[int, int]) -> list[int]:
    known = {m for m, c in closures.items() if c >> target & 1 and not m >> target & 1}
    largest = {f for f in failed if not any(f != g and f & ~g == 0 for g in failed)}
    minimal = [m for m in known if not any(k != m and m & k == k for k in known)]
    return sorted({*minimal, *_minimal_sets(width, target, largest, set(minimal))})


def dependency_discovery(tables: dict[str, DataFrame]) -> Iterable[tuple[str, str, str, bool]]:
    """(table, determining columns joined by commas, determined column, whether they are a key) of all ``tables``."""
    for name, df in tables.items():
        for mask, target, is_key in dependencies(df):
            yield name, ",".join(c for i, c in enumerate(df.columns) if mask >> i & 1), df.columns[target], is_key


KINDS = {"string": "text", "timestamp_ntz": "time", "timestamp": "time", "date": "date",
         "tinyint": "whole", "smallint": "whole", "int": "whole", "bigint": "whole"}


def reference_discovery(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, ref_table, ref_column, n_values, n_found`` for columns with common values.

    ``n_values`` distinct values of the first column are known, of which ``n_found`` occur in the second as
    well.  Text, whole numbers, dates and times are compared within their kind; other types are left out, and so are
    nulls.

    Each distinct value is reduced to the set of columns that hold it, and equal sets are counted
    before columns are paired.  So the pairs grow with the number of columns, not of values.
    """
    column = "named_struct('table', '{}', 'column', '{}')"
    values = None
    for name, df in tables.items():
        cells = [F.struct(F.expr(column.format(name, c)).alias("of"), F.lit(KINDS[kind]).alias("kind"), F.col(c).isNotNull().alias("filled"),
                          *(F.xxhash64(F.lit(k), F.col(c).cast("long") if KINDS[kind] == "whole" else F.col(c)).alias(f"h{k}") for k in (1, 2)))
                 for c, kind in df.dtypes if kind in KINDS]
        if cells:
            own = df.select(F.explode(F.array(*cells)).alias("cell")).where("cell.filled").select("cell.of", "cell.kind", "cell.h1", "cell.h2").distinct()
            values = own if values is None else values.unionByName(own)
    holders = values.groupBy("kind", "h1", "h2").agg(F.array_sort(F.collect_set("of")).alias("columns")) \
        .groupBy("columns").agg(F.count(F.lit(1)).alias("n"))
    pairs = holders.select("n", F.explode("columns").alias("a"), "columns").select("n", "a", F.explode("columns").alias("b")) \
        .groupBy("a", "b").agg(F.sum("n").alias("n"))
    totals = pairs.where("a = b").select("a", F.col("n").alias("n_values"))
    return pairs.where("a <> b").join(totals, "a").select(
        F.col("a.table").alias("table_name"), F.col("a.column").alias("column_name"), F.col("b.table").alias("ref_table"),
        F.col("b.column").alias("ref_column"), "n_values", F.col("n").alias("n_found"))
