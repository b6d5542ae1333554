"""Saved full rankings for repeated searches.

An entry is keyed by (index version, AND or OR, sorted distinct terms), so a
query typed with other case, order or repeats finds the same entry, and an
entry of an older index version can never be served for a newer one.  The first
request for a key writes the key's whole ranking with its rows numbered; every later
page reads only the rows of its own positions, and neither sorts nor counts.  Entries made by this cache object for a superseded index version are
dropped when a newer version is first used; nothing else is ever removed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.search import is_and_mode, rank_order
from strata.sources import fs
from strata.sources.stages import StageStore, fingerprint


# Row numbers start anew in each partition, at its number times this.
PARTITION = 1 << 33


@dataclass(frozen=True)
class SavedRanking:
    """``rows`` carry a number ``row``; ``parts`` lists each partition with the hits before it and in it."""
    rows: DataFrame
    parts: list[tuple[int, int, int]]
    total: int

    def page(self, page: int, size: int) -> DataFrame:
        """The rows of one page, with their 1-based positions over the whole ranking."""
        low, high = (page - 1) * size, page * size
        within, position = [F.lit(False)], F.lit(None)
        for part, before, count in self.parts:
            first, end = max(low, before), min(high, before + count)
            if first < end:
                shift = part * PARTITION - before
                here = F.col("row").between(first + shift, end - 1 + shift)
                within.append(here)
                position = F.when(here, F.col("row") - (shift - 1)).otherwise(position)
        hits = [c for c in self.rows.columns if c != "row"]
        return self.rows.where(reduce(Column.__or__, within)).select(position.cast("int").alias("position"), *hits)


class SearchResultCache:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = StageStore(spark, self.root)
        self._made: list[tuple[str, str]] = []   # (index version, entry folder)
        self.hits_served = 0
        self.misses = 0

    @staticmethod
    def key(index_version: str, mode: str, terms: list[str]) -> str:
        return fingerprint("numbered", index_version, "AND" if is_and_mode(mode) else "OR", sorted(set(terms)))

    def _drop_stale(self, index_version: str) -> None:
        keep = []
        for version, folder in self._made:
            if version != index_version:
                fs.delete_own(self.spark, folder)
            else:
                keep.append((version, folder))
        self._made = keep

    def ranking(self, index_version: str, mode: str, terms: list[str],
                compute_hits: Callable[[], DataFrame]) -> SavedRanking:
        """The saved full ranking for the key, computed and saved on first use."""
        self._drop_stale(index_version)
        key = self.key(index_version, mode, terms)
        if self.store.finished_path("ranking", key) is not None:
            self.hits_served += 1
        else:
            self.misses += 1

        def write(folder: str) -> dict:
            compute_hits().orderBy(*rank_order()).withColumn("row", F.monotonically_increasing_id()).write.mode("errorifexists").parquet(folder)
            self._made.append((index_version, self.store.base("ranking", key)))
            part = F.floor(F.col("row") / PARTITION).alias("part")
            return {"parts": sorted(map(tuple, self.spark.read.parquet(folder).groupBy(part).count().collect()))}

        path = self.store.build_path("ranking", key, write,
                                     info={"mode": "AND" if is_and_mode(mode) else "OR",
                                           "terms": sorted(set(terms)), "index_version": index_version})
        parts, total = [], 0
        for part, count in self.store.info("ranking", key)["parts"]:
            parts.append((part, total, count))
            total += count
        return SavedRanking(self.spark.read.parquet(path), parts, total)
