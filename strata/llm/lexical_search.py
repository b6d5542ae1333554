"""Ranked search for many long queries at once, by upper bounds from hashed sketches.

A term's impact on a document grows with its occurrences there and shrinks with the document's
length.  Each document folds the impacts of its terms into a short row of maxima, one for each
hash value, so the row never understates a term.  One matrix product then bounds the scores of a
block of documents for all queries, and only documents whose bound reaches the twentieth best
score so far are scored exactly, best bound first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import LETTERS, find_words, hash_words, mix, slabs
from strata.session import fresh_path

SLAB_BYTES = 4 << 20
# Queries that are searched for in one pass over the documents; more take further passes.
BLOCK_ITEMS, BLOCK_BYTES = 1000, 4 << 20
SKETCH = 1024
# Documents bounded at a time, and scored exactly at a time for one query.
ROWS, STEP = 1024, 64
BEST = 20
FOUND = "item int, doc_id long, score long"


@dataclass
class Queries:
    """A block of queries: ``ids``, and their distinct terms as hashes (sorted).

    Query i has the terms ``at[first[i]:first[i + 1]]`` (places in ``terms``, repeats included)."""

    ids: list[int | None]
    terms: np.ndarray
    at: np.ndarray
    first: np.ndarray


@dataclass
class Statistics:
    """Of all documents: how many have a term, their terms with repeats, and the weight of each query term."""

    documents: int
    length: int
    weights: np.ndarray


def _blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of bounded size, read from Spark one partition at a time."""
    def block() -> Queries:
        words = find_words(texts, LETTERS)
        terms, at = np.unique(hash_words(words), return_inverse=True)
        return Queries(ids, terms, at, words.first)

    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        if ids and (len(ids) == BLOCK_ITEMS or size + len(row.text) > BLOCK_BYTES):
            yield block()
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(bytes(row.text))
        size += len(row.text)
    if ids:
        yield block()


def _postings(texts: list[bytes | None], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(terms with repeats of each text; text * number of query terms + term, sorted, for those in a text; occurrences)."""
    words = find_words(texts, LETTERS)
    hashes = hash_words(words)
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    asked = np.flatnonzero(terms[place] == hashes)
    keys, n = np.unique(words.owner()[asked] * len(terms) + place[asked], return_counts=True)
    return words.counts(), keys, n


def _statistics(texts: DataFrame, queries: Queries) -> Statistics:
    terms = queries.terms

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last two cells count documents and their terms.
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            every = list(batch["text"])
            for part in slabs(map(len, every), SLAB_BYTES):
                lengths, keys, _ = _postings(every[part], terms)
                total[:-2] += np.bincount(keys % len(terms), minlength=len(terms))
                total[-2:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(total)
        yield pd.DataFrame({"cell": used, "n": total[used]})

    found = dict(texts.select("text").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect())
    documents, length = found.get(len(terms), 0), found.get(len(terms) + 1, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(terms))]
    return Statistics(documents, length, np.array(weights, np.int64))


class _Ranking:
    """The best documents of every query so far, within one task."""

    def __init__(self, queries: Queries, statistics: Statistics):
        self.queries, self.statistics = queries, statistics
        count, terms = len(queries.ids), queries.terms
        self.column = (mix(terms) & np.uint64(SKETCH - 1)).astype(int)
        owner = np.repeat(np.arange(count), np.diff(queries.first))
        self.matrix = np.bincount(owner * SKETCH + self.column[queries.at], statistics.weights[queries.at].astype(float),
                                  count * SKETCH).reshape(count, SKETCH)
        # Minus score, whether the id is null, id.
        self.best = [np.empty((0, 3), np.int64)] * count
        self.least = np.ones(count)  # scores below don't count

    def add(self, ids: pd.Series, texts: list[bytes | None]) -> None:
        names = np.column_stack([ids.isna(), ids.fillna(0)]).astype(np.int64)
        terms = self.queries.terms
        lengths, keys, n = _postings(texts, terms)
        total = self.statistics
        slack = np.array([75 + 25 * int(x) * total.documents // total.length for x in lengths], np.int64)
        owner, term = np.divmod(keys, len(terms))
        impact = 1_000_000_000 * n // (1000 * n + 12 * slack[owner])
        for begin in range(0, len(texts), ROWS):
            a, b = np.searchsorted(owner, [begin, begin + ROWS])
            sketch = np.zeros((min(ROWS, len(texts) - begin), SKETCH))
            np.maximum.at(sketch, (owner[a:b] - begin, self.column[term[a:b]]), impact[a:b])
            # Whole numbers below 2**53, so the products are exact.
            bounds = self.matrix @ sketch.T
            for i in np.flatnonzero((bounds >= self.least[:, None]).any(1)):
                self._rescore(i, bounds[i], begin, keys, impact, names)

    def _rescore(self, i: int, bounds: np.ndarray, begin: int, keys: np.ndarray, impact: np.ndarray, names: np.ndarray) -> None:
        """Score documents exactly by falling bound, until no bound reaches the last of the best."""
        wanted = self.queries.at[self.queries.first[i]:self.queries.first[i + 1]]
        rows = np.flatnonzero(bounds >= self.least[i])
        rows = rows[np.argsort(-bounds[rows], kind="stable")]
        for step in range(0, len(rows), STEP):
            some = rows[step:step + STEP]
            some = some[bounds[some] >= self.least[i]]
            if not len(some):
                break
            asked = (some + begin)[:, None] * len(self.queries.terms) + wanted
            at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
            scores = np.where(keys[at] == asked, impact[at] * self.statistics.weights[wanted], 0).sum(1)
            good = scores >= self.least[i]
            if good.any():
                every = np.vstack([self.best[i], np.column_stack([-scores[good], names[some[good] + begin]])])
                self.best[i] = every[np.lexsort(every.T[::-1])[:BEST]]
                if len(self.best[i]) == BEST:
                    self.least[i] = -self.best[i][-1, 0]

    def found(self) -> pd.DataFrame:
        item = np.repeat(np.arange(len(self.best)), [len(x) for x in self.best])
        score, null, ids = np.vstack(self.best).T
        return pd.DataFrame({"item": item, "doc_id": pd.arrays.IntegerArray(ids.copy(), null > 0), "score": -score})


def _search(texts: DataFrame, queries: Queries, statistics: Statistics) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast((queries, statistics))  # one block of queries

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranking = _Ranking(*shared.value)
        for batch in batches:
            every, ids = list(batch["text"]), batch["doc_id"].astype("Int64")
            for part in slabs(map(len, every), SLAB_BYTES):
                ranking.add(ids.iloc[part], every[part])
        yield ranking.found()

    return texts.mapInPandas(search, FOUND)


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, rank int, doc_id, score) for the ``BEST`` documents that match each of ``items`` best.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Terms are runs of letters, digits and
    non-ASCII characters, A-Z in lower case.  A term's weight falls with the share of documents that
    hold it; a document's score adds weight times impact over all terms of the item, repeats
    included, in whole numbers.  Only scores above 0 are listed; equal ones go by doc_id, null last.

    Texts that are null or without a term are in no result and no statistic.  Repeated rows of
    ``docs`` are documents of their own; repeated rows of ``items`` count once, and items that share
    an id but not their text are each ranked by themselves.

    Items are searched for in blocks of bounded size, each in two passes over the documents: one for
    the statistics, one for the ranking.
    """
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    wanted = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).distinct()
    spark = docs.sparkSession
    out = fresh_path(spark, "llm", "ranked")
    result = "item_id long, rank int, doc_id long, score long"
    spark.createDataFrame([], result).write.parquet(f"{out}/block=0")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for number, queries in enumerate(_blocks(wanted), 1):
        if not len(queries.terms):
            continue
        statistics = _statistics(texts, queries)
        if not statistics.documents:
            break
        # What the tasks have found for one item meets in 64 groups before it meets in one.
        found = _search(texts, queries, statistics).withColumn("group", F.spark_partition_id() % 64)
        for keys in (["item", "group"], ["item"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= BEST)
        names = spark.createDataFrame([(i, x) for i, x in enumerate(queries.ids)], "item int, item_id long")
        found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score").write.parquet(f"{out}/block={number}")
    return spark.read.schema(result).parquet(out).select("item_id", "rank", "doc_id", "score")
