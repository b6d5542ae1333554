"""Packing tokenised documents into training sequences of one length.

Only how many pieces have each length matters for the plan, so it is made from a table of at
most ``capacity`` counts, whatever the size of the corpus, and applied by rank within a length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.stages import save
from strata.llm.words import slabs

CAPACITY = 2048
# Text whose tokens a task holds at a time, in bytes.
SLAB_BYTES = 2 << 20
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END_ID = 0
# Pieces of at least this share of a sequence are grouped and placed by configurations.
LARGE_SHARE, GROUPS = 1 / 3, 256
# Documents that one task numbers within a length.
RANK_ROWS = 200_000


class Plan:
    """Where the pieces of each length go: ``rows`` of (length, first rank, first sequence,
    pieces per sequence, offset of the first piece)."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left = counts.astype(np.int64).copy()
        self.counts = self.left.copy()
        self.capacity = capacity
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        # Partly filled sequences by free space: (first sequence, how many).
        self.open: dict[int, list[tuple[int, int]]] = {}
        self.free = np.zeros(capacity + 1, bool)

    def put(self, length: int, first: int, sequences: int, each: int, space: int) -> None:
        """Put ``each`` pieces into ``sequences`` sequences that have ``space`` left."""
        self.rows.append((length, int(self.counts[length] - self.left[length]), first, each, self.capacity - space))
        self.left[length] -= sequences * each

    def keep(self, first: int, sequences: int, space: int) -> None:
        if sequences and space:
            self.open.setdefault(space, []).append((first, sequences))
            self.free[space] = True

    def take(self, space: int) -> tuple[int, int]:
        out = self.open[space].pop()
        self.free[space] = bool(self.open[space])
        return out

    def add_configuration(self, slots: list[np.ndarray], copies: int) -> None:
        """Open ``copies`` sequences; each gets one piece from every slot, a range of lengths.

        Real pieces replace the rounded lengths here, longest first.
        """
        parts = [(self.sequences, copies, self.capacity)]
        self.sequences += copies
        for lengths in slots:
            after = []
            for first, n, space in parts:
                for length in lengths:
                    if took := min(n, int(self.left[length])):
                        self.put(length, first, took, 1, space)
                        after.append((first, took, space - length))
                        first, n = first + took, n - took
                    if not n:
                        break
                else:
                    after.append((first, n, space))
            parts = after
        for part in parts:
            self.keep(*part)

    def best_fit(self) -> None:
        """Place all pieces left, longest first, where the least space stays free."""
        for length in range(self.capacity, 0, -1):
            while n := int(self.left[length]):
                fits = int(np.argmax(self.free[length:])) + length
                if self.free[fits]:
                    first, sequences = self.take(fits)
                else:
                    fits = self.capacity
                    first, sequences = self.sequences, -(-n // (fits // length))
                    self.sequences += sequences
                each = fits // length
                if full := min(sequences, n // each):
                    self.put(length, first, full, each, fits)
                    self.keep(first, full, fits - each * length)
                    first, sequences, n = first + full, sequences - full, n - full * each
                if sequences and n:
                    self.put(length, first, 1, n, fits)
                    self.keep(first, 1, fits - n * length)
                    first, sequences = first + 1, sequences - 1
                self.keep(first, sequences, fits)


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """The fractional optimum of packing ``demand`` pieces of few ``sizes``: (pieces by size, copies).

    Configurations enter one at a time: the one worth most at current prices, found by a
    knapsack over the number of pieces, replaces one in use until none is worth more than a
    sequence.
    """
    n, most = len(sizes), capacity // int(sizes.min())
    use = np.diag((capacity // sizes).astype(float))
    room = np.arange(capacity + 1)
    for _ in range(60 * n):
        prices = np.linalg.solve(use.T, np.ones(n))
        best, picks = np.zeros(capacity + 1), []
        for _ in range(most):
            worth = np.where(room >= sizes[:, None], best[np.maximum(room - sizes[:, None], 0)] + prices[:, None], 0.0)
            pick = worth.argmax(0)
            worth = worth[pick, room]
            picks.append(np.where(worth > best + 1e-12, pick, -1))
            best = np.maximum(best, worth)
        if best[capacity] <= 1 + 1e-7:
            break
        column, at = np.zeros(n), capacity
        for pick in reversed(picks):
            if pick[at] >= 0:
                column[pick[at]] += 1
                at -= sizes[pick[at]]
        change, copies = np.linalg.solve(use, column), np.linalg.solve(use, demand.astype(float))
        ratio = np.where(change > 1e-9, np.maximum(copies, 0) / np.maximum(change, 1e-9), np.inf)
        use[:, ratio.argmin()] = column
    copies = np.linalg.solve(use, demand.astype(float))
    return [(use[:, i].astype(int), float(copies[i])) for i in range(n)]


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS) -> Plan:
    """Plan for ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Large pieces are sorted and cut into groups of equal size, each rounded up to its longest
    piece; the configurations of these few lengths are optimised and filled with real pieces.
    The rest, large pieces beyond whole configurations and all small ones, goes in by best fit.
    """
    plan = Plan(counts, capacity)
    lengths = np.arange(capacity, int(capacity * LARGE_SHARE), -1)
    large = plan.left[lengths]
    total = int(large.sum())
    if total:
        # Groups end at a length, so that all pieces of one length are in one group.
        group = np.minimum((np.cumsum(large) - large) * groups // total, groups - 1)
        members = [m for g in np.unique(group[large > 0]) if len(m := lengths[(group == g) & (large > 0)])]
        sizes = np.array([m[0] for m in members])
        demand = np.array([plan.left[m].sum() for m in members])
        found = configurations(sizes, demand, capacity)
        for pieces, copies in sorted(found, key=lambda c: -float(c[0] @ sizes)):
            if whole := int(copies + 1e-6):
                plan.add_configuration([members[g] for g in np.flatnonzero(pieces) for _ in range(pieces[g])], whole)
    plan.best_fit()
    return plan


def read_vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Tokens and ids from ``folder``, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenised_pieces(docs: DataFrame, vocabulary: dict[bytes, int], capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32 and, if wanted, ids) for every row of ``docs`` (doc_id, text).

    A document is its token ids and an end id.  A longer one than ``capacity`` is cut into
    pieces of that length, its first piece being the shorter one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens=SPECIAL)
        for batch in (b.iloc[part] for b in batches for part in slabs(b["text"].map(lambda t: len(t or "")), SLAB_BYTES)):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), END_ID], "<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(end - capacity, 0)
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), part.astype(np.int32)))
            pieces = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"]) \
                .astype({"doc_id": "Int64"})
            yield pieces if with_ids else pieces.drop(columns="ids")

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with doc_id, piece, length) plus sequence_id and offset, gapless in every sequence.

    Pieces are numbered within their length in two steps, within hashed buckets and then across
    them, so a length that very many documents have is spread over many tasks.  ``pieces`` must
    be a saved table, since it is read twice.  Rows that are equal in all columns may change
    places with each other.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    buckets = pieces.count() // RANK_ROWS + 1
    ordered = Window.partitionBy("length", "bucket").orderBy(*[c for c in ("doc_id", "piece", "ids_crc32") if c in columns])
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = sizes.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).drop("n")
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row.length] = row.n
    plan = np.array(sorted(plan_sequences(counts, capacity).rows), np.int64).reshape(-1, 5)
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            _, first_rank, sequence, each, offset = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            yield batch.assign(sequence_id=sequence + (rank - first_rank) // each,
                               offset=offset + (rank - first_rank) % each * length)

    ranked = dealt.withColumn("rank", F.row_number().over(ordered) - 1).join(before, ["length", "bucket"]) \
        .select(*columns, (F.col("rank") + F.col("before")).alias("rank"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long") if len(plan) else \
        spark.createDataFrame([], f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: dict[bytes, int], capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of ``docs``.

    Null and empty texts have only the end id.  Rows are packed one by one, so ids may be null
    or repeat.
    """
    return packed(save(tokenised_pieces(docs, vocabulary, capacity, with_ids=False), "pieces"), capacity)
