"""Strings of 400 bytes that occur more than once, found by sampled positions.

Equal strings must be sampled at equal places.  A window's sample is the short gram in it with
the lowest hash, so one position in some 150 is sampled, and neighbouring windows share it.
What surrounds a sample is named by a hash; only where equal samples have different
surroundings are single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.repeated_windows import COUNT_BYTES, CUT_BYTES, HASH_ROWS, find_repeats, hash_rows, joined, marks_of
from strata.llm.stages import save
from strata.llm.words import BYTE_BASE, BYTE_CODES, covered, mix, powers, slabs

LENGTH, GRAM = 400, 100
SLAB_BYTES = 2 << 20
RUNS = "key long, low long, high long, gram long, around long"


class Hashes:
    """Hashes of any strings of one buffer, from running sums over its bytes."""

    def __init__(self, data: bytes):
        codes = BYTE_CODES[np.frombuffer(data, np.uint8)]
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(BYTE_BASE, len(codes)), out=self.sums[1:])
        self.down = powers(pow(BYTE_BASE, -1, 1 << 64), len(codes) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The lowest of every ``size`` consecutive values, from minima towards both ends of blocks."""
    blocks = np.append(values, np.full(-len(values) % size, values.max())).reshape(-1, size)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - size + 1
    return np.minimum(after[:last], before[size - 1:size - 1 + last])


def sampled_runs(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one sample: (text, first window, last window, sample's hash, surroundings' hash).

    The surroundings reach from the first window's start to the last one's end, and their hash
    also tells where the sample stands in them.
    """
    data = b"".join(texts)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    room = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(texts)), room)
    if not len(owner):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    starts = begins[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(room) - room, room)
    hashes = Hashes(data)
    at = np.arange(len(data) - gram + 1)
    grams = hashes.of(at, at + gram)
    # The place in the low half makes the leftmost of equal grams the sample.
    lowest = sliding_minimum((grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), length - gram + 1)
    sample = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, sample[1:] != sample[:-1]))
    last = np.append(first[1:], len(sample)) - 1
    low, high, sample, owner = starts[first], starts[last], sample[first], owner[first]
    shape = ((sample - low) << 32 | (high - low)).astype(np.uint64)
    return owner, low - begins[owner], high - begins[owner], grams[sample], mix(hashes.of(low, high + length) ^ mix(shape))


def _sample(length: int, gram: int):
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, keys = list(batch["text"]), batch["key"].to_numpy()
            for part in slabs(map(len, texts), SLAB_BYTES):
                owner, low, high, grams, around = sampled_runs(texts[part], length, gram)
                yield pd.DataFrame({"key": keys[part][owner], "low": low, "high": high,
                                    "gram": grams.view(np.int64), "around": around.view(np.int64)})
    return sample


def _asked_windows(texts: list[bytes], keys: np.ndarray, runs: pd.DataFrame, length: int):
    """Text, start and hash of every window in ``runs``; starts count from the joined texts' first byte."""
    order = np.argsort(keys, kind="stable")
    low, high, wanted = (runs[c].to_numpy(np.int64) for c in ("low", "high", "key"))
    # Rows with equal keys are equal, so each of them has the same runs.
    left, right = np.searchsorted(keys[order], wanted, "left"), np.searchsorted(keys[order], wanted, "right")
    times = right - left
    run = np.repeat(np.arange(len(runs)), times)
    owner = order[left[run] + np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)]
    by_text = np.argsort(owner, kind="stable")
    owner, low, high = owner[by_text], low[run][by_text], high[run][by_text]
    begins = np.cumsum([0, *map(len, texts)])
    size = high - low + 1
    owner, low, at = np.repeat(owner, size), np.repeat(low, size), np.repeat(np.cumsum(size) - size, size)
    starts = begins[owner] + low + np.arange(len(owner)) - at
    return owner, starts, Hashes(b"".join(texts)).of(starts, starts + length)


def _ask(length: int, parts: int):
    def ask(key, docs: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
        runs = runs[runs["asked"]]
        docs = docs[docs["key"].isin(runs["key"])].drop_duplicates("key")
        out = [pd.DataFrame(columns=["part", "docs", "counts", "hashes"])]
        for slab in slabs(docs["text"].map(len), SLAB_BYTES):
            texts, keys = list(docs["text"].iloc[slab]), docs["key"].iloc[slab].to_numpy()
            owner, _, hashes = _asked_windows(texts, keys, runs[runs["key"].isin(keys)], length)
            out.append(hash_rows(hashes, owner, keys, parts))
        return pd.concat(out)
    return ask


def _cut(length: int):
    def cut(key, docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        repeated = np.unique(joined(found["marks"].dropna(), np.uint64))
        runs, out = found[found["marks"].isna()], []
        every = [t or b"" for t in docs["text"]]
        for slab in slabs(map(len, every), SLAB_BYTES):
            texts, keys = every[slab], docs["key"].iloc[slab].to_numpy()
            own = runs[runs["key"].isin(keys)]
            begins = np.cumsum([0, *map(len, texts)])
            starts = np.empty(0, np.int64)
            if len(own):
                owner, asked, hashes = _asked_windows(texts, keys, own[~own["repeated"]], length)
                _, whole, _ = _asked_windows(texts, keys, own[own["repeated"]], length)
                starts = np.concatenate([whole, asked[np.isin(marks_of(hashes, keys[owner]), repeated)]])
            gone = covered(starts, length, int(begins[-1]))
            for text, a, b in zip(texts, begins[:-1], begins[1:], strict=True):
                cut_out = gone[a:b]
                kept = np.frombuffer(text, np.uint8)[~cut_out].tobytes()
                spans = int(np.count_nonzero(np.diff(np.append(0, cut_out.astype(np.int8))) == 1))
                out.append((len(text), int(cut_out.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).assign(doc_id=docs["doc_id"].array)
    return cut


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, with_text: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row of ``docs`` (doc_id, text).

    Every byte of the UTF-8 text goes that is covered by a string of ``length`` bytes which also
    starts anywhere else, in this or another row.  Strings are judged on the texts as given.
    ``n_spans`` counts the maximal removed runs; ``kept`` has the other bytes, which may begin or
    end inside a character, and is left out without ``with_text``.

    1. Each text's windows are cut into runs that share a sample.
    2. A run whose surroundings occur again is repeated as a whole.  One whose sample occurs
       nowhere else is not repeated at all.
    3. Where equal samples have different surroundings, the windows' own hashes are counted; of
       runs with equal surroundings only one takes part.
    4. Each bucket of texts meets its repeated windows, which merge into the spans to cut.

    Null and empty texts have no bytes.  Ids may be null or repeat: rows are texts of their own,
    so repeated rows remove each other's strings.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .withColumn("key", F.xxhash64("doc_id", "text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = total // COUNT_BYTES + 1, total // CUT_BYTES + 1

    runs = save(texts.where(F.octet_length("text") >= length).select("key", "text").mapInPandas(_sample(length, gram), RUNS), "runs")
    around = runs.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("key", "low")).alias("one"))
    samples = around.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1").drop("total")
    known = around.join(samples, "gram").where("n > 1 or kinds > 1")
    marks_bucket = F.pmod(F.col("key"), F.lit(buckets))
    found = save(runs.join(known, ["gram", "around"]).select(
        marks_bucket.alias("bucket"), "key", "low", "high", (F.col("n") > 1).alias("repeated"),
        ((F.col("kinds") > 1) & (F.struct("key", "low") == F.col("one"))).alias("asked")), "found")

    dealt = texts.withColumn("bucket", marks_bucket).groupBy("bucket")
    asked = dealt.cogroup(found.groupBy("bucket")).applyInPandas(_ask(length, parts), HASH_ROWS)
    marks = asked.groupBy("part").applyInPandas(find_repeats(buckets, anywhere=True, plain=True), "bucket long, marks binary")
    # Rows with marks have no run; no column but ``marks`` is null, as pandas would turn long keys into floats.
    both = found.drop("asked").withColumn("marks", F.lit(None).cast("binary")).unionByName(marks.selectExpr(
        "bucket", "0L as key", "0L as low", "-1L as high", "false as repeated", "marks"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    cut = dealt.cogroup(both.groupBy("bucket"))
    if with_text:
        return cut.applyInPandas(_cut(length), f"{schema}, kept binary")
    return cut.applyInPandas(lambda key, a, b: _cut(length)(key, a, b).drop(columns="kept"), schema)
