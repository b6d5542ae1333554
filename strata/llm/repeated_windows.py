"""Passages that repeat across documents, by Rabin-Karp hashes of every window of words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import covered, find_words, hash_windows, hash_words, mix, slabs, window_starts

WINDOW_WORDS = 13
SLAB_BYTES = 8 << 20
# Text whose windows one task counts, and text that one task cuts, in bytes.
COUNT_BYTES, CUT_BYTES = 20 << 20, 16 << 20


def _windows(texts: list[bytes | None], size: int):
    """Words, first words of all windows, their texts and their hashes."""
    words = find_words(texts)
    starts, owner = window_starts(words, size)
    return words, starts, owner, hash_windows(hash_words(words), size)[starts] if len(starts) else np.empty(0, np.uint64)


HASH_ROWS = "part long, docs binary, counts binary, hashes binary"


def hash_rows(hashes: np.ndarray, owner: np.ndarray, ids: np.ndarray, parts: int) -> pd.DataFrame:
    """``hashes`` of the texts ``owner`` (ascending, numbers into ``ids``): one row of packed bytes for
    each of ``parts`` ranges of hashes."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")  # keeps the texts in order
    hashes, owner, ends = hashes[order], owner[order], np.cumsum(np.bincount(part, minlength=parts))
    rows = []
    for p, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
        if b > a:
            docs, counts = np.unique(owner[a:b], return_counts=True)
            rows.append((p, ids[docs].tobytes(), counts.astype(np.int32).tobytes(), hashes[a:b].tobytes()))
    return pd.DataFrame(rows, columns=["part", "docs", "counts", "hashes"])


def _deal(size: int, parts: int):
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = list(batch["text"]), batch["doc_id"].to_numpy(np.int64)
            for slab in slabs(map(len, texts), SLAB_BYTES):
                _, _, owner, hashes = _windows(texts[slab], size)
                yield hash_rows(hashes, owner, ids[slab], parts)
    return deal


def joined(values: pd.Series, kind) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def find_repeats(buckets: int, anywhere: bool = False, plain: bool = False):
    """The windows of one range of hashes that also start in a text with a smaller id, or anywhere else.

    They come as marks, one row for each bucket of texts; ``plain`` ids are dealt out as they are.
    """
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = joined(rows["hashes"], np.uint64)
        docs = np.repeat(joined(rows["docs"], np.int64), joined(rows["counts"], np.int32))
        order = np.lexsort((docs, hashes))
        hashes, docs = hashes[order], docs[order]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        group = np.cumsum(new) - 1
        later = np.bincount(group)[group] > 1 if anywhere else docs > docs[np.flatnonzero(new)][group]
        hashes, docs = hashes[later], docs[later]
        bucket = docs % buckets if plain else bucket_of(docs, buckets)
        order = np.argsort(bucket, kind="stable")
        hashes, docs, ends = hashes[order], docs[order], np.cumsum(np.bincount(bucket, minlength=buckets))
        # A hash is needed within its document only.
        marks = marks_of(hashes, docs)
        return pd.DataFrame([(b, marks[a:e].tobytes()) for b, (a, e) in enumerate(zip([0, *ends[:-1]], ends, strict=True)) if e > a],
                            columns=["bucket", "marks"])
    return find


def bucket_of(docs: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(docs.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def marks_of(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    return hashes ^ mix(docs.view(np.uint64) + np.uint64(1))


def _cut(size: int):
    def cut(key, docs: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
        repeated, out = np.unique(joined(repeats["marks"], np.uint64)), []
        every = list(docs["text"])
        for slab in slabs((len(t or b"") for t in every), SLAB_BYTES):
            rows = docs.iloc[slab]
            words, starts, owner, hashes = _windows(every[slab], size)
            ids = rows["doc_id"].fillna(0).to_numpy(np.int64)
            hit = np.isin(marks_of(hashes, ids[owner]), repeated) & rows["doc_id"].notna().to_numpy()[owner]
            gone = covered(starts[hit], size, len(words.starts))
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                kept = (every[slab][i] or b"").split()
                if gone[a:b].any():
                    kept = [w for w, g in zip(kept, gone[a:b].tolist(), strict=True) if not g]
                out.append((int(b - a), int(gone[a:b].sum()), b" ".join(kept)))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"]).assign(
            doc_id=docs["doc_id"].array, kept_sha256=lambda d: [hashlib.sha256(k).hexdigest() for k in d["kept"]])
    return cut


def remove_repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS, with_text: bool = True) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, kept) for every row of ``docs`` (doc_id, text).

    A word is removed if a window of ``size`` words covers it whose word sequence also starts in
    a document with a smaller doc_id.  Windows are judged on the texts as given.  ``kept`` has
    the other words, joined by single spaces; it is left out without ``with_text``.

    1. The window hashes of many texts at a time are dealt out by ranges of hashes, packed as
       bytes: eight for a window.
    2. Each range finds the lowest document of each hash and answers with the windows of higher ones.
    3. Each bucket of documents meets its answers, and overlapping windows merge into the spans
       that are cut out.

    Null and blank texts have no words.  Rows without doc_id are kept whole and compared with
    none; rows that repeat a doc_id don't remove each other's words.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = total // COUNT_BYTES + 1, total // CUT_BYTES + 1
    dealt = docs.where("doc_id is not null and text is not null").mapInPandas(
        _deal(size, parts), HASH_ROWS)
    repeats = dealt.groupBy("part").applyInPandas(find_repeats(buckets), "bucket long, marks binary")

    @F.pandas_udf("long")
    def bucket(ids: pd.Series) -> pd.Series:
        # Rows without an id are spread by their place in the batch.
        return pd.Series(bucket_of(ids.where(ids.notna(), pd.Series(range(len(ids)))).to_numpy(np.int64), buckets))

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    cut = docs.withColumn("bucket", bucket("doc_id")).groupBy("bucket").cogroup(repeats.groupBy("bucket"))
    if with_text:
        return cut.applyInPandas(_cut(size), f"{schema}, kept binary").withColumn("kept", F.col("kept").cast("string"))
    return cut.applyInPandas(lambda key, a, b: _cut(size)(key, a, b).drop(columns="kept"), schema)
