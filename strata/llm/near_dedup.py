"""Near-duplicate documents by SuperMinHash, banding, full verification and union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import connected_components, join_found
from strata.llm.stages import save
from strata.llm.words import LOWER, find_words, hash_windows, hash_words, mix, slabs

SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 85
# Values of a signature, and how often two texts at the least similarity may share no band.
SIGNATURE, MISSED = 196, 1 / 50_000
# Texts whose words are hashed together, in bytes.
SLAB_BYTES = 4 << 20
# Largest part of a candidate group that one task compares: documents and shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 1_000_000
EMPTY = np.uint32(0xFFFFFFFF)
# Bits that tell which documents' texts are worth a shuffle: 8 MB, whatever the corpus.
FILTER_BITS = 1 << 26


def shingle_sets(texts: list[bytes | None], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin.

    A text with fewer than ``size`` words has its whole word sequence as its one shingle, a
    text without words has none.
    """
    words = find_words(texts, LOWER)
    hashes, counts = hash_words(words), words.counts()
    windows = hash_windows(hashes, size)
    room = np.maximum(counts - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), room)
    start = words.first[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(room) - room, room)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [hash_windows(hashes[words.first[i]:words.first[i + 1]], int(counts[i]))[0] for i in short]
    values = np.concatenate([windows[start], np.array(whole, np.uint64)])
    owner = np.concatenate([owner, short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(counts) + 1))


def super_min_hash(values: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signatures: one row of ``size`` integers per set.

    Each element visits the ``size`` places in a random order of its own.  At its j-th visit it
    offers j plus a random fraction, and every place keeps its lowest offer.  Once all places
    of a set are taken after step j, later offers are higher, so the set stops there: a set of
    hundreds of elements needs two or three steps.  All sets of a batch take a step together.
    """
    sets = len(first) - 1
    out = np.full(sets * size, EMPTY, np.uint32)
    owner = np.repeat(np.arange(sets), np.diff(first))
    swaps: list[np.ndarray] = []
    for step in range(size):
        if not len(values):
            break
        draw = mix(values + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        swap = (step + (draw >> np.uint64(40)) % np.uint64(size - step)).astype(np.int32)
        place = swap.copy()
        for i in range(step - 1, -1, -1):  # what earlier exchanges of this element put there
            place[place == swaps[i]] = i
        offer = ((step << 24) | (draw & np.uint64(0xFFFFFF))).astype(np.uint32)
        np.minimum.at(out, owner * size + place, offer)
        going = ~(out.reshape(sets, size) != EMPTY).all(1)[owner]
        values, owner = values[going], owner[going]
        swaps = [s[going] for s in [*swaps, swap]]
    return out.reshape(sets, size)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def band_shape(min_pct: int) -> tuple[int, int]:
    """How many bands a signature is cut into, and the values in each: the longest bands, which
    bring the fewest candidates, that miss at most ``MISSED`` of the pairs at ``min_pct``."""
    for rows in range(SIGNATURE, 1, -1):
        bands = SIGNATURE // rows
        if (1 - (min_pct / 100) ** rows) ** bands <= MISSED:
            return bands, rows
    return SIGNATURE, 1


def _sketches(n_bands: int, n_rows: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            for part in slabs((len(t or b"") for t in texts), SLAB_BYTES):
                values, first = shingle_sets(texts[part])
                signs = super_min_hash(values, first, n_bands * n_rows)
                bands = np.zeros((len(signs), n_bands), np.uint64)
                for row in range(n_rows):
                    bands = mix(bands + signs[:, row::n_rows] + np.uint64(1))
                bands = mix(bands + np.arange(n_bands, dtype=np.uint64)).view(np.int64)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part].array,
                    "n_shingles": np.diff(first),
                    "set_a": _sums(mix(values), first).view(np.int64),
                    "set_b": _sums(mix(values ^ np.uint64(0x5851F42D4C957F2D)), first).view(np.int64),
                    "bands": list(bands)})
    return sketch


class Groups:
    """Union-find over 0..n-1; a group is named by its lowest member."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)


def verified_links(values: np.ndarray, first: np.ndarray, min_pct: int) -> Groups:
    """Join all sets of which 100 * intersection >= ``min_pct`` * union, on their full contents."""
    sizes = np.diff(first)
    _, codes = np.unique(values, return_inverse=True)
    marked = np.zeros(len(values) + 1, np.int64)
    groups = Groups(len(sizes))
    for i in range(len(sizes) - 1):
        own = codes[first[i]:first[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes[first[i + 1]:]], first[i + 1:-1] - first[i + 1])
        marked[own] = 0
        union = sizes[i] + sizes[i + 1:] - common
        for j in np.flatnonzero(100 * common >= min_pct * union):
            groups.join(i, i + 1 + int(j))
    return groups


def _compare_block(min_pct: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        sets = [shingle_sets(list(rows["text"].iloc[p])) for p in slabs(rows["text"].map(len), SLAB_BYTES)]
        sizes = np.concatenate([np.diff(f) for _, f in sets])
        groups = verified_links(np.concatenate([v for v, _ in sets]), np.cumsum([0, *sizes]), min_pct)
        ids = rows["doc_id"].to_numpy()
        roots = np.array([groups.root(i) for i in range(len(ids))])
        return pd.DataFrame({"a": ids, "b": ids[roots]})[roots != np.arange(len(ids))]
    return compare


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is in ``ids`` (node), and a few others: one bit stands for many ids."""
    place = F.pmod(F.xxhash64(F.col("node")), F.lit(FILTER_BITS)) + 1
    rows = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()  # 2048 rows of 4 kB at most
    marked = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in rows:
        marked[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(marked.ravel())

    @F.pandas_udf("boolean")
    def found(places: pd.Series) -> pd.Series:
        at = places.fillna(1).to_numpy(np.int64) - 1
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return docs.where(found(F.pmod(F.xxhash64(F.col("doc_id")), F.lit(FILTER_BITS)) + 1))


def near_duplicates(docs: DataFrame, min_pct: int = MIN_SIMILARITY_PCT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Texts are compared as sets of five-word shingles, with A-Z in lower case.  Documents are
    linked if 100 * intersection >= ``min_pct`` * union; a component is the lowest doc_id that
    links reach, and only the document of that id is kept.

    1. Every text gets a SuperMinHash signature, cut into bands.
    2. Texts with equal sets are one class, named by its lowest doc_id.
    3. Classes that share a band are candidates; candidates that hang together form a group.
    4. The full sets within a group are compared.  A large group is cut into blocks, and every
       pair of blocks is compared in a task of its own; a task returns at most one link for
       each of its documents.
    5. The links are joined to components.

    Null and blank texts have no shingles and are linked with nothing.  Rows without doc_id are
    kept, alone, with a null component.  Rows that repeat a doc_id share its component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = save(docs.mapInPandas(
        _sketches(*band_shape(min_pct)), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    named = ["n_shingles", "set_a", "set_b"]
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*named).agg(
        F.min("doc_id").alias("class_id"), F.min("bands").alias("bands"))
    classes = save(classes, "classes")

    members = classes.select("class_id", F.explode("bands").alias("band"))
    shared = save(members.groupBy("band").agg(F.min("class_id").alias("low"), F.count("*").alias("n")).where("n > 1"), "bands")
    candidates = join_found(members, shared, "band").where("class_id > low").select(
        F.col("class_id").alias("a"), F.col("low").alias("b"))
    groups = save(connected_components(candidates).join(
        classes.select(F.col("class_id").alias("node"), "n_shingles"), "node"), "groups")

    blocks = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = groups.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    tasks = placed.select(
        F.col("node").alias("doc_id"), "component", "own",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).select(
        "doc_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    # A doc_id that occurs twice brings both of its texts; either may link it.
    links = tasks.join(_likely(docs, groups), "doc_id").groupBy("component", "i", "j").applyInPandas(
        _compare_block(min_pct), "a long, b long")
    components = connected_components(links).withColumnRenamed("node", "class_id")

    found = classes.drop("bands").join(components, "class_id", "left").select(
        *named, F.coalesce("component", "class_id").alias("component_id"))
    return sketches.drop("bands").join(found, named, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"))
