import random

import numpy as np
from pyspark.sql import functions as F

from strata.llm import graph
from strata.llm.graph import connected_components
from strata.llm.near_dedup import band_shape, near_duplicates, super_min_hash
from strata.llm.words import mix

SCHEMA = "doc_id long, text string, n_shingles string, component_id string"


def shingles(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = folded.replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    """Components by comparing every pair."""
    sets = [(i, shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i), root(i) == i) for i, s in sets}


def made_up_texts():
    """Invented texts: chains of ever more edits, exact copies, short and blank ones."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    texts = []
    for _ in range(30):
        words = rng.choices(vocabulary, k=rng.randint(80, 200))
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts += [texts[0], texts[0].upper(), "one two", "one  two", "ONE\ttwo", "", " \n", None, "é É", "É é", "x"]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def test_components_equal_those_of_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == expected(rows)
    assert len({c for _, c, _ in found.values()}) < len(rows) - 20


def test_repeated_and_missing_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "a b"), (None, None)], "doc_id long, text string")
    found = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert found == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True), (None, 1, None, True)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_bands_follow_the_least_similarity():
    assert (band_shape(80), band_shape(85)) == ((39, 5), (28, 7))
    for pct in range(10, 101):
        bands, rows = band_shape(pct)
        assert bands * rows <= 196 and (1 - (pct / 100) ** rows) ** bands <= 1 / 50_000


def test_signatures_estimate_similarity():
    values = mix(np.arange(3000, dtype=np.uint64))
    a, b = super_min_hash(np.concatenate([values[:2000], values[500:]]), np.array([0, 2000, 4500]), 196)
    assert abs((a == b).mean() - 0.5) < 0.12
    one = super_min_hash(values[:1], np.array([0, 1, 1]), 196)
    assert len(set(one[0] >> 24)) == 196 and (one[1] == 0xFFFFFFFF).all()


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id as a", "id - 1 as b").union(spark.sql("select 100L, 200L"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(60)} | {100: 100, 200: 100}


def test_rows_of_frequent_and_rare_keys_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(graph, "FREQUENT_KEYS", 2)
    rows = spark.range(100).selectExpr("floor(sqrt(id)) as key", "id as value")
    found = rows.groupBy("key").agg(F.min("value").alias("low"), F.count("*").alias("n")).where("key <> 3")
    got = sorted(tuple(r) for r in graph.join_found(rows, found, "key").select("key", "value", "low").collect())
    assert got == [(int(i ** 0.5), i, int(i ** 0.5) ** 2) for i in range(100) if not 9 <= i < 16]
