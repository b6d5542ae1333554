import math
import random
import re
from collections import Counter

import pytest

from strata.llm import lexical_search
from strata.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items):
    """Every document scored for every item."""
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 100 - 25 + 25 * c.total() * n // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 12 * m))
                                for t in terms(text)), doc))
        yield from ((item, k, doc, -s) for k, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:20], 1))


@pytest.mark.parametrize("block", [1000, 3])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    rng = random.Random(3)
    words = ["".join(rng.choices("abcÉé19", k=rng.randint(1, 3))) for _ in range(200)]
    text = lambda most: "".join(rng.choice(words).title() + rng.choice([" ", ", ", "\n", "_"]) for _ in range(int(most ** rng.random())))
    docs = [(i, text(900)) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "abc " * 200_000)]
    items = [(i, text(60)) for i in range(8)] + [(20, docs[5][1]), (21, None), (22, "--"), (23, "neverseen")]
    schema = "id long, text string, score string, item string"
    table = lambda rows: spark.createDataFrame([(*r, "x", "y") for r in rows], schema)
    found = best_documents(table(docs).repartition(5).withColumnRenamed("id", "doc_id"), table(items + items[:1]).withColumnRenamed("id", "item_id"))
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert best_documents(docs.limit(0), items).collect() == []
    assert best_documents(docs, items.limit(0)).collect() == []
