"""The insults are invented words."""

import random

from strata.llm.toxicity import best_segments, fit_toxicity, least_ratio, toxic_passages

INSULTS = ["blorg", "snarfle", "grubwit"]


def all_segments(scores, offset=0):
    """The defining recursion: take the best segment (shortest, then leftmost), then both sides of it."""
    spans = [(-sum(scores[a:b]), b - a, a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not spans or min(spans)[0] >= 0:
        return []
    score, size, a = min(spans)
    return all_segments(scores[:a], offset) + [(offset + a, offset + a + size, -score)] \
        + all_segments(scores[a + size:], offset + a + size)


def test_segments_equal_the_recursive_definition():
    rng = random.Random(1)
    for _ in range(400):
        known = {p: rng.choice([-3.0, -1.0, 0.5, 1.0, 2.0, 4.0]) for p in range(12) if rng.random() < 0.5}
        scores = [known.get(p, -0.5) for p in range(12)]
        assert best_segments(list(known), list(known.values()), -0.5) == all_segments(scores)


def corpus(rng, n, first=0):
    vocabulary = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(300)]
    rows = []
    for i in range(first, first + n):
        words = rng.choices(vocabulary, k=rng.randint(20, 200))
        if toxic := int(rng.random() < 0.2):
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS).title() + "!")
        rows.append((i, " ".join(words), toxic))
    return rows


def test_unseen_documents_and_odd_rows(spark):
    rng = random.Random(2)
    rows = corpus(rng, 900)
    schema = "doc_id long, text string, toxic int"
    docs = spark.createDataFrame(rows + [(None, None, 0), (7000, "", 0), (7000, "", 0), (7001, "x " * 300_000, 0)], schema)
    labels = docs.where("doc_id % 3 > 0 or doc_id is null").select("doc_id", "toxic", "text")
    found = toxic_passages(docs, fit_toxicity(docs, labels)).collect()
    assert len(found) == len(rows) + 4
    truth = {i: t for i, _, t in rows}
    assert all((r.score >= 0.5) == bool(truth.get(r.doc_id)) for r in found if r.doc_id is None or r.doc_id % 3 == 0 or r.doc_id >= 7000)
    words = {i: t.split() for i, t, _ in rows}
    assert all("!" in words[r.doc_id][p.first_word] for r in found for p in r.passages)


def test_without_labels_every_text_scores_low(spark):
    docs = spark.createDataFrame(corpus(random.Random(3), 20), "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.limit(0))
    assert all(r.score < 0.5 for r in toxic_passages(docs, model).collect())
    assert toxic_passages(docs.limit(0), model).collect() == []


def test_the_word_threshold_follows_the_number_of_words():
    # Upper quantiles of the chi-squared distribution with one degree of freedom.
    assert abs(least_ratio(20) - 3.841) < 0.001 and abs(least_ratio(1000) - 10.828) < 0.001
    assert least_ratio(0) == least_ratio(1) == 0


def test_few_labelled_texts_are_enough(spark):
    # Made-up texts: every fourth holds the word that makes it toxic.
    rows = [(i, " ".join(f"w{i * 7 + k}" for k in range(9)) + (" vile" if i % 4 == 0 else " mild"), int(i % 4 == 0)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id < 28"), docs.select("doc_id", "toxic"))
    found = {r.doc_id: r.score >= 0.5 for r in toxic_passages(docs.where("doc_id >= 28"), model).collect()}
    assert found == {i: i % 4 == 0 for i in range(28, 40)}
