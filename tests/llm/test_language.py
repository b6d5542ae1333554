"""The languages and their words are invented."""

import random

from strata.llm.language import fit_profiles, identify_language

SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "ing", "eth", "ow"], "cc": ["ño", "cié", "ar", "es"]}


def texts(rng, n):
    for i in range(n):
        lang = rng.choice(list(SOUNDS))
        words = ["".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 80))]
        yield i, ", ".join(words).title(), lang


def test_unseen_texts_and_odd_rows(spark):
    rows = list(texts(random.Random(1), 400))
    odd = [(None, None, "aa"), (1000, "", "aa"), (1000, " 12 -- !", None), (1001, "Kalomi " * 300_000, None), (1002, "ююю", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = identify_language(docs, fit_profiles(docs.where("doc_id % 2 = 0"))).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    truth = {i: lang for i, _, lang in rows} | {None: "und", 1000: "und", 1001: "aa", 1002: "aa"}
    assert all(r.lang == truth[r.doc_id] for r in found if r.doc_id is None or r.doc_id % 2 or r.doc_id >= 1000)


def test_score_is_one_for_the_learnt_order_and_zero_without_common_letters(spark):
    docs = spark.createDataFrame([(1, "abc abd a", "aa")], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "abc abd a"), (2, "xyz")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in identify_language(asked, fit_profiles(docs)).collect()}
    assert scores[1] > 0.95 and scores[2] == 0


def test_without_texts_nothing_is_learnt(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert [r.lang for r in identify_language(docs, fit_profiles(docs)).collect()] == ["und"]
    assert identify_language(docs.limit(0), fit_profiles(docs.limit(0))).collect() == []
