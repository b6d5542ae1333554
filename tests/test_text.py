import pytest

from strata.operators import text as ops
from strata.plans import text as plans
from tests.oracle import assert_same_rows

CASES = [
    (plans.strip_links, plans.STRIP_LINKS_SQL),
    (plans.strip_symbols, plans.STRIP_SYMBOLS_SQL),
    (plans.tokenize_text, plans.TOKENIZE_TEXT_SQL),
    (plans.clause_ngrams, plans.CLAUSE_NGRAMS_SQL),
    (plans.sanitize_text, plans.SANITIZE_TEXT_SQL),
    (plans.ngram_features, plans.NGRAM_FEATURES_SQL),
    (plans.clean_features, plans.CLEAN_FEATURES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_cleaning_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_cleaning_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


WORKED = [
    ("Hello, big world. Bye", "hello , big world . bye", "hello big world bye", "big_world", ""),
    ("It works.", "it works.", "it works.", "it_works.", ""),
    ("I can't re-run", "i can't re-run", "i can't re-run", "i_can't can't_re-run", "i_can't_re-run"),
    ("see [docs](https://x.org/a) now", "see docs now", "see docs now", "see_docs docs_now", "see_docs_now"),
    ("go www.x.org now", "go now", "go now", "go_now", ""),
    ("wow!!! ok", "wow ! ! ! ok", "wow ok", "", ""),
    ("$5 or $6", "$5 or 6", "$5 or 6", "$5_or or_6", "$5_or_6"),
    ("&gt; so true", "&gt ; so true", "&gt so true", "so_true", ""),
    ("a\nb c", "a\nb c", "a\nb c", "a\nb_c", ""),
    ("", "", "", "", ""),
    ("x\\ny [r](/r/sub/) z", "x y r z", "x y r z", "x_y y_r r_z", "x_y_r y_r_z"),
]


def test_hand_traced_examples(spark):
    # Made-up comment bodies, each traced through the cleaning rules by hand.
    df = spark.createDataFrame([(str(i), w[0]) for i, w in enumerate(WORKED)], "id string, body string")
    got = {r.id: tuple(r)[1:] for r in ops.sanitize_text(df).collect()}
    for i, w in enumerate(WORKED):
        assert got[str(i)] == w[1:], w[0]


def test_null_and_empty_bodies(spark):
    df = spark.createDataFrame([("n", None), ("e", "")], "id string, body string")
    feats = {r.id: r.features for r in ops.ngram_features(df).collect()}
    assert feats == {"n": None, "e": ["", "", ""]}
    row = ops.with_features(spark.createDataFrame([("h", "Hello, big world. Bye")], "id string, body string")).first()
    assert row.features == ["hello", "big", "world", "bye", "big_world", ""]


def test_no_ngram_spans_a_mark(spark, sf001):
    rows = plans.clause_ngrams(spark, sf001).where("n > 1").collect()
    marks = set(".!?,;:")
    for r in rows[:2000]:
        for g in r.ngrams or []:
            assert not any(part in marks for part in g.split("_"))


def test_cleaning_runs_once_per_row_and_without_python(spark, sf001):
    plan = plans.sanitize_text(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The long symbol pass appears once: the token array is projected before the n-gram lambdas read it.
    assert plan.count("regexp_replace") <= 20


def test_clean_mode_splits_line_breaks_and_final_marks(spark):
    # Made-up comment bodies.
    df = spark.createDataFrame([("1", "a\nb\tc"), ("2", "It works."), ("3", "")], "id string, body string")
    tokens = {r.id: r.tokens for r in ops.tokenize_text(df, mode="clean").collect()}
    assert tokens == {"1": ["a", "b", "c"], "2": ["it", "works", "."], "3": []}
    feats = {r.id: r.features for r in ops.ngram_features(df, mode="clean").collect()}
    assert feats["3"] == [] and feats["2"] == ["it", "works", "it_works"]
    standard = {r.id: r.tokens for r in ops.tokenize_text(df).collect()}
    assert standard["1"] == ["a\nb\tc"] and standard["2"] == ["it", "works."]


def test_clean_features_of_two_clauses(spark):
    # Made-up comment bodies.
    df = spark.createDataFrame([("1", "It works.\nReally so!"), ("2", ""), ("3", None)], "id string, body string")
    assert [tuple(r) for r in ops.sanitized_features(df).orderBy("id").collect()] == [
        ("1", "it works . really so !", "it works really so", "it_works really_so", "",
         ["it", "works", "really", "so", "it_works", "really_so"]),
        ("2", "", "", "", "", []),
        ("3", None, None, None, None, None)]
