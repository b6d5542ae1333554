import os
import shutil

import pytest
from pyspark.sql import functions as F

from strata.operators import models as ops
from strata.operators import sentiment
from strata.operators.text import ngram_feature_column, with_ngrams
from strata.plans import models as plans
from strata.plans import sentiment_job as job
from strata.session import fresh_path
from strata.sources import model_store
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vocabulary_matches_sql(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(plans.fit_vocabulary(spark, d), d, plans.FIT_VOCABULARY_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_count_vectors_match_sql(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(plans.count_vectors(spark, d), d, plans.COUNT_VECTORS_SQL)


def test_mllib_vocabulary_is_the_same_set(spark, sf001):
    comments, _, labels = plans._inputs(spark, sf001)
    training = plans.training_rows(comments, labels)
    fitted = set(ops.fit_count_vectorizer(training).vocabulary)
    assert fitted == {r.term for r in ops.vocabulary(training).collect()}
    assert "" in fitted


def test_split_is_repeatable_and_balanced(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    a = plans.train_test_split(spark, d)
    b = plans.train_test_split(spark, d).repartition(7)
    pairs = {(r.id, r.half) for r in a.collect()}
    assert pairs == {(r.id, r.half) for r in b.collect()}
    halves = {}
    for i, h in pairs:
        halves.setdefault(i, set()).add(h)
    assert all(len(h) == 1 for h in halves.values())
    n = a.count()
    share = a.where("half = 'train'").count() / n
    assert n >= 1000 and abs(share - 0.5) <= 0.03


def test_copies_share_a_fold_and_each_class_is_in_all(spark):
    rows = spark.range(2000).select((F.col("id") % 1000).cast("string").alias("id"),
                                    (F.col("id") % 1000 % 7 == 0).cast("int").alias("y"))
    dealt = ops.deal_folds(rows, 5)
    assert dealt.groupBy("id").agg(F.countDistinct("fold").alias("n")).where("n > 1").count() == 0
    assert dealt.select("y", "fold").distinct().count() == 10


def test_job_honours_its_filter_setting(spark, sf0001):
    inputs = job.job_inputs(sf0001)
    comments, stories = (spark.read.parquet(inputs[n]) for n in ("comments", "submissions"))
    for drop in ("both", "either"):
        stages = job.SentimentStages(spark, inputs, fresh_path(spark, "job"), job.JobSettings(drop=drop, max_iter=2))
        assert stages.facts().count() == sentiment.comment_story_rows(comments, stories, drop).count()


def test_separable_toy_set_is_learnt(spark):
    # Made-up feature lists: 'good' marks the positive class, 'bad' the negative one.
    rows = [(f"g{i}", 1, 0, ["good", "x"]) for i in range(30)] + \
           [(f"b{i}", 0, 1, ["bad", "x"]) for i in range(30)]
    df = spark.createDataFrame(rows, "id string, poslabel int, neglabel int, features array<string>")
    unit = ops.train_unit(df, ops.fit_count_vectorizer(df, min_df=1))
    scored = {r.id: (r.p_pos, r.p_neg) for r in ops.score(unit, df).collect()}
    assert scored["g0"][0] > 0.5 > scored["b0"][0]
    assert scored["b0"][1] > 0.5 > scored["g0"][1]
    assert all(0 <= p <= 1 for pair in scored.values() for p in pair)


def test_tokens_score_like_their_features(spark):
    # Made-up comments with marks, joined words, no words at all and a null text.
    bodies = ["good x_y day. bad", "good x y day", "a b_c, a_b c", "a b c", "...", "", None, "bad. bad bad bad"] * 5
    df = spark.createDataFrame([(str(i), b, i % 3 % 2, i % 2) for i, b in enumerate(bodies)], "id string, body string, poslabel int, neglabel int")
    rows = with_ngrams(df).select(*df.columns, "tokens", F.coalesce(ngram_feature_column(), F.array().cast("array<string>")).alias("features"))
    unit = ops.train_unit(rows, ops.fit_count_vectorizer(rows, min_df=1), reg_param=0.01)
    by_tokens, by_features = ops.score(unit, rows), ops.score(unit, rows.drop("tokens"))
    for a, b in zip(by_tokens.orderBy("id").collect(), by_features.orderBy("id").collect(), strict=True):
        assert a.id == b.id and (a.p_pos, a.p_neg) == pytest.approx((b.p_pos, b.p_neg), abs=1e-12)
    # No n-gram list is built for rows whose tokens are known.
    plan = by_tokens.select("id", "p_pos")._jdf.queryExecution().optimizedPlan().toString()
    assert "zip_with" not in plan


def test_texts_score_like_their_features(spark):
    # Made-up comments with links, symbols, marks, no words at all and a null text.
    bodies = ["Good x_y day. bad", "[good](http://a.b) 'x' -y day", "a b_c, a_b c", "...", "", " ", None, "bad. bad bad bad"] * 5
    df = spark.createDataFrame([(str(i), b, i % 3 % 2, i % 2) for i, b in enumerate(bodies)], "id string, body string, poslabel int, neglabel int")
    rows = with_ngrams(df).select(*df.columns, "tokens", F.coalesce(ngram_feature_column(), F.array().cast("array<string>")).alias("features"))
    unit = ops.train_unit(rows, ops.fit_count_vectorizer(rows, min_df=1), reg_param=0.01)
    by_texts, by_features = ops.score(unit, rows, "body"), ops.score(unit, rows.drop("tokens"))
    for a, b in zip(by_texts.orderBy("id").collect(), by_features.orderBy("id").collect(), strict=True):
        assert a.id == b.id and (a.p_pos, a.p_neg) == pytest.approx((b.p_pos, b.p_neg), abs=1e-12)
    # Texts are cleaned where they are scored, not once more before.
    assert "regexp_replace" not in by_texts.select("id", "p_pos")._jdf.queryExecution().optimizedPlan().toString()


def test_counts_are_not_shuffled_to_meet_the_vocabulary(spark, sf0001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plans.count_vectors(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [term" in plan


def test_exact_auc_against_pairs(spark):
    data = [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1), (0.2, 0), (0.4, 1)]
    df = spark.createDataFrame(data, "s double, y int")
    pos = [s for s, y in data if y == 1]
    neg = [s for s, y in data if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert ops.roc_auc(df, "s", "y") == pytest.approx(brute, abs=1e-12)
    assert ops.roc_auc(df.where("y = 1"), "s", "y") is None


def test_model_round_trip_and_incomplete_units(spark, sf001):
    comments, submissions, labels = plans._inputs(spark, sf001)
    fitted = plans.fit_models(plans.training_rows(comments, labels))
    rows = plans.scoring_rows(comments, submissions)
    before = ops.score(fitted.unit, rows).select("id", "p_pos", "p_neg").collect()
    path = fresh_path(spark, "unit")
    model_store.save_unit(spark, fitted.unit, path)
    after = ops.score(model_store.load_unit(spark, path), rows).select("id", "p_pos", "p_neg").collect()
    for a, b in zip(sorted(before), sorted(after)):
        assert a.id == b.id and abs(a.p_pos - b.p_pos) < 1e-12 and abs(a.p_neg - b.p_neg) < 1e-12
    unmarked = fresh_path(spark, "unit")
    fitted.unit.write().save(unmarked)
    with pytest.raises(model_store.IncompleteModelError):
        model_store.load_unit(spark, unmarked)
    stages = os.path.join(path, "stages")
    shutil.rmtree(os.path.join(stages, sorted(os.listdir(stages))[1]))
    with pytest.raises(model_store.IncompleteModelError):
        model_store.load_unit(spark, path)


def _facts(result):
    return sorted(tuple(r) for r in result.facts.collect())


def test_job_resumes_after_a_stop(spark, sf001):
    inputs = job.job_inputs(sf001)
    clean = job.run_sentiment_job(spark, inputs, fresh_path(spark, "job"))
    assert set(clean.metrics["auc_test"]) == {"poslabel", "neglabel"}
    root = fresh_path(spark, "job")
    with pytest.raises(job.JobStopped):
        job.run_sentiment_job(spark, inputs, root, stop_after="model")
    resumed = job.run_sentiment_job(spark, inputs, root)
    assert set(resumed.reused) >= {"training", "model", "copy_comments"}
    assert set(resumed.built) == {"scored", "facts", "reports"}
    # The model unit is refitted from scratch in each root; compare both runs' facts
    # through the saved unit of the resumed root instead of across roots.
    again = job.run_sentiment_job(spark, inputs, root)
    assert again.built == [] and _facts(again) == _facts(resumed)
    changed = job.run_sentiment_job(spark, inputs, root, job.JobSettings(pos_threshold=0.3))
    assert set(changed.built) == {"scored", "facts", "reports"} and "model" in changed.reused
    for name, folder in again.reports.items():
        assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1, name


def test_half_written_stage_is_never_read(spark, sf001):
    from strata.sources.stages import StageStore
    store = StageStore(spark, fresh_path(spark, "stages"))
    partial = os.path.join(store.base("t", "fp"), "attempt-partial")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")
    out = store.table("t", "fp", lambda: spark.range(3))
    assert out.count() == 3 and store.built == ["t"]
    again = StageStore(spark, store.root)
    assert again.table("t", "fp", lambda: spark.range(5)).count() == 3 and again.reused == ["t"]


def test_a_cut_off_marker_counts_as_unfinished(spark):
    from strata.sources.stages import MARKER, StageStore
    store = StageStore(spark, fresh_path(spark, "stages"))
    partial = os.path.join(store.base("t", "fp"), "attempt-0")
    os.makedirs(partial)
    open(os.path.join(partial, MARKER), "w").close()
    assert store.table("t", "fp", lambda: spark.range(3)).count() == 3 and store.built == ["t"]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_stance_terms_match_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same_rows(plans.stance_terms(spark, folder), folder, plans.STANCE_TERMS_SQL)


def test_refreshed_classifiers_stay_unless_the_new_ones_are_better(spark):
    # Made-up features: 'good' tells the positive rows only in the later delivery.
    def rows(first, n, telling):
        return [(f"{first + i}", i % 2, 1 - i % 2, ["good" if i % 2 == 1 and telling else "word"], "test" if i % 4 > 1 else "train")
                for i in range(n)]

    schema = "id string, poslabel int, neglabel int, features array<string>, half string"
    old = spark.createDataFrame(rows(0, 80, False), schema)
    both = old.unionByName(spark.createDataFrame(rows(100, 120, True), schema))
    saved = plans.save_classifiers(spark, old, fresh_path(spark, "classifiers"))
    folder = fresh_path(spark, "classifiers")
    better = {r.target: r for r in plans.refresh_classifiers(spark, saved, both, folder).collect()}
    assert {(r.n_old, r.n_new, r.auc_old, r.kept) for r in better.values()} == {(40, 100, 0.5, "new")}
    kept = model_store.load_unit(spark, f"{folder}/poslabel")
    assert kept.stages[0].vocabulary == ["good", "word"] and model_store.rows_fitted(spark, f"{folder}/poslabel") == 100
    same = plans.refresh_classifiers(spark, saved, old, fresh_path(spark, "classifiers")).collect()
    assert {r.kept for r in same} == {"old"}
    one_label = old.where("poslabel = 1 or half = 'train'")
    assert {(r.auc_new, r.kept) for r in plans.refresh_classifiers(spark, saved, one_label, fresh_path(spark, "classifiers")).collect()} == {(None, "old")}
