"""Loads under rules, later deliveries to an index and to the sentiment job, and its reports."""

import os

import pytest
from pyspark.sql import functions as F

from strata.operators import models as model_ops
from strata.operators import search as search_ops
from strata.operators import sentiment
from strata.plans import integrity, models, search
from strata.plans import sentiment_job as job
from strata.session import fresh_path
from strata.sources.sinks import read_csv_report, write_csv_report
from strata.sources.tables import read_table
from tests.oracle import assert_same_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejected_songs_match_sql(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(integrity.checked_song_load(spark, d), d, integrity.CHECKED_SONG_LOAD_SQL)


def test_an_updated_index_equals_a_new_one(spark):
    # Made-up songs; 2 is changed, 4 is new, 3 is withdrawn.
    before = spark.createDataFrame([(1, "red sky"), (2, "red sea"), (3, "blue"), (5, None)], "song_id long, lyrics string")
    changed = spark.createDataFrame([(2, "green sea sea"), (4, "red blue"), (3, "late")], "song_id long, lyrics string")
    after = spark.createDataFrame([(1, "red sky"), (2, "green sea sea"), (4, "red blue"), (5, None)], "song_id long, lyrics string")
    gone = spark.createDataFrame([(3,), (9,)], "song_id long")
    root = fresh_path(spark, "index-test")
    index = search.build_search_index(spark, before, root, "v1")
    updated = search.update_search_index(spark, index, changed, gone, root)
    assert sorted(spark_rows(updated.weights)) == sorted(spark_rows(search_ops.tfidf_index(search_ops.term_counts(after), after)))
    assert updated.version != index.version
    assert search.update_search_index(spark, updated, changed, gone, root).version == updated.version
    assert search.update_search_index(spark, index, changed.limit(0), gone.limit(0), root).version == "v1"


def test_later_deliveries_extend_the_facts(spark, sf0001):
    inputs, root = job.job_inputs(sf0001), fresh_path(spark, "deliveries-test")
    parts = [dict(inputs), {}, {}]
    for name in ("comments", "submissions"):
        rows = spark.read.parquet(inputs[name])
        for i, part in enumerate(parts):
            part[name] = f"{root}/{i}/{name}"
            rows.where(F.pmod(F.xxhash64("id"), F.lit(3)) == i).write.parquet(part[name])
    # The first part holds few labelled comments, so any item qualifies for the vocabulary.
    settings = job.JobSettings(min_df=1, max_iter=2)
    stages = job.SentimentStages(spark, parts[0], f"{root}/job", settings)
    got = stages.append(parts[1:])
    everything = stages.score(*(spark.read.parquet(inputs[n]) for n in ("comments", "submissions")))
    assert sorted(spark_rows(got.facts)) == sorted(spark_rows(sentiment.sentiment_facts(everything)))
    again = job.SentimentStages(spark, parts[0], f"{root}/job", settings).append(parts[1:])
    assert again.built == [] and again.facts.count() == got.facts.count()


def test_reports_read_back_as_written(spark, sf0001):
    result = job.run_sentiment_job(spark, job.job_inputs(sf0001), fresh_path(spark, "job"))
    lines = job.read_reports(spark, result.reports).cache()
    assert {r.report for r in lines.select("report").distinct().collect()} == {*job.REPORTS, *job.TOP_REPORTS}
    for name, (report, line) in job.REPORTS.items():
        want = report(result.facts).orderBy(F.col(line).asc_nulls_last()).select(F.col(line).cast("string"), "pos_percent", "neg_percent")
        found = lines.where(F.col("report") == name).orderBy("position")
        assert spark_rows(found.select("value", "pos_percent", "neg_percent")) == spark_rows(want), name
        assert [r.position for r in found.collect()] == list(range(1, found.count() + 1))


def test_odd_titles_survive_a_report(spark):
    titles = [None, "", " a ", 'say "hi", you', "two\nlines", "old\r\nlines", "\r", "back\\slash\\", "#x", '"', "\t", "é,"]
    df = spark.createDataFrame([(i, t, i / 3) for i, t in enumerate(titles)], "n int, title string, share double")
    path = fresh_path(spark, "report")
    write_csv_report(df, path, ["n"])
    assert [tuple(r) for r in read_csv_report(spark, path, df.schema).collect()] == [tuple(r) for r in df.collect()]


def test_threshold_counts_against_rows(spark):
    rows = [(1, 0, 0.2, 0.0), (0, 1, 0.2000001, 1.0), (1, 0, 1.0, 0.25), (0, 0, 0.57, 0.999), (1, 0, 0.2, 0.29)]
    found = model_ops.threshold_counts(spark.createDataFrame(rows, "poslabel int, neglabel int, p_pos double, p_neg double"))
    want = set()
    for target, y, p in (("poslabel", 0, 2), ("neglabel", 1, 3)):
        for t in range(101):
            hits = [(r[p] > t / 100, r[y] == 1) for r in rows]
            want.add((target, t, *(hits.count(c) for c in ((True, True), (True, False), (False, True), (False, False)))))
    assert {tuple(r) for r in found.collect()} == want


def test_held_out_auc_and_thresholds(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert all(r.auc_test >= 0.65 for r in models.train_classifiers(spark, d).collect())
    report = models.classifier_threshold_report(spark, d)
    held_out = read_table(spark, d, "comments").where("body is not null").select("id").join(
        models.train_test_split(spark, d).where("half = 'test'").select("id").distinct(), "id").count()
    totals = {sum(r[2:]) for r in report.collect()}
    assert report.count() == 202 and len(totals) == 1 and abs(totals.pop() - held_out) <= held_out * 0.02


def test_few_fitting_rows_bound_the_model(spark):
    rows = spark.range(4000).select(F.col("id").cast("string").alias("id"), F.array(F.concat(F.lit("w"), F.col("id") % 2000)).alias("features"),
                                    F.lit("train").alias("half"))
    fitting = model_ops.fitting_rows(rows, 100)
    assert 50 < fitting.count() < 160
    kept = model_ops.fit_count_vectorizer(rows, min_df=2, fitted_on=fitting).vocabulary
    assert set(kept) == {r.features[0] for r in fitting.collect()}
