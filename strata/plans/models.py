"""Sentiment model jobs: vocabulary, count vectors, split, training, validation, scoring.

They share the fingerprinted stages of the sentiment job, so the training rows and
the model unit are built once per set of inputs and settings and then reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import models as ops
from strata.operators.models import FittedModels, evaluate_held_out, fit_models, scoring_rows, training_rows
from strata.plans.sentiment_job import stages_for
from strata.plans.sentiment import PASSES_SQL, STORY_ID_SQL
from strata.plans.text import FEATURED_COMMENTS_SQL
from strata.sources import model_store
from strata.sources.tables import read_table, written

# Re-exported for callers that fit their own models from training rows.
__all__ = ["FittedModels", "evaluate_held_out", "fit_models", "scoring_rows", "training_rows"]

# A vocabulary of at most this many items is sent to every task, so that the counts are not shuffled to meet it.
SENT_TERMS = 4_000_000


def _inputs(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "comments"), read_table(spark, tables_dir, "submissions"),
            read_table(spark, tables_dir, "comment_labels"))


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-gram items found in at least ten training rows."""
    return ops.vocabulary(stages_for(spark, tables_dir).training())


def count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw vocabulary counts of each comment to score, by term."""
    stages = stages_for(spark, tables_dir)
    copies = stages.copies()
    vocab = written(ops.vocabulary(stages.training()), "vocabulary")
    if vocab.count() <= SENT_TERMS:
        vocab = F.broadcast(vocab)
    return ops.count_vectors(scoring_rows(copies["comments"], copies["submissions"]), vocab)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with their repeatable half."""
    return stages_for(spark, tables_dir).training().select("id", "label", "poslabel", "neglabel", "half")


def train_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit (or reuse) both classifiers and report their held-out AUC."""
    metrics = stages_for(spark, tables_dir).metrics()
    rows = [(t, metrics["n_train"], metrics["auc_test"][t]) for t in ops.TARGETS]
    return spark.createDataFrame(rows, "target string, n_train long, auc_test double")


def classifier_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out hits and errors of both classifiers at every threshold, to choose thresholds by."""
    stages = stages_for(spark, tables_dir)
    # Only a null body has no features at all.
    held_out = stages.training().where((F.col("half") == "test") & (F.size("features") > 0))
    return ops.threshold_counts(ops.score(stages.model(), held_out))


def cross_validate(spark: SparkSession, tables_dir: str, grid=(ops.REG_PARAM,)) -> DataFrame:
    """Five-fold search over the penalty for each classifier, on the fitting half."""
    stages = stages_for(spark, tables_dir)
    training = stages.training()
    vectorizer = stages.model().stages[0]
    fitting = training.where(F.col("half") == "train")
    rows = []
    for target in ops.TARGETS:
        metrics, _ = ops.cross_validate(fitting, vectorizer, target, grid)
        best = max(metrics, key=lambda m: (m[1], -m[0]))
        rows += [(target, float(reg), float(auc), reg == best[0]) for reg, auc in metrics]
    return spark.createDataFrame(rows, "target string, reg_param double, mean_auc double, chosen boolean")


def score_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative probabilities of every comment to score.

    These are the job's scored rows, scored once by the saved model unit and kept
    as a stage.
    """
    return stages_for(spark, tables_dir).scored().select("id", "p_pos", "p_neg")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score with the model unit loaded back from its saved folder."""
    stages = stages_for(spark, tables_dir)
    loaded = model_store.load_unit(spark, stages.model_path())
    copies = stages.copies()
    rows = scoring_rows(copies["comments"], copies["submissions"])
    return ops.score(loaded, rows, "body").select("id", "p_pos", "p_neg")


def stance_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vocabulary items tell a positive or negative stance from the rest."""
    return ops.stance_terms(stages_for(spark, tables_dir).training())


def save_classifiers(spark: SparkSession, training: DataFrame, path: str) -> str:
    """Fit both classifiers on the 'train' half of ``training`` and save them with their vocabulary."""
    fitted = fit_models(training)
    model_store.save_unit(spark, fitted.unit, path, ops.fitting_rows(fitted.training, fitted.fit_rows).count())
    return path


def refresh_classifiers(spark: SparkSession, saved: str, training: DataFrame, folder: str) -> DataFrame:
    """Fit new classifiers on ``training`` and keep, for each target, the better of the new and the saved one.

    ``target, n_old, n_new, auc_old, auc_new, kept``.  Both are judged on the 'test' half of ``training``,
    which holds the rows of ``saved`` too and fits no model.  The saved one stays unless the new one
    is strictly better.  The unit that a target keeps is written to ``folder/<target>``, where
    ``model_store.load_unit`` finds it with its vocabulary.
    """
    paths = {"old": saved, "new": save_classifiers(spark, training, f"{folder}/new")}
    units = {age: model_store.load_unit(spark, path) for age, path in paths.items()}
    n = {age: model_store.rows_fitted(spark, path) for age, path in paths.items()}
    judged = {age: ops.score(unit, training.where(F.col("half") == "test")) for age, unit in units.items()}
    rows = []
    for target, p in zip(ops.TARGETS, ("p_pos", "p_neg")):
        auc = {age: ops.roc_auc(scored, p, target) for age, scored in judged.items()}
        kept = "new" if auc["new"] is not None and auc["new"] > auc["old"] else "old"
        model_store.save_unit(spark, units[kept], f"{folder}/{target}", n[kept])
        rows.append((target, n["old"], n["new"], auc["old"], auc["new"], kept))
    return spark.createDataFrame(rows, "target string, n_old long, n_new long, auc_old double, auc_new double, kept string")


FIT_VOCABULARY_SQL = f"""
WITH f AS ({FEATURED_COMMENTS_SQL}),
tr AS (SELECT row_number() OVER () AS rid, f.features FROM comment_labels l JOIN f ON l.Input_id = f.id)
SELECT term FROM (SELECT DISTINCT rid, unnest(features) AS term FROM tr) GROUP BY term HAVING count(*) >= 10
"""

COUNT_VECTORS_SQL = f"""
WITH c AS ({FEATURED_COMMENTS_SQL}),
v AS ({FIT_VOCABULARY_SQL}),
sr AS (SELECT row_number() OVER () AS rid, c.id, c.features FROM c JOIN submissions s ON {STORY_ID_SQL} = s.id
       WHERE {PASSES_SQL.replace('body', 'c.body')}),
e AS (SELECT rid, id, unnest(features) AS term FROM sr)
SELECT id, term, count(*) AS count FROM e WHERE term IN (SELECT term FROM v) GROUP BY rid, id, term
"""

STANCE_TERMS_SQL = f"""
WITH f AS ({FEATURED_COMMENTS_SQL}),
r AS (SELECT row_number() OVER () AS rid, f.features, coalesce(l.labeldjt = 1, false)::INT AS poslabel,
             coalesce(l.labeldjt = -1, false)::INT AS neglabel
      FROM comment_labels l JOIN f ON l.Input_id = f.id JOIN (SELECT DISTINCT id FROM comments WHERE body IS NOT NULL) USING (id)),
y AS (UNPIVOT (SELECT rid, poslabel, neglabel FROM r) ON poslabel, neglabel INTO NAME target VALUE y),
t AS (SELECT target, count(*)::DOUBLE AS n, sum(y)::DOUBLE AS ones FROM y GROUP BY target),
i AS (SELECT term, target, count(*) AS rows_with, sum(y)::DOUBLE AS a
      FROM (SELECT DISTINCT rid, unnest(features) AS term FROM r) JOIN y USING (rid) GROUP BY ALL HAVING count(*) >= 10),
q AS (SELECT term, target, rows_with, a, rows_with - a AS b, ones - a AS c, n - rows_with - (ones - a) AS d, n FROM i JOIN t USING (target))
SELECT term, target, rows_with, a / nullif(a + b, 0) AS share_with, c / nullif(c + d, 0) AS share_without,
       n * (a * d - b * c) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_squared
FROM q
"""
