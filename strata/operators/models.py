"""Features, splits, classifiers and evaluation for the comment-sentiment models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.scoring import item_table, probabilities
from strata.operators import sentiment
from strata.operators.text import ngram_feature_column, with_features, with_ngrams

TARGETS = ("poslabel", "neglabel")
MIN_DF = 10
MAX_ITER = 10
REG_PARAM = 1.0
# At most about this many labelled rows are used to fit the classifiers.
FIT_ROWS = 1_000_000
SPLIT_SEED = 0
SPLIT_WEIGHTS = (0.5, 0.5)


def roc_auc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Exact area under the ROC curve of ``score_col`` against 0/1 ``label_col``.

    The probability that a random positive row scores above a random negative
    row, ties counting one half.  MLlib's evaluator with ``numBins=0`` sorts the
    distinct scores across the cluster and integrates the full curve, so nothing
    is binned or collected.  None when either class is absent.
    """
    data = df.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(score_col).cast("double").alias("score"), F.col(label_col).cast("double").alias("label"))
    counts = data.agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    if not counts.n or not counts.pos or counts.pos == counts.n:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))


def vocabulary(rows: DataFrame, features_col: str = "features", min_df: int = MIN_DF) -> DataFrame:
    """``term``: items found in at least ``min_df`` rows (a row counts once per item).

    Computed as a distributed grouped count of each row's distinct items, so the
    set is never gathered in one place.
    """
    items = rows.select(F.explode(F.array_distinct(features_col)).alias("term"))
    return (items.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .where(F.col("df") >= min_df).select("term"))


def count_vectors(rows: DataFrame, vocab: DataFrame, features_col: str = "features",
                  id_col: str = "id") -> DataFrame:
    """``id, term, count``: raw counts of vocabulary items per row, one row per row and term.

    A row's items are counted inside the row: sorted, equal items form runs, and the
    distance from one run's first place to the next is a count.  Only distinct items
    are exploded, and repeated rows stay repeated in the output.
    """
    ordered = rows.select(id_col, F.sort_array(features_col).alias("items"))
    places = F.when(F.size("items") > 0, F.sequence(F.lit(0), F.size("items") - 1))
    starts = ordered.select(id_col, "items", F.filter(
        places, lambda i: (i == 0) | ~F.get("items", i).eqNullSafe(F.get("items", i - 1))).alias("starts"))
    # The plain inline() would work out the items once more to drop rows without any; the join drops them.
    counted = starts.select(id_col, F.inline_outer(F.transform("starts", lambda start, k: F.struct(
        F.get("items", start).alias("term"),
        (F.coalesce(F.get("starts", k + 1), F.size("items")) - start).cast("long").alias("count")))))
    return counted.join(vocab.select("term"), "term", "left_semi").select(id_col, "term", "count")


def assign_halves(rows: DataFrame, weights=(0.5, 0.5), seed: int = 0, id_col: str = "id") -> DataFrame:
    """Add ``half`` ('train' or 'test') as a fixed function of the seed and the row id.

    Rows with equal ids share a half; reruns and other partitionings agree.
    """
    share = weights[0] / (weights[0] + weights[1])
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return rows.withColumn("half", F.when(u < share, F.lit("train")).otherwise(F.lit("test")))


def deal_folds(rows: DataFrame, k: int = 5, seed: int = 0, id_col: str = "id") -> DataFrame:
    """Add ``fold``, a fixed function of the seed and the row id, so that copies of a row stay together."""
    return rows.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), F.lit("fold"), F.col(id_col)), F.lit(k)).cast("int"))


def fitting_rows(training: DataFrame, limit: int = FIT_ROWS, id_col: str = "id") -> DataFrame:
    """The 'train' half, or a share of it by row id that holds about ``limit`` rows."""
    train = training.where(F.col("half") == "train")
    n = train.count()
    if n <= limit:
        return train
    u = F.pmod(F.xxhash64(F.lit("fit"), F.col(id_col)), F.lit(1_000_000_000)) / F.lit(1e9)
    return train.where(u < limit / n)


def fit_count_vectorizer(rows: DataFrame, features_col: str = "features", min_df: int = MIN_DF,
                         fitted_on: DataFrame | None = None) -> CountVectorizerModel:
    """MLlib vocabulary model over the items that qualify in ``rows``.

    The model is held by the driver and sent to every task.  With ``fitted_on``, the rows
    that the classifiers are fitted on, it keeps only items found there, so its size does
    not grow with ``rows``; a classifier gives all other items no weight anyway.
    """
    terms = vocabulary(rows, features_col, min_df)
    if fitted_on is not None:
        terms = terms.join(fitted_on.select(F.explode(features_col).alias("term")), "term", "left_semi")
    return CountVectorizerModel.from_vocabulary(sorted(r.term for r in terms.collect()),
                                                inputCol=features_col, outputCol="counts")


def _classifier(target: str, reg_param: float = REG_PARAM, max_iter: int = MAX_ITER) -> LogisticRegression:
    short = target.replace("label", "")
    return LogisticRegression(featuresCol="counts", labelCol=target, maxIter=max_iter, regParam=reg_param,
                              elasticNetParam=0.0, probabilityCol=f"prob_{short}",
                              rawPredictionCol=f"raw_{short}", predictionCol=f"pred_{short}")


def train_unit(train_rows: DataFrame, vectorizer: CountVectorizerModel, reg_param: float = REG_PARAM,
               max_iter: int = MAX_ITER) -> PipelineModel:
    """Vocabulary plus one logistic regression per target, as one model unit."""
    counted = vectorizer.transform(train_rows).cache()
    try:
        models = [_classifier(t, reg_param, max_iter).fit(counted) for t in TARGETS]
    finally:
        counted.unpersist()
    return PipelineModel(stages=[vectorizer, *models])


def score(unit: PipelineModel, rows: DataFrame, text_col: str | None = None) -> DataFrame:
    """Add ``p_pos`` and ``p_neg``, the class-1 probabilities of the two classifiers.

    Rows are scored from their raw ``text_col`` if one is named, else from their ``tokens``, else
    from their ``features``; ``tokens`` are dropped.  All give the same, but from texts it is by far
    the fastest, as neither tokens nor long lists of features need be built for every row.
    """
    if text_col or "tokens" in rows.columns:
        vectorizer, *classifiers = unit.stages
        table = item_table(vectorizer.vocabulary, np.column_stack([c.coefficients.toArray() for c in classifiers]))
        shared = rows.sparkSession.sparkContext.broadcast(table)
        found = probabilities(shared, np.array([c.intercept for c in classifiers]), ("p_pos", "p_neg"))

        def p(column: pa.Array) -> pa.Array:
            return found(column)

        scored = rows.withColumn("_p", F.arrow_udf(p, "p_pos double, p_neg double")(text_col or "tokens"))
        return scored.select(*[c for c in rows.columns if c != "tokens"], "_p.p_pos", "_p.p_neg")
    out = unit.transform(rows)
    return (out.withColumn("p_pos", vector_to_array("prob_pos")[1])
               .withColumn("p_neg", vector_to_array("prob_neg")[1])
               .drop("counts", "prob_pos", "raw_pos", "pred_pos", "prob_neg", "raw_neg", "pred_neg"))


def cross_validate(train_rows: DataFrame, vectorizer: CountVectorizerModel, target: str,
                   grid=(REG_PARAM,), folds: int = 5, seed: int = 0, max_iter: int = MAX_ITER):
    """k-fold search over ``regParam`` with folds by row id; returns (mean AUCs, refitted best)."""
    counted = deal_folds(vectorizer.transform(train_rows), folds, seed).cache()
    lr = _classifier(target, max_iter=max_iter)
    params = ParamGridBuilder().addGrid(lr.regParam, list(grid)).build()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=lr.getRawPredictionCol(), labelCol=target,
                                              metricName="areaUnderROC", numBins=0)
    # The fold fits are independent jobs, so they are submitted concurrently.
    cv = CrossValidator(estimator=lr, estimatorParamMaps=params, evaluator=evaluator,
                        foldCol="fold", numFolds=folds, parallelism=folds)
    try:
        fitted = cv.fit(counted)
    finally:
        counted.unpersist()
    return list(zip(grid, fitted.avgMetrics)), fitted.bestModel


def training_rows(comments: DataFrame, labels: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """``id, label, poslabel, neglabel, features, half`` for every labelled comment row.

    A null body gives an empty feature list: the row still trains, with no items.
    """
    labeled = sentiment.binary_labels(sentiment.labeled_comments(comments, labels))
    featured = with_features(labeled, "body")
    featured = featured.withColumn("features", F.coalesce("features", F.array().cast("array<string>")))
    return assign_halves(featured, SPLIT_WEIGHTS, seed).select(
        "id", "label", "poslabel", "neglabel", "features", "half")


def scoring_rows(comments: DataFrame, submissions: DataFrame, drop: str = "both") -> DataFrame:
    """Comment-story rows to score, with their tokens and their features (an empty list for a null body).

    ``drop`` is that of the sarcasm-quote filter.
    """
    rows = sentiment.comment_story_rows(comments, submissions, drop)
    features = F.coalesce(ngram_feature_column(), F.array().cast("array<string>"))
    return with_ngrams(rows, "body").select(*rows.columns, "tokens", features.alias("features"))


def threshold_counts(scored: DataFrame) -> DataFrame:
    """Hits and errors of both classifiers at every whole-percent threshold from 0 to 100.

    ``target, threshold_pct, true_positives, false_positives, false_negatives,
    true_negatives``; a row is predicted when its probability is above the threshold.
    Rows are first counted by how many thresholds they pass, so only those few counts
    meet every threshold.
    """
    pct = F.sequence(F.lit(0), F.lit(100))
    judged = scored.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("label"), F.col(p).alias("p"))
        for t, p in zip(TARGETS, ("p_pos", "p_neg"))])))
    passed = judged.select("target", "label", F.size(F.filter(pct, lambda t: F.col("p") > t / 100)).alias("passed"))
    counts = passed.groupBy("target", "label", "passed").agg(F.count(F.lit(1)).alias("n"))
    # Thresholds rise from 0, so a row passes exactly the first ``passed`` of them.
    predicted, positive = F.col("passed") > F.col("threshold_pct"), F.col("label") == 1

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (counts.withColumn("threshold_pct", F.explode(pct)).groupBy("target", "threshold_pct")
            .agg(total(predicted & positive).alias("true_positives"), total(predicted & ~positive).alias("false_positives"),
                 total(~predicted & positive).alias("false_negatives"), total(~predicted & ~positive).alias("true_negatives")))


def stance_terms(training: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """How strongly each vocabulary item goes with each target, over the training rows that have a text.

    ``term, target, rows_with, share_with, share_without, chi_squared``: the rows that hold the item,
    the share of rows with target 1 among those with and without it, and Pearson's statistic of the
    two-by-two table; null where a share or the statistic has nothing to divide by.

    One grouped count of each row's distinct items gives both targets.
    """
    rows = training.where(F.size("features") > 0)  # only a null text has no items at all
    ones = [F.sum(t).alias(t) for t in TARGETS]
    items = rows.select(F.explode(F.array_distinct("features")).alias("term"), *TARGETS).groupBy("term").agg(
        F.count(F.lit(1)).alias("rows_with"), *ones).where(F.col("rows_with") >= min_df)
    totals = rows.agg(F.count(F.lit(1)).alias("n"), *[F.sum(t).alias(f"all_{t}") for t in TARGETS])
    each = items.join(F.broadcast(totals)).select("term", "rows_with", "n", F.inline(F.array(*[  # one row of totals
        F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("a"), F.col(f"all_{t}").cast("double").alias("ones"))
        for t in TARGETS])))
    a, ones_in_all, n, held = F.col("a"), F.col("ones"), F.col("n").cast("double"), F.col("rows_with").cast("double")
    b, c = held - a, ones_in_all - a
    d = n - held - c

    def ratio(over: Column, under: Column) -> Column:
        return F.when(under != 0, over / under)

    return each.select("term", "target", "rows_with", ratio(a, held).alias("share_with"), ratio(c, n - held).alias("share_without"),
                       ratio(n * (a * d - b * c) * (a * d - b * c), held * (c + d) * ones_in_all * (b + d)).alias("chi_squared"))


@dataclass
class FittedModels:
    vectorizer: CountVectorizerModel
    unit: PipelineModel
    training: DataFrame
    fit_rows: int = FIT_ROWS


def fit_models(training: DataFrame, fit_rows: int = FIT_ROWS) -> FittedModels:
    """Vocabulary on all training rows, then both classifiers on the 'train' half.

    Of a larger half, about ``fit_rows`` rows are used.
    """
    # Labelled rows are few next to the comments they came from; keep them for the
    # several passes that fitting and evaluation make.
    training = training.cache()
    fitting = fitting_rows(training, fit_rows)
    vectorizer = fit_count_vectorizer(training, fitted_on=fitting)
    return FittedModels(vectorizer, train_unit(fitting, vectorizer), training, fit_rows)


def evaluate_held_out(spark: SparkSession, fitted: FittedModels) -> DataFrame:
    """``target, n_train, auc_test`` for both classifiers."""
    test = score(fitted.unit, fitted.training.where(F.col("half") == "test"))
    n_train = fitting_rows(fitted.training, fitted.fit_rows).count()
    rows = [(t, n_train, roc_auc(test, s, t)) for t, s in (("poslabel", "p_pos"), ("neglabel", "p_neg"))]
    return spark.createDataFrame(rows, "target string, n_train long, auc_test double")
