"""Scoring comments as they arrive and keeping daily sentiment shares current.

Arriving comments pass the sarcasm-quote filter, join their story (a static
table), are featurised and scored by a saved model unit, and are aggregated per
UTC day.  The state holds one row per day.  There is no watermark, so a late
comment counts for its own day however late it is.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import models as model_ops
from strata.operators import sentiment as ops
from strata.streaming.sinks import SnapshotSink

RESULT_SCHEMA = "date string, pos_percent double, neg_percent double"


def daily_shares(comments: DataFrame, submissions: DataFrame, unit: PipelineModel,
                 pos_t: float = ops.POS_THRESHOLD, neg_t: float = ops.NEG_THRESHOLD) -> DataFrame:
    """Daily shares of a (streaming or batch) comment table scored by ``unit``."""
    rows = model_ops.scoring_rows(comments.where(F.col("created_utc").isNotNull()), submissions)
    scored = ops.threshold_labels(model_ops.score(unit, rows, "body").drop("features"), pos_t, neg_t)
    return ops.sentiment_by_day(ops.sentiment_facts(scored))


def run_daily_shares(comments: DataFrame, submissions: DataFrame, unit: PipelineModel,
                     sink: SnapshotSink) -> None:
    query = (daily_shares(comments, submissions, unit).writeStream.outputMode("complete")
             .option("checkpointLocation", sink.checkpoint).foreachBatch(sink.write)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_shares(spark: SparkSession, sink: SnapshotSink) -> DataFrame:
    return sink.latest(spark, RESULT_SCHEMA)
