"""Streaming jobs that read the tables as streams of appended files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.sentiment_job import stages_for
from strata.session import fresh_path
from strata.sources import model_store
from strata.sources.tables import read_table, stream_table
from strata.streaming import ridership, scoring
from strata.streaming.sinks import SnapshotSink


def ridership_by_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day rider totals over transit_rides read as a stream."""
    sink = SnapshotSink(fresh_path(spark, "streams", "ridership"))
    ridership.run_hourly_totals(stream_table(spark, tables_dir, "transit_rides"), sink)
    return ridership.current_totals(spark, sink)


def sentiment_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sentiment shares of comments read as a stream, scored by the saved model unit."""
    unit = model_store.load_unit(spark, stages_for(spark, tables_dir).model_path())
    sink = SnapshotSink(fresh_path(spark, "streams", "scoring"))
    scoring.run_daily_shares(stream_table(spark, tables_dir, "comments"),
                             read_table(spark, tables_dir, "submissions"), unit, sink)
    return scoring.current_shares(spark, sink)
