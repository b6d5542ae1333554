"""Hour-of-day rider totals kept current over a stream of counter readings.

The aggregation keeps one state row per hour of day (24 keys), partitioned over
the shuffle partitions.  There is no watermark: a reading counts in its hour
however late it arrives, and nothing is ever dropped.  Each micro-batch emits
the complete table to an idempotent snapshot sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.transit import trips_by_hour
from strata.streaming.sinks import SnapshotSink

RESULT_SCHEMA = "hour int, trips long"


def run_hourly_totals(rides: DataFrame, sink: SnapshotSink, available_now: bool = True) -> None:
    """Process the stream ``rides`` into ``sink``, resuming where the sink's last run stopped."""
    writer = (trips_by_hour(rides).writeStream.outputMode("complete")
              .option("checkpointLocation", sink.checkpoint).foreachBatch(sink.write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()


def current_totals(spark: SparkSession, sink: SnapshotSink) -> DataFrame:
    return sink.latest(spark, RESULT_SCHEMA)
