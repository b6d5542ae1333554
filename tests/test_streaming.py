import os
import random
import shutil

from pyspark.sql import functions as F

from strata.operators import models as model_ops
from strata.operators import transit
from strata.plans.models import fit_models
from strata.session import fresh_path
from strata.sources.tables import read_table, stream_table
from strata.streaming import ridership, scoring
from strata.streaming.sinks import SnapshotSink
from tests.oracle import spark_rows


def _split_files(df, folder, parts):
    df.repartition(parts, F.xxhash64(*df.columns)).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _arrive(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for name in names:
        shutil.copy(os.path.join(src, name), os.path.join(dst, name))


def test_ridership_stream_is_order_free_and_restartable(spark, sf001):
    rides = read_table(spark, sf001, "transit_rides")
    root = fresh_path(spark, "stream-test")
    names = _split_files(rides, f"{root}/parts", 6)
    random.Random(7).shuffle(names)
    source, sink = f"{root}/source", SnapshotSink(f"{root}/sink")
    _arrive(f"{root}/parts", source, names[:3])
    stream = spark.readStream.schema(rides.schema).option("maxFilesPerTrigger", "1").parquet(source)
    ridership.run_hourly_totals(stream, sink)
    _arrive(f"{root}/parts", source, names[3:])
    # A restart resumes from the checkpoint; the first three files are not counted again.
    ridership.run_hourly_totals(stream, sink)
    got = sorted(spark_rows(ridership.current_totals(spark, sink)))
    assert got == sorted(spark_rows(transit.trips_by_hour(rides)))


def test_scoring_stream_equals_batch(spark, sf001):
    comments = read_table(spark, sf001, "comments")
    submissions = read_table(spark, sf001, "submissions")
    unit = fit_models(model_ops.training_rows(comments, read_table(spark, sf001, "comment_labels"))).unit
    root = fresh_path(spark, "score-test")
    sink = SnapshotSink(f"{root}/sink")
    stream = stream_table(spark, sf001, "comments")
    scoring.run_daily_shares(stream, submissions, unit, sink)
    got = sorted(spark_rows(scoring.current_shares(spark, sink)))
    assert got == sorted(spark_rows(scoring.daily_shares(comments, submissions, unit)))
    assert all(r[0] != (0, "") for r in got)
