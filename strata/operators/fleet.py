"""How many scooter trips are in progress at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trips_in_progress(starts: DataFrame, ends: DataFrame, missing_end_days: int = 1) -> DataFrame:
    """``day, peak, peak_time``: the most trips in progress at one moment of each date, and the first such moment.

    A trip id counts once.  It is in progress from its start until just before its first end by the
    same user, or ``missing_end_days`` later without one; trips that end at or before their start never are.
    Dates without any trip in progress have no row.

    Starts and ends become changes of +1 and -1, summed for each distinct time.  Their running sum is
    put together from three levels: days, minutes of a day, and times within a minute.  So a task
    holds at most the changes of one minute, however many there are in all.
    """
    first = starts.groupBy("trip_id").agg(F.min(F.struct("time", "user_id")).alias("start")).select("trip_id", "start.*")
    last = ends.groupBy("trip_id", "user_id").agg(F.min("time").alias("end"))
    trips = first.join(last, ["trip_id", "user_id"], "left").select(
        F.col("time").alias("start"), F.coalesce("end", F.col("time") + F.make_dt_interval(F.lit(missing_end_days))).alias("end")).where("end > start")

    def change(time, by: int):
        return F.struct(time.cast("timestamp_ntz").alias("time"), F.lit(by).alias("change"))

    # Every date with a change also gets one of 0 at its first moment.
    parts = F.array(change(F.col("start"), 1), change(F.col("end"), -1), *(change(F.col(c).cast("date"), 0) for c in ("start", "end")))
    changes = trips.select(F.explode(parts).alias("c")).groupBy("c.time").agg(F.sum("c.change").alias("change")) \
        .withColumn("minute", F.date_trunc("minute", "time").cast("timestamp_ntz"))
    minutes = changes.groupBy("minute").agg(F.sum("change").alias("total")).withColumn("day", F.col("minute").cast("date"))
    up_to_here = Window.unboundedPreceding, -1
    by_day = Window.orderBy("day")  # one row for each date
    days = minutes.groupBy("day").agg(F.sum("total").alias("total")).select(
        "day", F.sum("total").over(by_day).alias("after"), F.lead("day").over(by_day).alias("next_day"),
        F.coalesce(F.sum("total").over(by_day.rowsBetween(*up_to_here)), F.lit(0)).alias("before_day"))
    within_day = F.sum("total").over(Window.partitionBy("day").orderBy("minute").rowsBetween(*up_to_here))
    carried = minutes.withColumn("before_minute", F.coalesce(within_day, F.lit(0))).join(days, "day") \
        .select("minute", (F.col("before_day") + F.col("before_minute")).alias("before"))
    running = F.col("before") + F.sum("change").over(Window.partitionBy("minute").orderBy("time"))
    busiest = changes.join(carried, "minute").select("time", running.alias("running")) \
        .groupBy(F.col("time").cast("date").alias("day")).agg(F.min(F.struct((-F.col("running")).alias("least"), "time")).alias("top")) \
        .select("day", (-F.col("top.least")).alias("peak"), F.col("top.time").alias("peak_time"))
    quiet = days.where("after > 0 and next_day > date_add(day, 1)").select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"), F.col("after").alias("peak")) \
        .withColumn("peak_time", F.col("day").cast("timestamp_ntz"))
    return busiest.where("peak > 0").unionByName(quiet)
