"""Ridership reports over counter readings and station occupancy.

All groupings are partially aggregated before the shuffle, so a station that
carries a large share of trips costs one partial row per task, not one row per
reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.time import weekday_index

MONDAY = 0
WEEKDAYS = (0, 1, 2, 3, 4)


def trips_by_hour(rides: DataFrame) -> DataFrame:
    """``hour, trips``: summed throughput per hour of day over every date."""
    return (rides.groupBy(F.hour("datetime").alias("hour"))
            .agg(F.sum("throughput").cast("long").alias("trips")))


def peak_hour_trips(hourly: DataFrame, ranges=((7, 10), (17, 19)), scale: float = 100.0) -> DataFrame:
    """Hours inside half-open ranges, with trips divided by ``scale``."""
    keep = None
    for lo, hi in ranges:
        cond = (F.col("hour") >= lo) & (F.col("hour") < hi)
        keep = cond if keep is None else keep | cond
    return hourly.where(keep).select(
        "hour", (F.col("trips").cast("double") / F.lit(float(scale))).alias("trips_hundreds"))


def busiest_weekday_pair(rides: DataFrame, days=WEEKDAYS, k: int = 1) -> DataFrame:
    """The directed (origin, destination) pairs with the largest summed throughput on ``days``."""
    totals = (rides.where(weekday_index(F.col("datetime")).isin(list(days)))
              .groupBy("origin", "destination")
              .agg(F.sum("throughput").alias("total")))
    return (totals.orderBy(F.col("total").desc_nulls_last(), "origin", "destination")
            .limit(k).select("origin", "destination"))


def top_morning_destinations(rides: DataFrame, days=(MONDAY,), hours=(7, 8, 9), k: int = 5) -> DataFrame:
    """Destinations by mean reading per row on the given days and hours."""
    means = (rides.where(weekday_index(F.col("datetime")).isin(list(days))
                         & F.hour("datetime").isin(list(hours)))
             .groupBy("destination")
             .agg(F.avg("throughput").alias("avg_throughput")))
    return means.orderBy(F.col("avg_throughput").desc_nulls_last(), "destination").limit(k)


def occupancy_weather(occupancy: DataFrame, weather: DataFrame,
                      conditions=("sunny", "rainy")) -> DataFrame:
    """Occupancy rows matched to weather readings of the same station and hour.

    The condition filter reaches the weather scan before the join.
    """
    w = weather.where(F.col("condition").isin(list(conditions))).select("station", "datetime", "condition")
    return (occupancy.join(w, ["station", "datetime"])
            .select("station", "datetime", "condition", "riders"))


def weather_as_of(occupancy: DataFrame, weather: DataFrame) -> DataFrame:
    """``station, datetime, riders, condition, weather_time``: the latest reading at or before each rider count.

    Readings without condition don't count; of several at one time the first condition by code point
    does.  Every rider count keeps its row, with nulls where there is no earlier reading.

    Counts and readings of a station are put in order day by day, and each day starts with the last
    reading of the days before it.  So a busy station spreads over as many tasks as it has days.
    """
    readings = weather.where("condition is not null and station is not null").groupBy("station", "datetime") \
        .agg(F.min("condition").alias("condition")) \
        .select("station", "datetime", F.lit(None).cast("int").alias("riders"), F.struct(F.col("datetime").alias("time"), "condition").alias("reading"),
                F.lit(1).alias("place"))
    counts = occupancy.select("station", "datetime", "riders", F.lit(None).cast(readings.schema["reading"].dataType).alias("reading"),
                              F.lit(2).alias("place"))
    rows = readings.unionByName(counts).withColumn("day", F.col("datetime").cast("date"))
    earlier = Window.partitionBy("station").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("station", "day").agg(F.max("reading").alias("latest")).select(
        "station", F.col("day").cast("timestamp_ntz").alias("datetime"), F.lit(None).cast("int").alias("riders"),
        F.max("latest").over(earlier).alias("reading"), F.lit(0).alias("place"), "day").where("reading is not null")
    so_far = Window.partitionBy("station", "day").orderBy("datetime", "place").rowsBetween(Window.unboundedPreceding, 0)
    return rows.unionByName(carried).withColumn("reading", F.max("reading").over(so_far)).where("place = 2").select(
        "station", "datetime", "riders", "reading.condition", F.col("reading.time").alias("weather_time"))


def clean_readings(rides: DataFrame, fence: float = 3.0) -> DataFrame:
    """``origin, destination, datetime, throughput, fault``: one row per reading, in one spelling per station.

    Names that agree without outer spaces and in lower case are one station, written as in most of its
    rows (of equally frequent spellings, the first by code point).  Rows that are then equal are one
    reading.  ``fault`` is 'missing' without a count, 'glitch' for a count more than ``fence``
    interquartile ranges above the upper quartile of its origin, else null.

    Spellings and quartiles are aggregated in each task before the shuffle: a busy station costs one row
    per spelling, and one entry per distinct count.
    """
    def station(name: str) -> Column:
        return F.lower(F.trim(name))

    spellings = rides.select(F.explode(F.array("origin", "destination")).alias("name")).groupBy("name") \
        .agg(F.count(F.lit(1)).alias("n")).groupBy(station("name").alias("station")) \
        .agg(F.min(F.struct((-F.col("n")).alias("order"), "name"))["name"].alias("name"))
    named = rides
    for end in ("origin", "destination"):
        names = spellings.select(F.col("station").alias("key"), F.col("name").alias(f"{end}_name"))
        named = named.join(names, station(end) == names["key"], "left").drop("key")
    readings = named.select(F.col("origin_name").alias("origin"), F.col("destination_name").alias("destination"),
                            "datetime", "throughput").distinct()
    quartiles = readings.groupBy(F.col("origin").alias("key")).agg(F.percentile("throughput", [0.25, 0.75]).alias("q"))
    highest = F.col("q")[1] + fence * (F.col("q")[1] - F.col("q")[0])
    fault = F.when(F.col("throughput").isNull(), "missing").when(F.col("throughput") > highest, "glitch")
    return readings.join(quartiles, F.col("origin").eqNullSafe(F.col("key")), "left").select(*readings.columns, fault.alias("fault"))
