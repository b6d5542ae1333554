"""Ridership jobs over transit_rides, station_occupancy and station_weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import transit as ops
from strata.sources.tables import read_table, written


def trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total riders per hour of day."""
    return ops.trips_by_hour(read_table(spark, tables_dir, "transit_rides"))


def peak_hour_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Morning and evening peak-hour totals in hundreds of riders."""
    return ops.peak_hour_trips(trips_by_hour(spark, tables_dir))


def busiest_weekday_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directed station pair with the most weekday riders."""
    return ops.busiest_weekday_pair(read_table(spark, tables_dir, "transit_rides"))


def top_morning_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five destinations with the highest mean Monday-morning reading."""
    return ops.top_morning_destinations(read_table(spark, tables_dir, "transit_rides"))


def occupancy_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station riders at sunny or rainy station-hours."""
    return ops.occupancy_weather(read_table(spark, tables_dir, "station_occupancy"),
                                 read_table(spark, tables_dir, "station_weather"))


def weather_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather at each rider count: the station's last reading at or before it."""
    return ops.weather_as_of(read_table(spark, tables_dir, "station_occupancy"),
                             read_table(spark, tables_dir, "station_weather"))


def ride_feed_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counter readings without repeats and with one spelling per station, each with its fault if it has one.

    They are written as a table with a folder for each fault, so a reader of the clean readings
    (``fault is null``) never opens the others.
    """
    readings = ops.clean_readings(read_table(spark, tables_dir, "transit_rides"))
    return written(readings, "ride_readings", partition_by=["fault"])


TRIPS_BY_HOUR_SQL = """
SELECT CAST(hour(datetime) AS INTEGER) AS hour, CAST(sum(throughput) AS BIGINT) AS trips
FROM transit_rides GROUP BY 1
"""

PEAK_HOUR_TRIPS_SQL = f"""
SELECT hour, CAST(trips AS DOUBLE) / 100 AS trips_hundreds FROM ({TRIPS_BY_HOUR_SQL})
WHERE (hour >= 7 AND hour < 10) OR (hour >= 17 AND hour < 19)
"""

BUSIEST_WEEKDAY_PAIR_SQL = """
SELECT origin, destination FROM transit_rides WHERE isodow(datetime) <= 5
GROUP BY origin, destination
ORDER BY sum(throughput) DESC NULLS LAST, origin, destination LIMIT 1
"""

TOP_MORNING_DESTINATIONS_SQL = """
SELECT destination, avg(throughput) AS avg_throughput FROM transit_rides
WHERE isodow(datetime) = 1 AND hour(datetime) IN (7, 8, 9)
GROUP BY destination ORDER BY avg_throughput DESC NULLS LAST, destination LIMIT 5
"""

OCCUPANCY_WEATHER_SQL = """
SELECT o.station, o.datetime, w.condition, o.riders
FROM station_occupancy o JOIN station_weather w ON o.station = w.station AND o.datetime = w.datetime
WHERE w.condition IN ('sunny', 'rainy')
"""

WEATHER_AS_OF_SQL = """
WITH w AS (SELECT station, datetime AS weather_time, min(condition) AS condition FROM station_weather
           WHERE condition IS NOT NULL GROUP BY ALL)
SELECT o.station, o.datetime, o.riders, w.condition, w.weather_time
FROM station_occupancy o ASOF LEFT JOIN w ON o.station = w.station AND o.datetime >= w.weather_time
"""

RIDE_FEED_CLEANING_SQL = """
WITH n AS (SELECT name, count(*) AS n FROM (SELECT origin AS name FROM transit_rides UNION ALL SELECT destination FROM transit_rides)
           GROUP BY name),
s AS (SELECT lower(trim(name, ' ')) AS station, name FROM n
      QUALIFY row_number() OVER (PARTITION BY lower(trim(name, ' ')) ORDER BY n DESC, name) = 1),
r AS (SELECT DISTINCT o.name AS origin, d.name AS destination, datetime, throughput FROM transit_rides t
      LEFT JOIN s o ON lower(trim(t.origin, ' ')) = o.station LEFT JOIN s d ON lower(trim(t.destination, ' ')) = d.station),
q AS (SELECT origin, quantile_cont(throughput, 0.25) AS q1, quantile_cont(throughput, 0.75) AS q3 FROM r GROUP BY origin)
SELECT r.*, CASE WHEN throughput IS NULL THEN 'missing' WHEN throughput > q3 + 3 * (q3 - q1) THEN 'glitch' END AS fault
FROM r JOIN q ON r.origin IS NOT DISTINCT FROM q.origin
"""
