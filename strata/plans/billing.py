"""Scooter trip jobs over trip_starts and trip_ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import billing as ops
from strata.operators import fleet
from strata.sources.tables import read_table


def _logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "trip_starts"), read_table(spark, tables_dir, "trip_ends")


def trip_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of each trip; a trip with no end counts one day."""
    return ops.trip_length(*_logs(spark, tables_dir))


def trip_charge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncapped charge of each trip."""
    return ops.trip_charge(ops.trip_length(*_logs(spark, tables_dir)))


def monthly_bill(spark: SparkSession, tables_dir: str, year: int = 2018, month: int = 3) -> DataFrame:
    """Each user's bill for one month, capping each trip at 100."""
    starts, ends = _logs(spark, tables_dir)
    return ops.monthly_bill(starts, ends, year, month)


def trip_bill_lines(spark: SparkSession, tables_dir: str, year: int = 2018, month: int = 3) -> DataFrame:
    """The trips behind the bills of one month, each with its charge capped at 100."""
    starts, ends = _logs(spark, tables_dir)
    return ops.bill_lines(starts, ends, year, month)


def trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most scooters out at once on each date, and when that was."""
    return fleet.trips_in_progress(*_logs(spark, tables_dir))


_STEP = 60000000
TRIP_MINUTES_SQL = f"""
WITH p AS (
  SELECT s.trip_id, s.user_id, s.time AS start_time,
         epoch_us(coalesce(e.time, s.time + INTERVAL 1 DAY)) - epoch_us(s.time) AS us
  FROM trip_starts s LEFT JOIN trip_ends e ON s.trip_id = e.trip_id AND s.user_id = e.user_id)
SELECT trip_id, user_id, start_time,
       CAST((us - ((us % {_STEP}) + {_STEP}) % {_STEP}) // {_STEP}
            + CASE WHEN ((us % {_STEP}) + {_STEP}) % {_STEP} > 0 THEN 1 ELSE 0 END AS BIGINT) AS trip_length
FROM p
"""

TRIP_LENGTH_SQL = f"SELECT trip_id, user_id, trip_length FROM ({TRIP_MINUTES_SQL})"

TRIP_CHARGE_SQL = f"""
SELECT trip_id, user_id, CAST(1 + 0.15 * trip_length AS DECIMAL(20,2)) AS trip_charge
FROM ({TRIP_MINUTES_SQL})
"""

MONTHLY_BILL_SQL = f"""
SELECT user_id, CAST(sum(least(CAST(1 + 0.15 * trip_length AS DECIMAL(20,2)), 100)) AS DECIMAL(22,2))
       AS monthly_charge
FROM ({TRIP_MINUTES_SQL})
WHERE start_time >= TIMESTAMP '2018-03-01 00:00:00' AND start_time < TIMESTAMP '2018-04-01 00:00:00'
GROUP BY user_id
"""

TRIP_BILL_LINES_SQL = f"""
SELECT user_id, trip_id, start_time, least(CAST(1 + 0.15 * trip_length AS DECIMAL(20,2)), 100) AS charge
FROM ({TRIP_MINUTES_SQL})
WHERE start_time >= TIMESTAMP '2018-03-01 00:00:00' AND start_time < TIMESTAMP '2018-04-01 00:00:00'
"""

TRIPS_IN_PROGRESS_SQL = """
WITH s AS (SELECT DISTINCT trip_id, user_id, time FROM trip_starts),
e AS (SELECT trip_id, user_id, min(time) AS time FROM trip_ends GROUP BY ALL),
t AS (SELECT s.time AS a, coalesce(e.time, s.time + INTERVAL 1 DAY) AS b FROM s LEFT JOIN e USING (trip_id, user_id)),
c AS (SELECT a AS time, 1 AS n FROM t WHERE b > a UNION ALL SELECT b, -1 FROM t WHERE b > a
      UNION ALL SELECT unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)), 0 FROM t WHERE b > a),
r AS (SELECT DISTINCT time, sum(n) OVER (ORDER BY time) AS running FROM c)
SELECT CAST(time AS DATE) AS day, CAST(max(running) AS BIGINT) AS peak, arg_max(time, (running, -epoch_us(time))) AS peak_time
FROM r GROUP BY 1 HAVING max(running) > 0
"""
