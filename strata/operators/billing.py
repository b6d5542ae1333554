"""Scooter trips: pairing start and end records, charging and monthly bills.

Money is computed in decimal and cast once at the end.  The pairing join is on
(trip_id, user_id); a fleet account holding many trips does not skew it, since
trip ids spread the rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.time import ceil_minutes


def paired_trips(starts: DataFrame, ends: DataFrame, missing_end_days: int = 1) -> DataFrame:
    """``trip_id, user_id, start_time, trip_length`` for every start and each matching end.

    A start with no end of the same trip and user ends ``missing_end_days`` later.
    Repeated starts and second end records each give a row; ends before the start
    give zero or negative minutes.
    """
    s = starts.select("trip_id", "user_id", F.col("time").alias("start_time"))
    e = ends.select("trip_id", "user_id", F.col("time").alias("end_time"))
    joined = s.join(e, ["trip_id", "user_id"], "left")
    end_time = F.coalesce(F.col("end_time"),
                          F.col("start_time") + F.make_dt_interval(F.lit(missing_end_days)))
    return joined.select("trip_id", "user_id", "start_time",
                         ceil_minutes(F.col("start_time"), end_time).alias("trip_length"))


def trip_length(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """``trip_id, user_id, trip_length`` in whole started minutes."""
    return paired_trips(starts, ends).select("trip_id", "user_id", "trip_length")


def trip_length_from_log(log: DataFrame, kind_col: str = "kind", start_kind: int = 0,
                         end_kind: int = 1) -> DataFrame:
    """Trip minutes from one log where ``kind_col`` tells starts from ends."""
    starts = log.where(F.col(kind_col) == start_kind)
    ends = log.where(F.col(kind_col) == end_kind)
    return trip_length(starts, ends)


def charge(minutes, base: str = "1", per_minute: str = "0.15"):
    """Exact decimal charge: ``base + per_minute * minutes``, 2 decimal places."""
    return (F.lit(Decimal(base)) + F.lit(Decimal(per_minute)) * minutes.cast("decimal(20,0)")).cast("decimal(20,2)")


def trip_charge(trips: DataFrame, base: str = "1", per_minute: str = "0.15") -> DataFrame:
    """``trip_id, user_id, trip_charge``, uncapped."""
    return trips.select("trip_id", "user_id",
                        charge(F.col("trip_length"), base, per_minute).alias("trip_charge"))


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def bill_lines(starts: DataFrame, ends: DataFrame, year: int = 2018, month: int = 3,
               cap: str = "100", base: str = "1", per_minute: str = "0.15") -> DataFrame:
    """``user_id, trip_id, start_time, charge``: the capped charge of every trip started in the month.

    The month is a half-open timestamp range on the start log, so the filter is
    pushed into the Parquet scan before the pairing join.
    """
    lo, hi = month_bounds(year, month)
    in_month = starts.where((F.col("time") >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"))
                            & (F.col("time") < F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")))
    trips = paired_trips(in_month, ends)
    capped = F.least(charge(F.col("trip_length"), base, per_minute), F.lit(Decimal(cap)))
    return trips.select("user_id", "trip_id", "start_time", capped.cast("decimal(20,2)").alias("charge"))


def monthly_bill(starts: DataFrame, ends: DataFrame, year: int = 2018, month: int = 3,
                 cap: str = "100", base: str = "1", per_minute: str = "0.15") -> DataFrame:
    """``user_id, monthly_charge``: the sum of each user's bill lines."""
    return (bill_lines(starts, ends, year, month, cap, base, per_minute).groupBy("user_id")
            .agg(F.sum("charge").cast("decimal(22,2)").alias("monthly_charge")))


def bill_corrections(starts: DataFrame, known_ends: DataFrame, late_ends: DataFrame, year: int = 2018, month: int = 3,
                     cap: str = "100", base: str = "1", per_minute: str = "0.15") -> DataFrame:
    """``user_id, correction``: by how much ``late_ends`` change the month's bills made from ``known_ends``.

    Only the trips that a late end belongs to are charged again, so the cost follows the late ends and
    not the bills.  Users whose bill stays the same have no row.
    """
    terms = year, month, cap, base, per_minute
    trip = ["trip_id", "user_id"]
    touched = starts.join(late_ends.select(*trip).distinct(), trip, "left_semi")
    known = known_ends.select(*trip, "time")
    before = bill_lines(touched, known, *terms).select("user_id", (-F.col("charge")).alias("charge"))
    after = bill_lines(touched, known.unionByName(late_ends.select(*trip, "time")), *terms).select("user_id", "charge")
    return (after.unionByName(before).groupBy("user_id").agg(F.sum("charge").cast("decimal(22,2)").alias("correction"))
            .where("correction <> 0"))
