import datetime as dt
from decimal import Decimal

import pytest

from strata.operators import billing, fleet, reshape, transit


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture
def trips(spark):
    # Made-up trips covering the rounding and pairing boundaries.
    starts = spark.createDataFrame([
        (1, 10, ts("2018-03-01 00:00:00")), (2, 10, ts("2018-03-01 00:00:00")),
        (3, 10, ts("2018-03-01 00:00:00")), (4, 10, ts("2018-03-01 00:00:00")),
        (5, 20, ts("2018-03-31 23:00:00")), (6, 20, ts("2018-02-28 23:59:00")),
        (7, 20, ts("2018-03-05 10:00:00")), (8, 30, ts("2018-03-05 10:00:00")),
        (9, 30, ts("2018-03-05 10:00:00")), (9, 30, ts("2018-03-05 10:00:00")),
    ], "trip_id long, user_id long, time timestamp_ntz")
    ends = spark.createDataFrame([
        (1, 10, ts("2018-03-01 00:00:00")), (2, 10, ts("2018-03-01 00:01:00")),
        (3, 10, ts("2018-03-01 00:01:00.500")), (5, 20, ts("2018-04-01 00:30:00")),
        (6, 20, ts("2018-03-01 00:10:00")), (7, 99, ts("2018-03-05 10:05:00")),
        (8, 30, ts("2018-03-05 21:00:00")), (9, 30, ts("2018-03-05 09:59:00")),
        (42, 30, ts("2018-03-05 09:59:00")),
    ], "trip_id long, user_id long, time timestamp_ntz")
    return starts, ends


def test_trip_minutes_boundaries(trips):
    rows = sorted(tuple(r) for r in billing.trip_length(*trips).collect())
    assert rows == [(1, 10, 0), (2, 10, 1), (3, 10, 2), (4, 10, 1440), (5, 20, 90), (6, 20, 11),
                    (7, 20, 1440), (8, 30, 660), (9, 30, -1), (9, 30, -1)]


def test_trip_charges(trips):
    charges = {r.trip_id: r.trip_charge for r in billing.trip_charge(billing.trip_length(*trips)).collect()}
    assert charges[1] == Decimal("1.00") and charges[2] == Decimal("1.15")
    assert charges[3] == Decimal("1.30") and charges[4] == Decimal("217.00")
    assert charges[9] == Decimal("0.85")


def test_monthly_bill_caps_each_trip_and_bills_the_start_month(trips):
    bills = {r.user_id: r.monthly_charge for r in billing.monthly_bill(*trips).collect()}
    # user 10: 1.00 + 1.15 + 1.30 + min(217, 100); user 20: trip 5 (starts in March) + trip 7 (no end, capped)
    assert bills[10] == Decimal("103.45")
    assert bills[20] == Decimal("14.50") + Decimal("100.00")
    assert bills[30] == Decimal("100.00") + Decimal("0.85") * 2


def test_tag_pivot_counts_exact_values(spark):
    kv = spark.createDataFrame(
        [("a", "remote-ok"), ("a", "remote-ok"), ("a", "Remote-Ok"), ("a", " remote-ok"),
         ("a", "parents"), ("b", "unlisted"), ("c", None), ("a", "agile-dev")],
        "company string, value string")
    rows = {r.company: r for r in reshape.tag_pivot(kv).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["a"].remote_ok == 2 and rows["a"].ideal_for_parents == 1 and rows["a"].agile_dev == 1
    assert sum(rows["b"][1:]) == 0 and sum(rows["c"][1:]) == 0


def test_weekday_and_peak_boundaries(spark):
    # 2017-01-01 is a Sunday.
    rides = spark.createDataFrame(
        [("A", "B", ts("2017-01-01 07:00:00"), 100), ("A", "C", ts("2017-01-02 07:00:00"), 5),
         ("A", "C", ts("2017-01-02 10:00:00"), 50), ("A", "D", ts("2017-01-06 09:59:00"), 5),
         ("A", "E", ts("2017-01-07 18:00:00"), 1000), ("X", "D", ts("2017-01-02 09:00:00"), None)],
        "origin string, destination string, datetime timestamp_ntz, throughput int")
    assert [tuple(r) for r in transit.busiest_weekday_pair(rides).collect()] == [("A", "C")]
    top = [tuple(r) for r in transit.top_morning_destinations(rides).collect()]
    assert top == [("C", 5.0), ("D", None)] or top == [("C", 5.0)]
    hours = {r.hour: r.trips_hundreds for r in transit.peak_hour_trips(transit.trips_by_hour(rides)).collect()}
    assert hours == {7: 1.05, 9: 0.05, 18: 10.0}


def test_trips_over_midnight_and_quiet_days(spark):
    """Made-up trips: one over four dates, one that ends as another starts, one that ends before it starts."""
    starts = spark.createDataFrame([
        (1, 10, ts("2018-03-01 22:00:00")), (1, 10, ts("2018-03-01 22:00:00")), (2, 10, ts("2018-03-05 08:00:00")),
        (3, 20, ts("2018-03-05 09:00:00")), (4, 20, ts("2018-03-09 09:00:00"))], "trip_id long, user_id long, time timestamp_ntz")
    ends = spark.createDataFrame([
        (1, 10, ts("2018-03-04 00:00:00.000001")), (1, 11, ts("2018-03-02 00:00:00")), (2, 10, ts("2018-03-05 09:00:00")),
        (3, 20, ts("2018-03-05 10:00:00")), (4, 20, ts("2018-03-09 08:00:00"))], "trip_id long, user_id long, time timestamp_ntz")
    got = sorted((str(r.day), r.peak, r.peak_time) for r in fleet.trips_in_progress(starts, ends).collect())
    assert got == [("2018-03-01", 1, ts("2018-03-01 22:00:00")), ("2018-03-02", 1, ts("2018-03-02 00:00:00")),
                   ("2018-03-03", 1, ts("2018-03-03 00:00:00")), ("2018-03-04", 1, ts("2018-03-04 00:00:00")),
                   ("2018-03-05", 1, ts("2018-03-05 08:00:00"))]


def test_tag_sets_need_one_company_in_twenty(spark):
    """Of 60 companies, tags of three are common; a missing tag and a repeated row change nothing."""
    rows = [(c, t) for c in range(3) for t in "ab"] + [(0, "c"), (1, "c"), (0, "a")] + [(c, None) for c in range(60)]
    df = spark.createDataFrame(rows, "company int, value string")
    assert [tuple(r) for r in reshape.common_tag_sets(df).collect()] == [("a,b", 2, 3)]
    assert reshape.common_tag_sets(df.where("value is null")).collect() == reshape.common_tag_sets(df.limit(0)).collect() == []
