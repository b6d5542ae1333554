"""Bills that were sent, and what late trip ends change about them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.billing import monthly_bill
from strata.plans.bill_ledger import BillLedger
from strata.session import fresh_path
from strata.sources.tables import read_table
from tests.oracle import spark_rows

SCHEMA = "trip_id long, user_id long, time timestamp_ntz"


def at(day, minute=0):
    return dt.datetime(2018, 3, day) + dt.timedelta(minutes=minute)


@pytest.fixture
def starts(spark):
    # Made-up trips; the last one starts in April.
    return spark.createDataFrame([(1, 7, at(1)), (2, 7, at(2)), (3, 8, at(3)), (4, 9, dt.datetime(2018, 4, 1))], SCHEMA)


def test_a_late_end_corrects_the_bill_once(spark, starts):
    ledger = BillLedger(spark, starts, fresh_path(spark, "ledger"))
    with pytest.raises(LookupError):
        ledger.correct("early", starts.limit(0))
    sent = sorted(spark_rows(ledger.bills(spark.createDataFrame([(1, 7, at(1, 10))], SCHEMA))))
    # Trip 2 took 20 minutes, trip 3 more than the cap allows; trip 4 is on no bill, trip 5 has no start.
    late = spark.createDataFrame([(2, 7, at(2, 20)), (3, 8, at(3, 700)), (4, 9, dt.datetime(2018, 4, 2)), (5, 7, at(5))], SCHEMA)
    got = [tuple(map(float, r)) for r in ledger.correct("april-2", late).collect()]
    assert got == [(7.0, 102.5, 6.5, -96.0)]
    assert [tuple(map(float, r)) for r in ledger.correct("april-2", late).collect()] == got
    # A second end of trip 2 is a second charge, on top of what was corrected before.
    again = spark.createDataFrame([(2, 7, at(2, 40))], SCHEMA)
    assert [tuple(map(float, r)) for r in ledger.correct("april-3", again).collect()] == [(7.0, 6.5, 13.5, 7.0)]
    assert sorted(spark_rows(ledger.bills())) == sent
    with pytest.raises(ValueError):
        ledger.correct("../other", late)


def test_deliveries_in_any_order_add_up_to_the_full_bill(spark, sf0001):
    starts, ends = read_table(spark, sf0001, "trip_starts"), read_table(spark, sf0001, "trip_ends")
    part = F.pmod(F.xxhash64("trip_id", "time"), F.lit(3))
    want = sorted(spark_rows(monthly_bill(starts, ends)))
    for order in ((1, 2), (2, 1)):
        ledger = BillLedger(spark, starts, fresh_path(spark, "ledger"))
        bills = ledger.bills(ends.where(part == 0))
        for i in order:
            bills = bills.unionByName(ledger.correct(f"part-{i}", ends.where(part == i)).select(
                "user_id", F.col("correction").alias("monthly_charge")))
        assert sorted(spark_rows(bills.groupBy("user_id").agg(F.sum("monthly_charge")))) == want
