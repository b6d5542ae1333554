"""Bills that stay as they were sent, and the corrections that late trip ends call for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import billing as ops
from strata.sources import fs
from strata.sources.stages import StageStore

FIRST = "first"


class BillLedger:
    """The bills of one month under ``root``: issued once, then corrected delivery by delivery.

    ``starts`` is the start log, complete for the month.  Every step is written before it counts, so a
    run that stopped half-way is taken up again, and one that finished is never repeated or changed.
    """

    def __init__(self, spark: SparkSession, starts: DataFrame, root: str, year: int = 2018, month: int = 3):
        self.spark, self.starts, self.month = spark, starts, (year, month)
        self.store = StageStore(spark, f"{root.rstrip('/')}/{year}-{month:02d}")

    def bills(self, ends: DataFrame | None = None) -> DataFrame:
        """``user_id, monthly_charge`` as sent.  The first call makes them from the ``ends`` known by then."""
        if ends is None and self.store.finished_path("bills", FIRST) is None:
            raise LookupError("no bills were issued yet")
        if ends is not None:
            self.store.table("ends", FIRST, lambda: ends.select("trip_id", "user_id", "time"))
        return self.store.table("bills", FIRST, lambda: ops.monthly_bill(self.starts, self._ends(FIRST), *self.month))

    def correct(self, delivery: str, late_ends: DataFrame) -> DataFrame:
        """``user_id, billed, corrected, correction`` for every user whose bill a delivery of late ends changes.

        ``delivery`` names the delivery (letters, digits, ``-`` and ``_``); the same name again returns the
        corrections issued then.  ``billed`` includes earlier corrections.
        """
        if delivery == FIRST or not delivery.replace("-", "").replace("_", "").isalnum():
            raise ValueError(f"not a name for a delivery: {delivery!r}")
        bills = self.bills()

        def corrections() -> DataFrame:
            earlier = [d for d in fs.list_children(self.spark, f"{self.store.root}/corrections")
                       if self.store.finished_path("corrections", d)]
            self.store.table("ends", delivery, lambda: late_ends.select("trip_id", "user_id", "time"))
            known = reduce(DataFrame.unionByName, map(self._ends, [FIRST, *earlier]))
            found = ops.bill_corrections(self.starts, known, self._ends(delivery), *self.month)
            paid = reduce(DataFrame.unionByName, [
                self._read("corrections", d).select("user_id", F.col("correction").alias("monthly_charge")) for d in earlier], bills)
            billed = paid.join(found, "user_id", "left_semi").groupBy("user_id").agg(
                F.sum("monthly_charge").cast("decimal(22,2)").alias("billed"))
            return billed.join(found, "user_id").select(
                "user_id", "billed", (F.col("billed") + F.col("correction")).cast("decimal(22,2)").alias("corrected"), "correction")

        return self.store.table("corrections", delivery, corrections)

    def _read(self, name: str, delivery: str) -> DataFrame:
        return self.spark.read.parquet(self.store.finished_path(name, delivery))

    def _ends(self, delivery: str) -> DataFrame:
        return self._read("ends", delivery)
