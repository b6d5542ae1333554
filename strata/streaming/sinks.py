"""A foreachBatch sink that keeps each micro-batch's complete result table.

Each epoch is written once under its own folder with a finished marker; a
replayed epoch after a restart finds the marker and writes nothing, so the sink
is idempotent and a restart neither loses nor double-counts rows.  Readers take
the newest finished epoch.  Epoch numbers start again with every new checkpoint, so a
sink names the one checkpoint that belongs to its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources import fs
from strata.sources.stages import StageStore


class SnapshotSink:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        store = StageStore(batch.sparkSession, self.root)
        store.build_path("epoch", f"{epoch_id:012d}", lambda folder: batch.write.parquet(folder))

    def latest(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        store = StageStore(spark, self.root)
        for epoch in reversed(fs.list_children(spark, f"{self.root}/epoch")):
            path = store.finished_path("epoch", epoch)
            if path is not None:
                return spark.read.parquet(path)
        return spark.createDataFrame([], schema)
