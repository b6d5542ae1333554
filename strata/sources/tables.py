"""Reading the Parquet tables of one data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.session import fresh_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Only the columns an operator later selects are read, and its filters reach the
    Parquet scan, because the plan stays lazy until an action runs.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of appended files.

    The file source watches a folder; a single-file table is addressed through a
    one-file glob so that the same call works for both layouts.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def written(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back, so that later steps
    don't repeat the work behind it, also when an executor is lost."""
    path = fresh_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt out over all cores, where its files come in fewer pieces than there are cores.

    For work that costs far more than reading.  Larger tables stay as they are read.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
