"""Small file-system helpers over Hadoop's FileSystem API.

They work the same on a local disk, HDFS or an object store, because they go
through the session's Hadoop configuration.  They only read, list and create
small marker files; bulk data always moves through DataFrame readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if it already exists."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def delete_own(spark: SparkSession, path: str) -> bool:
    """Delete a folder that the calling code created itself earlier in this run."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.delete(hpath, True))


def source_signature(spark: SparkSession, path: str) -> str:
    """Sizes and modification times of the files under ``path``.

    Changing, adding or removing an input file changes the signature, so it is a
    cheap fingerprint of an input table that needs no scan of its rows.  Spark lists the
    files and folds their entries; their contents are not read.
    """
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return f"{path}:absent"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    entry = F.struct("path", "length", "modificationTime")
    found = files.agg(F.count("path").alias("n"), F.bit_xor(F.xxhash64(entry)).alias("low"),
                      F.bit_xor(F.xxhash64(F.lit("again"), entry)).alias("high")).first()
    return f"{path}:{found.n}:{found.low}:{found.high}"
