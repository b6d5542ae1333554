"""Raw inputs to typed Parquet copies, with unparseable lines kept aside.

The first read of a raw source parses it once and writes one Parquet copy,
partitioned by whether each line parsed; later runs with the same raw files and
schema read the copy (partition pruning picks the good or the quarantined half)
and never touch the raw files again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from strata.sources import fs
from strata.sources.stages import StageStore, fingerprint

CORRUPT = "_corrupt_record"
QUARANTINED = "_quarantined"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


COMMENT_SCHEMA = _schema(
    ("id", StringType()), ("link_id", StringType()), ("parent_id", StringType()), ("author", StringType()),
    ("author_flair_text", StringType()), ("body", StringType()), ("created_utc", LongType()),
    ("score", LongType()), ("subreddit", StringType()), ("controversiality", IntegerType()))

SUBMISSION_SCHEMA = _schema(
    ("id", StringType()), ("title", StringType()), ("author", StringType()), ("subreddit", StringType()),
    ("score", LongType()), ("over_18", BooleanType()), ("created_utc", LongType()))

LABEL_SCHEMA = _schema(
    ("Input_id", StringType()), ("labeldem", IntegerType()), ("labelgop", IntegerType()),
    ("labeldjt", IntegerType()))


@dataclass
class Ingested:
    rows: DataFrame
    quarantine: DataFrame
    reused: bool


def _split(copy: DataFrame, schema: StructType, reused: bool) -> Ingested:
    # Partition values read back as text; the filter prunes to one partition folder.
    flag = F.col(QUARANTINED).cast("boolean")
    rows = copy.where(~flag).select(*schema.fieldNames())
    bad = copy.where(flag).select(F.col(CORRUPT).alias("text"))
    return Ingested(rows, bad, reused)


def _copy(spark: SparkSession, root: str, name: str, fp: str, parse) -> tuple[DataFrame, bool]:
    store = StageStore(spark, root)
    copy = store.table(name, fp, parse, partition_by=[QUARANTINED])
    return copy, name in store.reused


def ingest_json(spark: SparkSession, raw_path: str, schema: StructType, root: str,
                name: str = "json") -> Ingested:
    """JSON lines (plain or bzip2, by file extension) into ``schema``.

    Absent fields and fields of another type are null, extra fields are dropped.  A line
    that is not one whole JSON object goes to the quarantine with its text; blank lines
    are skipped.
    """
    fp = fingerprint("json lines", schema.json(), fs.source_signature(spark, raw_path))

    def parse() -> DataFrame:
        whole = F.json_object_keys("value").isNotNull()
        return (spark.read.text(raw_path).where(F.trim("value") != "")
                .select(F.from_json("value", schema).alias("row"), F.when(~whole, F.col("value")).alias(CORRUPT))
                .select("row.*", CORRUPT, F.col(CORRUPT).isNotNull().alias(QUARANTINED)))

    copy, reused = _copy(spark, root, name, fp, parse)
    return _split(copy, schema, reused)


def ingest_csv(spark: SparkSession, raw_path: str, schema: StructType, root: str,
               name: str = "csv") -> Ingested:
    """CSV with a header line into ``schema``, matching columns by header name.

    Fields are read as text and cast to the declared types; an empty field is null.
    A line whose non-empty field does not cast goes to the quarantine with its fields.
    """
    fp = fingerprint("csv", schema.json(), fs.source_signature(spark, raw_path))

    def parse() -> DataFrame:
        raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
               .option("mode", "PERMISSIVE").csv(raw_path))
        missing = [f.name for f in schema.fields if f.name not in raw.columns]
        if missing:
            raise ValueError(f"header lacks declared columns {missing}")
        typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
        broken = None
        for f in schema.fields:
            bad = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
            broken = bad if broken is None else broken | bad
        text = F.concat_ws(",", *[F.coalesce(F.col(f.name), F.lit("")) for f in schema.fields])
        return raw.select(*typed, F.when(broken, text).alias(CORRUPT), broken.alias(QUARANTINED))

    copy, reused = _copy(spark, root, name, fp, parse)
    return _split(copy, schema, reused)
