"""Typed tables in a named namespace, created only when absent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared search tables, as (table, [(column, type), ...]), in declared order.
SEARCH_TABLES = (
    ("artist", (("artist_id", "bigint"), ("artist_name", "string"))),
    ("song", (("song_id", "bigint"), ("artist_id", "bigint"), ("song_name", "string"),
              ("page_link", "string"))),
    ("token", (("song_id", "bigint"), ("token", "string"), ("count", "int"))),
    ("tfidf", (("song_id", "bigint"), ("token", "string"), ("score", "double"))),
)


def typed_tables(spark: SparkSession, namespace: str, location: str,
                 tables: Sequence = SEARCH_TABLES, replace: bool = False) -> list[str]:
    """Create ``namespace`` and its Parquet tables if absent; return the names of the tables created.

    Existing tables are kept; with ``replace=True`` each table is dropped and
    recreated first.  Tables live under ``location`` so that every executor can
    reach them.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    created = []
    for name, columns in tables:
        ddl = ", ".join(f"{c} {t}" for c, t in columns)
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        if not spark.catalog.tableExists(f"{namespace}.{name}"):
            created.append(name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({ddl}) USING parquet "
                  f"LOCATION '{location}/{name}'")
    return created


def load_table(spark: SparkSession, qualified_name: str, rows: DataFrame) -> None:
    """Replace a table's rows with ``rows`` cast to the table's declared column types."""
    schema: StructType = spark.table(qualified_name).schema
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.insertInto(qualified_name, overwrite=True)


def describe_tables(spark: SparkSession, namespace: str, tables: Sequence = SEARCH_TABLES) -> DataFrame:
    """One row per table and column: ``table_name, column_name, data_type, position, rows``."""
    frames = []
    for name, _ in tables:
        qualified = f"{namespace}.{name}"
        schema = spark.table(qualified).schema
        rows = spark.table(qualified).select(F.count(F.lit(1))).scalar()
        meta = spark.createDataFrame(
            [(name, f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(schema.fields)],
            "table_name string, column_name string, data_type string, position int")
        frames.append(meta.withColumn("rows", rows))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
