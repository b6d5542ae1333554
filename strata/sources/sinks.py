"""Report sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# An unquoted empty field is read as this text, which stands for null, and a quoted one as empty text.
READ_NULL = "\x00null\x00"


def write_csv_report(df: DataFrame, path: str, order_by: Sequence[Column | str],
                     overwrite: bool = False) -> None:
    """Write ``df`` as one header-first CSV file in ``path``, rows sorted by ``order_by``.

    Reports are aggregates, so gathering one into a single sorted partition is
    cheap.  Quotes are doubled inside quoted fields, and doubles are written in
    their shortest exact form, so the file reads back to the same values.  The
    folder is replaced only when the caller asks for it with ``overwrite=True``.
    """
    (df.repartition(1).sortWithinPartitions(*order_by)
       .write.mode("overwrite" if overwrite else "errorifexists")
       .options(**CSV_OPTIONS).csv(path))


def read_csv_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by :func:`write_csv_report` by its header into ``schema``."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("enforceSchema", "false")
            .option("nullValue", READ_NULL).schema(schema).csv(path))
