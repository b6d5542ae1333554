"""SQL over named DataFrames."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name and run ``sql``.

    The statement is planned together with the frames' own plans, so filters and
    column pruning reach their sources as if the query were written in the DataFrame
    API.  Views are session-scoped and replaced on reuse of a name.
    """
    for name, frame in frames.items():
        if not _NAME.match(name):
            raise ValueError(f"not a plain view name: {name!r}")
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
