"""Company tag pivot over company_tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.constants import CULTURE_TAGS
from strata.operators import reshape as ops
from strata.sources.tables import read_table


def tag_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per company with a count of each listed culture tag."""
    return ops.tag_pivot(read_table(spark, tables_dir, "company_tags"))


def common_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Culture tags that one company in twenty has together."""
    return ops.common_tag_sets(read_table(spark, tables_dir, "company_tags"))


TAG_PIVOT_SQL = ("SELECT company, "
                 + ", ".join(f"count_if(value = '{value}') AS {name}" for name, value in CULTURE_TAGS)
                 + " FROM company_tags GROUP BY company")

COMMON_TAG_SETS_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT company, value FROM company_tags WHERE value IS NOT NULL),
n AS (SELECT greatest(2, ceil(count(DISTINCT company) / 20)) AS needed FROM company_tags),
one AS (SELECT value, list(company) AS companies FROM t GROUP BY value HAVING count(*) >= (SELECT needed FROM n)),
s AS (SELECT [value] AS tags, companies FROM one
      UNION ALL SELECT * FROM (SELECT list_append(s.tags, one.value) AS tags, list_intersect(s.companies, one.companies) AS companies
                               FROM s JOIN one ON one.value > s.tags[-1]) WHERE len(companies) >= (SELECT needed FROM n))
SELECT array_to_string(tags, ',') AS tags, CAST(len(tags) AS INTEGER) AS n_tags, len(companies) AS n_companies FROM s WHERE len(tags) > 1
"""
