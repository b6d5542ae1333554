"""Comment-sentiment jobs over comments, submissions and comment_labels.

Jobs here that need predictions take them from a scored table; the trained
pipeline that produces real predictions is :mod:`strata.plans.sentiment_job`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.constants import US_STATES
from strata.operators import sentiment as ops
from strata.operators import threads
from strata.sources.tables import read_table
from strata.sources.views import sql_over_views

STANCE_BY_STORY_SQL = """
SELECT submission_id, count(*) AS labelled,
       count(CASE WHEN stance = 1 THEN 1 END) AS positive, count(CASE WHEN stance = -1 THEN 1 END) AS negative
FROM (SELECT s.id AS submission_id, l.labeldjt AS stance
      FROM comment_labels l JOIN comments c ON c.id = l.Input_id
      JOIN (SELECT DISTINCT id FROM submissions) s ON c.link_id = concat('t3_', s.id)) labelled_comments
GROUP BY submission_id
"""


def stance_by_story(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many hand-labelled comments each story has, and their stance, asked in SQL over the tables."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("comments", "submissions", "comment_labels")}
    return sql_over_views(spark, STANCE_BY_STORY_SQL, **tables)


def labeled_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand labels attached to comment bodies."""
    return ops.labeled_comments(read_table(spark, tables_dir, "comments"),
                                read_table(spark, tables_dir, "comment_labels"))


def binary_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative 0/1 training targets of labelled comments."""
    return ops.binary_labels(labeled_comments(spark, tables_dir)).select("id", "label", "poslabel", "neglabel")


def sarcasm_quote_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments that are not both sarcastic and a quote."""
    return ops.sarcasm_quote_filter(read_table(spark, tables_dir, "comments")).select("id", "body")


def sarcasm_or_quote_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments that are neither sarcastic nor a quote (the stricter reading of the filter)."""
    return ops.sarcasm_quote_filter(read_table(spark, tables_dir, "comments"), drop="either").select("id", "body")


def valid_state_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments whose flair names a state."""
    return (ops.valid_state_filter(read_table(spark, tables_dir, "comments"))
            .selectExpr("id", "author_flair_text AS state"))


def comment_story_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments to score, with their story titles."""
    return ops.comment_story_join(read_table(spark, tables_dir, "comments"),
                                  read_table(spark, tables_dir, "submissions"))


def reply_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and depth of the discussion below every comment."""
    return threads.reply_threads(read_table(spark, tables_dir, "comments"))


LABELED_COMMENTS_SQL = """
SELECT c.id, c.body, l.labeldjt AS label FROM comment_labels l JOIN comments c ON l.Input_id = c.id
"""

BINARY_LABELS_SQL = f"""
SELECT id, label, CASE WHEN label = 1 THEN 1 ELSE 0 END AS poslabel,
       CASE WHEN label = -1 THEN 1 ELSE 0 END AS neglabel FROM ({LABELED_COMMENTS_SQL})
"""

PASSES_SQL = "NOT (contains(body, '/s') AND starts_with(body, '&gt'))"

SARCASM_QUOTE_FILTER_SQL = f"SELECT id, body FROM comments WHERE {PASSES_SQL}"

STATES_SQL = ", ".join(f"'{s}'" for s in US_STATES)

SARCASM_OR_QUOTE_FILTER_SQL = """
SELECT id, body FROM comments WHERE NOT (contains(body, '/s') OR starts_with(body, '&gt'))
"""

VALID_STATE_FILTER_SQL = f"""
SELECT id, author_flair_text AS state FROM comments WHERE author_flair_text IN ({STATES_SQL})
"""

STORY_ID_SQL = "CASE WHEN starts_with(c.link_id, 't3_') THEN substr(c.link_id, 4) ELSE c.link_id END"

COMMENT_STORY_JOIN_SQL = f"""
SELECT c.id, s.title, c.author_flair_text, c.created_utc, c.body
FROM comments c JOIN submissions s ON {STORY_ID_SQL} = s.id WHERE {PASSES_SQL.replace('body', 'c.body')}
"""


REPLY_THREADS_SQL = """
WITH RECURSIVE c AS (SELECT id, min(parent_id) AS parent_id FROM comments GROUP BY id),
e AS (SELECT c.id, p.id AS up FROM c JOIN c p ON c.parent_id = 't1_' || p.id),
a AS (SELECT id, up, 1 AS steps, [up] AS path FROM e
      UNION ALL SELECT a.id, e.up, steps + 1, list_append(path, e.up) FROM a JOIN e ON a.up = e.id WHERE NOT list_contains(path, e.up))
SELECT c.id, CASE WHEN NOT coalesce(bool_or(a.id = c.id), false) THEN count(a.id) END AS replies,
       CASE WHEN NOT coalesce(bool_or(a.id = c.id), false) THEN coalesce(max(steps), 0) END AS depth
FROM c LEFT JOIN a ON a.up = c.id GROUP BY c.id
"""
