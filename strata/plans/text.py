"""Comment cleaning jobs over the comments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.constants import MARKS
from strata.functions.text import LINK_RULES, MARK_RULES, SYMBOL_RULES
from strata.operators import text as ops
from strata.sources.tables import read_table, spread


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "comments").select("id", "body"))


def strip_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment bodies without escape pairs, URLs and link targets."""
    return ops.strip_links(_comments(spark, tables_dir))


def strip_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link-stripped bodies without symbol runs and stray hyphens."""
    return ops.strip_symbols(_comments(spark, tables_dir))


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lists of cleaned comment bodies."""
    return ops.tokenize_text(_comments(spark, tables_dir))


def clause_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uni-, bi- and trigrams that cross no clause mark."""
    return ops.clause_ngrams(_comments(spark, tables_dir))


def sanitize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed text and n-gram strings of every comment."""
    return ops.sanitize_text(_comments(spark, tables_dir))


def ngram_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One n-gram feature list per comment."""
    return ops.ngram_features(_comments(spark, tables_dir))


def clean_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed text, n-grams and features of every comment, with line breaks and final marks split off words."""
    return ops.sanitized_features(_comments(spark, tables_dir))


def _sql_chain(expr: str, rules) -> str:
    for pattern, repl in rules:
        p = pattern.replace("'", "''")
        r = repl.replace("$1", "\\1").replace("$2", "\\2")
        expr = f"regexp_replace({expr}, '{p}', '{r}', 'g')"
    return expr


_LINKS = _sql_chain("replace(replace(body, '\\n', ' '), '\\t', ' ')", LINK_RULES)
_SYMBOLS = _sql_chain("links", SYMBOL_RULES)
_MARKED = _sql_chain("lower(sym)", MARK_RULES)
_IS_MARK = "({x} IN (" + ", ".join(f"'{m}'" for m in MARKS) + "))"


def _ngrams_sql(n: int) -> str:
    parts = " || '_' || ".join(f"t[i + {k}]" for k in range(n))
    ok = " AND ".join("NOT " + _IS_MARK.format(x=f"t[i + {k}]") for k in range(n))
    return (f"CASE WHEN t IS NULL THEN NULL ELSE list_filter(list_transform(range(1, len(t) - {n - 2}), "
            f"lambda i: CASE WHEN {ok} THEN {parts} END), lambda g: g IS NOT NULL) END")


_CLEAN_CTE = f"""
WITH a AS (SELECT *, {_LINKS} AS links FROM comments),
b AS (SELECT *, {_SYMBOLS} AS sym FROM a),
c AS (SELECT *, list_filter(string_split({_MARKED}, ' '), lambda x: x <> '') AS t FROM b),
g AS (SELECT *, {_ngrams_sql(1)} AS g1, {_ngrams_sql(2)} AS g2, {_ngrams_sql(3)} AS g3 FROM c),
s AS (SELECT id, array_to_string(t, ' ') AS parsed_text, array_to_string(g1, ' ') AS unigrams,
             array_to_string(g2, ' ') AS bigrams, array_to_string(g3, ' ') AS trigrams, g1, g2, g3 FROM g)
"""

STRIP_LINKS_SQL = _CLEAN_CTE + "SELECT id, links AS text FROM a"
STRIP_SYMBOLS_SQL = _CLEAN_CTE + "SELECT id, sym AS text FROM b"
TOKENIZE_TEXT_SQL = _CLEAN_CTE + "SELECT id, t AS tokens FROM c"
CLAUSE_NGRAMS_SQL = _CLEAN_CTE + """
SELECT id, 1 AS n, g1 AS ngrams FROM g UNION ALL SELECT id, 2, g2 FROM g UNION ALL SELECT id, 3, g3 FROM g
"""
SANITIZE_TEXT_SQL = _CLEAN_CTE + "SELECT id, parsed_text, unigrams, bigrams, trigrams FROM s"
NGRAM_FEATURES_SQL = _CLEAN_CTE + """
SELECT id, CASE WHEN parsed_text IS NULL THEN NULL ELSE list_concat(string_split(unigrams, ' '),
       string_split(bigrams, ' '), string_split(trigrams, ' ')) END AS features FROM s
"""

# Every comment column plus its feature list, for statements that join on other columns.
FEATURED_COMMENTS_SQL = _CLEAN_CTE + """
SELECT g.* EXCLUDE (links, sym, t, g1, g2, g3),
       CASE WHEN g.t IS NULL THEN NULL ELSE list_concat(string_split(array_to_string(g1, ' '), ' '),
       string_split(array_to_string(g2, ' '), ' '), string_split(array_to_string(g3, ' '), ' ')) END AS features
FROM g
"""

_SPACED_CTE = _CLEAN_CTE.replace(
    "FROM comments)", "FROM (SELECT id, translate(body, chr(10) || chr(13) || chr(9), '   ') AS body FROM comments))",
).replace("lower(sym)", "lower(sym) || ' '")
CLEAN_FEATURES_SQL = _SPACED_CTE + """
SELECT id, parsed_text, unigrams, bigrams, trigrams,
       CASE WHEN parsed_text IS NOT NULL THEN list_concat(g1, g2, g3) END AS features FROM s
"""
