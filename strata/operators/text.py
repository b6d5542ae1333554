"""Comment cleaning and n-gram features as DataFrame operators.

Every step is a native expression (regex passes, array filters, higher-order
transforms), so cleaning runs in the JVM without a Python worker.  The token
array, and the same array with marks as nulls, are each computed in their own
projection before the n-gram expressions read them, so the regex chain runs once
per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import text as tx


def strip_links(df: DataFrame, col: str = "body", id_col: str = "id") -> DataFrame:
    """``id, text``: the body without escape pairs, URLs and link targets."""
    return df.select(id_col, tx.strip_links(col).alias("text"))


def strip_symbols(df: DataFrame, col: str = "body", id_col: str = "id") -> DataFrame:
    """``id, text``: link-stripped body without symbol runs and stray hyphens."""
    return df.select(id_col, tx.strip_symbols(tx.strip_links(col)).alias("text"))


def tokenize_text(df: DataFrame, col: str = "body", id_col: str = "id", mode: str = "standard") -> DataFrame:
    """``id, tokens``: lower-cased tokens with clause marks split off."""
    return df.select(id_col, tx.comment_tokens(col, mode).alias("tokens"))


def with_ngrams(df: DataFrame, col: str = "body", mode: str = "standard") -> DataFrame:
    """Add ``tokens`` and ``ngram_1..3`` columns for the text in ``col``."""
    tokens = df.withColumn("tokens", tx.comment_tokens(col, mode))
    gapped = tokens.withColumn("_gapped", tx.mark_gaps("tokens"))
    return gapped.select(
        *tokens.columns, *[tx.clause_ngrams("_gapped", n).alias(f"ngram_{n}") for n in (1, 2, 3)])


def clause_ngrams(df: DataFrame, col: str = "body", id_col: str = "id") -> DataFrame:
    """``id, n, ngrams``: one row per input row and n = 1, 2, 3."""
    grams = with_ngrams(df.select(id_col, col), col)
    levels = F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"ngram_{n}").alias("ngrams")) for n in (1, 2, 3)])
    return grams.select(id_col, F.inline(levels))


JOINED_COLUMNS = {"parsed_text": "tokens", "unigrams": "ngram_1", "bigrams": "ngram_2", "trigrams": "ngram_3"}


def _joined_columns() -> list[F.Column]:
    return [F.array_join(items, " ").alias(name) for name, items in JOINED_COLUMNS.items()]


def sanitize_text(df: DataFrame, col: str = "body", id_col: str = "id", mode: str = "standard") -> DataFrame:
    """``id, parsed_text, unigrams, bigrams, trigrams``."""
    return with_ngrams(df.select(id_col, col), col, mode).select(id_col, *_joined_columns())


def sanitized_features(df: DataFrame, col: str = "body", id_col: str = "id", mode: str = "clean") -> DataFrame:
    """``id, parsed_text, unigrams, bigrams, trigrams, features``, cleaning each text once."""
    return with_ngrams(df.select(id_col, col), col, mode).select(
        id_col, *_joined_columns(), ngram_feature_column(mode).alias("features"))


def ngram_feature_column(mode: str = "standard") -> F.Column:
    """Unigrams, then bigrams, then trigrams as one list.

    An empty level gives one '' item; ``mode='clean'`` leaves those out.
    """
    levels = [F.col(f"ngram_{n}") for n in (1, 2, 3)]
    if mode != "clean":
        levels = [F.when(F.size(grams) == 0, F.array(F.lit(""))).otherwise(grams) for grams in levels]
    return F.concat(*levels)


def with_features(df: DataFrame, col: str = "body", mode: str = "standard") -> DataFrame:
    """Add a ``features`` array (the n-gram features of ``col``) to every row."""
    return with_ngrams(df, col, mode).select(*df.columns, ngram_feature_column(mode).alias("features"))


def ngram_features(df: DataFrame, col: str = "body", id_col: str = "id", mode: str = "standard") -> DataFrame:
    """``id, features``."""
    return with_features(df.select(id_col, col), col, mode).select(id_col, "features")
