"""Ranked song search: term postings, tf-idf weights, AND/OR retrieval and paging.

The index is long-form: one row per (song, term).  Building it is an explode
and a grouped count (partially aggregated before the shuffle), a second grouped
count per term, and one join on the term.  A term found in most songs makes that
join skewed; adaptive execution splits the hot partition of the postings side.
The song count N enters as a scalar subquery, so no cross product is planned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import search_terms as search_terms_expr

RANK_DECIMALS = 6
PAGE_SIZE = 20


def search_terms(songs: DataFrame, id_col: str = "song_id", text_col: str = "lyrics") -> DataFrame:
    """One row per song: ``song_id, terms`` (ordered, with repeats)."""
    return songs.select(F.col(id_col).alias("song_id"), search_terms_expr(text_col).alias("terms"))


def term_counts(songs: DataFrame, id_col: str = "song_id", text_col: str = "lyrics") -> DataFrame:
    """Postings: ``song_id, token, count`` for every term occurring in a song."""
    exploded = songs.select(F.col(id_col).alias("song_id"),
                            F.explode(search_terms_expr(text_col)).alias("token"))
    return exploded.groupBy("song_id", "token").agg(F.count(F.lit(1)).alias("count"))


def document_frequency(postings: DataFrame) -> DataFrame:
    """``token, df``: songs containing each term (postings are unique per song and term)."""
    return postings.groupBy("token").agg(F.count(F.lit(1)).alias("df"))


def tfidf_index(postings: DataFrame, songs: DataFrame) -> DataFrame:
    """``song_id, token, count, score`` with score = count * log10(N / df).

    N counts every song row, including songs without terms.
    """
    n_songs = songs.select(F.count(F.lit(1))).scalar()
    weights = postings.join(document_frequency(postings), "token")
    return weights.select(
        "song_id", "token", "count",
        (F.col("count") * F.log10(n_songs / F.col("df"))).cast("double").alias("score"),
    )


def query_terms(spark: SparkSession, query: str) -> list[str]:
    """Distinct terms of a query, by the same rules as the index, first occurrence first.

    Raises ValueError when the query has no terms.
    """
    # An inline table is evaluated while the query is planned, without a job.
    text = spark.sql("SELECT * FROM VALUES (:query) AS t(query)", {"query": query})
    row = text.select(search_terms_expr("query").alias("t")).first()
    terms = list(dict.fromkeys(row.t or []))
    if not terms:
        raise ValueError("the query has no search terms")
    return terms


def is_and_mode(mode: str) -> bool:
    return (mode or "").strip().upper() == "AND"


def search_hits(index: DataFrame, songs: DataFrame, artists: DataFrame,
                terms: list[str], mode: str = "or") -> DataFrame:
    """Songs matching the terms, with summed weights and song and artist details.

    ``index`` needs ``song_id, token, score``.  OR keeps songs holding any term;
    AND keeps songs holding every distinct term.  Aggregation happens before the
    joins to song and artist, so those joins see one row per hit.
    """
    terms = list(dict.fromkeys(terms))
    if not terms:
        raise ValueError("the query has no search terms")
    matched = (index.where(F.col("token").isin(terms))
               .groupBy("song_id")
               .agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("matched")))
    if is_and_mode(mode):
        matched = matched.where(F.col("matched") == len(terms))
    song_cols = songs.select("song_id", "artist_id", "song_name", "page_link")
    artist_cols = artists.select("artist_id", "artist_name")
    return (matched.join(song_cols, "song_id")
            .join(artist_cols, "artist_id")
            .select("song_id", "song_name", "artist_name", "page_link",
                    F.col("score").cast("double").alias("score")))


def rank_order() -> list[Column]:
    """Score rounded to six places, descending, then song id: a total order."""
    return [F.round(F.col("score"), RANK_DECIMALS).desc(), F.col("song_id").asc()]


def search_page(hits: DataFrame, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """One page of ranked hits with 1-based positions over the whole ranking.

    The sort with offset and limit runs as a distributed top-k: every task keeps
    at most ``page * size`` rows, so no partition holds the whole ranking.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    offset = (page - 1) * size
    top = hits.orderBy(*rank_order()).offset(offset).limit(size)
    # At most ``size`` rows reach this window.
    position = F.row_number().over(Window.orderBy(*rank_order())) + F.lit(offset)
    return top.select(position.cast("int").alias("position"), *hits.columns)


@dataclass(frozen=True)
class PageBounds:
    total_hits: int
    first: int
    last: int
    has_previous: bool
    has_next: bool


def page_bounds(total_hits: int, page: int = 1, size: int = PAGE_SIZE) -> PageBounds:
    offset = (page - 1) * size
    last = min(offset + size, total_hits)
    return PageBounds(total_hits, offset + 1, last, page > 1, last < total_hits)


def search_page_info(hits: DataFrame, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """One row: ``total_hits, first, last, has_previous, has_next``."""
    offset = (page - 1) * size
    total = F.count(F.lit(1))
    last = F.least(F.lit(offset + size).cast("long"), total)
    return hits.agg(
        total.alias("total_hits"),
        F.lit(offset + 1).cast("long").alias("first"),
        last.alias("last"),
        F.lit(page > 1).alias("has_previous"),
        (last < total).alias("has_next"),
    )


def with_total(page_rows: DataFrame, hits: DataFrame) -> DataFrame:
    """Append ``total_hits`` (a scalar subquery over all hits) to page rows."""
    return page_rows.withColumn("total_hits", hits.select(F.count(F.lit(1))).scalar())
