"""Song search jobs: index building, AND/OR search, paging and cached requests."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.constants import ASCII_PUNCTUATION
from strata.operators import search as ops
from strata.session import work_path
from strata.sources import fs
from strata.sources.search_cache import SearchResultCache
from strata.sources.stages import StageStore, fingerprint
from strata.sources.tables import read_table, table_path

DEFAULT_QUERY = "You, NEVER here!"
DEFAULT_PAGE = 2

# What one task counts or sorts at a time while an index is built, so that its memory does not grow with the index.
SONGS_COUNTED = 20_000
POSTINGS_SORTED = 2_000_000


def _songs_artists(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "songs"), read_table(spark, tables_dir, "artists")


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each song's lyrics as ordered search terms."""
    songs, _ = _songs_artists(spark, tables_dir)
    return ops.search_terms(songs)


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index postings: occurrences of each term in each song."""
    songs, _ = _songs_artists(spark, tables_dir)
    return ops.term_counts(songs)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs containing each term."""
    songs, _ = _songs_artists(spark, tables_dir)
    return ops.document_frequency(ops.term_counts(songs))


def tfidf_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf-idf weight of every song-term posting."""
    songs, _ = _songs_artists(spark, tables_dir)
    return ops.tfidf_index(ops.term_counts(songs), songs).select("song_id", "token", "score")


def search_or(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Songs holding any query term, with summed weights."""
    songs, artists = _songs_artists(spark, tables_dir)
    index = ops.tfidf_index(ops.term_counts(songs), songs)
    return ops.search_hits(index, songs, artists, ops.query_terms(spark, query), "or")


def search_and(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Songs holding every distinct query term, with summed weights."""
    songs, artists = _songs_artists(spark, tables_dir)
    index = ops.tfidf_index(ops.term_counts(songs), songs)
    return ops.search_hits(index, songs, artists, ops.query_terms(spark, query), "and")


def search_page(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY,
                page: int = DEFAULT_PAGE, size: int = ops.PAGE_SIZE) -> DataFrame:
    """One page of the OR ranking."""
    return ops.search_page(search_or(spark, tables_dir, query), page, size)


def search_page_and(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY,
                    page: int = 1, size: int = ops.PAGE_SIZE) -> DataFrame:
    """One page of the AND ranking."""
    return ops.search_page(search_and(spark, tables_dir, query), page, size)


def search_page_info(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY,
                     page: int = DEFAULT_PAGE, size: int = ops.PAGE_SIZE) -> DataFrame:
    """Paging facts for one page of the OR ranking."""
    return ops.search_page_info(search_or(spark, tables_dir, query), page, size)


@dataclass
class SearchIndex:
    """A written index: postings, weights and indexed songs, and the version that names them."""
    version: str
    postings: DataFrame
    weights: DataFrame
    songs: DataFrame


def _tasks_for(rows: DataFrame, per_task: int) -> int:
    """As many tasks as there are cores, or more where each would get over ``per_task`` rows."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // per_task))


def _postings(songs: DataFrame) -> DataFrame:
    """The term counts of ``songs``, dealt out by song first, so that no task counts more than its share at a time."""
    songs = songs.select("song_id", "lyrics")
    return ops.term_counts(songs.repartition(_tasks_for(songs, SONGS_COUNTED), "song_id"))


def build_search_index(spark: SparkSession, songs: DataFrame, root: str, version: str) -> SearchIndex:
    """Write postings, then weights clustered by term, under ``root``; reuse them when finished.

    Weights are range-partitioned and sorted by (token, song_id), so a lookup of a
    few terms skips most row groups through Parquet statistics, and a term found
    in very many songs still spreads over several files.
    """
    store = StageStore(spark, root)
    indexed = store.table("indexed_songs", version, lambda: songs.select("song_id"))
    return _weighted(store, version, indexed, store.table("postings", version, lambda: _postings(songs)))


def _weighted(store: StageStore, version: str, songs: DataFrame, postings: DataFrame) -> SearchIndex:
    def weights_build() -> DataFrame:
        w = ops.tfidf_index(postings, songs)
        return w.repartitionByRange(_tasks_for(postings, POSTINGS_SORTED), "token", "song_id").sortWithinPartitions("token", "song_id")

    return SearchIndex(version, postings, store.table("weights", version, weights_build), songs)


def update_search_index(spark: SparkSession, index: SearchIndex, changed: DataFrame, withdrawn: DataFrame,
                        root: str) -> SearchIndex:
    """The index after a delivery of new and changed songs and the ids of ``withdrawn`` ones.

    ``changed`` (song_id, lyrics) holds every row of the songs in it; a song in both is
    withdrawn.  Only delivered lyrics are read.  The postings of all other songs are carried
    over, while every weight is computed anew, because it depends on the number of songs.
    The version is a digest of the songs and postings, so a delivery that changes nothing
    finds the index it had, and rankings saved for another version are never served.
    """
    gone = withdrawn.select("song_id")
    delivered = changed.join(gone, "song_id", "left_anti")
    touched = gone.unionByName(changed.select("song_id"))
    store = StageStore(spark, root)
    draft = f"draft-{uuid.uuid4().hex[:12]}"
    songs = store.table("indexed_songs", draft, lambda: index.songs.join(touched, "song_id", "left_anti")
                          .unionByName(delivered.select("song_id")))
    postings = store.table("postings", draft, lambda: index.postings.join(touched, "song_id", "left_anti")
                             .unionByName(_postings(delivered)))
    version = _content_version(songs, postings)
    if version == _content_version(index.songs, index.postings):
        return index
    return _weighted(store, version, songs, postings)


def _content_version(songs: DataFrame, postings: DataFrame) -> str:
    """A digest of the rows of both tables, whatever their order; repeated rows count."""
    def digest(df: DataFrame) -> list:
        sums = [F.sum(F.xxhash64(F.lit(i), *df.columns).cast("decimal(38,0)")) for i in range(2)]
        return [str(v) for v in df.agg(F.count(F.lit(1)), *sums).first()]
    return fingerprint("search-index content", digest(songs), digest(postings.select("song_id", "token", "count")))


def _index_for(spark: SparkSession, tables_dir: str) -> SearchIndex:
    songs, _ = _songs_artists(spark, tables_dir)
    version = fingerprint("search-index", 2, fs.source_signature(spark, table_path(tables_dir, "songs")))
    return build_search_index(spark, songs, work_path(spark, "search_index"), version)


def search_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build (or reuse) the written index and return its weights table."""
    return _index_for(spark, tables_dir).weights.select("song_id", "token", "count", "score")


@dataclass
class SearchResponse:
    """``rows`` of one page, not yet computed; ``count_hits`` is only called for ``bounds``."""
    rows: DataFrame
    count_hits: Callable[[], int]
    page: int
    size: int

    @cached_property
    def bounds(self) -> ops.PageBounds:
        return ops.page_bounds(self.count_hits(), self.page, self.size)


def answer_request(spark: SparkSession, index: SearchIndex, songs: DataFrame, artists: DataFrame,
                   query: str, mode: str, page: int, size: int = ops.PAGE_SIZE,
                   cache: SearchResultCache | None = None) -> SearchResponse:
    """Rank, page and count one request, optionally through a result cache."""
    terms = ops.query_terms(spark, query)

    def hits() -> DataFrame:
        return ops.search_hits(index.weights, songs, artists, terms, mode)

    if cache is not None:
        ranking = cache.ranking(index.version, mode, terms, hits)
        rows = ranking.page(page, size).withColumn("total_hits", F.lit(ranking.total).cast("long"))
        return SearchResponse(rows, lambda: ranking.total, page, size)
    all_hits = hits()
    return SearchResponse(ops.with_total(ops.search_page(all_hits, page, size), all_hits), all_hits.count, page, size)


def search_request(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY,
                   mode: str = "and", page: int = DEFAULT_PAGE) -> DataFrame:
    """One search request against the written index: the page rows with the total."""
    songs, artists = _songs_artists(spark, tables_dir)
    index = _index_for(spark, tables_dir)
    return answer_request(spark, index, songs, artists, query, mode, page).rows


def search_result_cache(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY,
                        mode: str = "and", page: int = DEFAULT_PAGE) -> DataFrame:
    """One search request served from the saved ranking of its key."""
    songs, artists = _songs_artists(spark, tables_dir)
    index = _index_for(spark, tables_dir)
    cache = SearchResultCache(spark, work_path(spark, "search_cache"))
    return answer_request(spark, index, songs, artists, query, mode, page, cache=cache).rows


# --- SQL statements of the same results, over tables registered under their names.

_PUNCT_SQL = ASCII_PUNCTUATION.replace("'", "''")


def _terms_sql(text: str) -> str:
    return (f"list_transform(list_filter(list_transform(regexp_split_to_array({text}, '[ \\n\\r]+'), "
            f"lambda p: trim(p, '{_PUNCT_SQL}')), lambda p: p <> ''), lambda p: lower(p))")


SEARCH_TERMS_SQL = f"SELECT song_id, {_terms_sql('lyrics')} AS terms FROM songs"

TERM_COUNTS_SQL = f"""
SELECT song_id, token, count(*) AS count
FROM (SELECT song_id, unnest({_terms_sql('lyrics')}) AS token FROM songs)
GROUP BY song_id, token
"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT token, count(*) AS df FROM ({TERM_COUNTS_SQL}) GROUP BY token
"""

TFIDF_INDEX_SQL = f"""
SELECT p.song_id, p.token,
       p.count * log10(CAST((SELECT count(*) FROM songs) AS DOUBLE) / d.df) AS score
FROM ({TERM_COUNTS_SQL}) p JOIN ({DOCUMENT_FREQUENCY_SQL}) d USING (token)
"""

SEARCH_INDEX_BUILD_SQL = f"""
SELECT p.song_id, p.token, p.count,
       p.count * log10(CAST((SELECT count(*) FROM songs) AS DOUBLE) / d.df) AS score
FROM ({TERM_COUNTS_SQL}) p JOIN ({DOCUMENT_FREQUENCY_SQL}) d USING (token)
"""


def _hits_sql(query: str, mode: str) -> str:
    having = "HAVING count(*) = (SELECT count(*) FROM q)" if mode == "and" else ""
    literal = query.replace("'", "''")
    return f"""
WITH q AS (SELECT DISTINCT unnest({_terms_sql(f"'{literal}'")}) AS token),
idx AS ({TFIDF_INDEX_SQL}),
m AS (SELECT song_id, sum(score) AS score FROM idx WHERE token IN (SELECT token FROM q)
      GROUP BY song_id {having})
SELECT m.song_id, s.song_name, a.artist_name, s.page_link, m.score
FROM m JOIN songs s USING (song_id) JOIN artists a ON s.artist_id = a.artist_id
"""


SEARCH_OR_SQL = _hits_sql(DEFAULT_QUERY, "or")
SEARCH_AND_SQL = _hits_sql(DEFAULT_QUERY, "and")


def _page_sql(hits: str, page: int, size: int, with_total: bool) -> str:
    total = ", (SELECT count(*) FROM h) AS total_hits" if with_total else ""
    return f"""
WITH h AS ({hits}),
r AS (SELECT row_number() OVER (ORDER BY round(score, 6) DESC, song_id) AS position, * FROM h)
SELECT CAST(position AS INTEGER) AS position, song_id, song_name, artist_name, page_link, score{total}
FROM r WHERE position > {(page - 1) * size} AND position <= {page * size}
"""


SEARCH_PAGE_SQL = _page_sql(SEARCH_OR_SQL, DEFAULT_PAGE, ops.PAGE_SIZE, False)
SEARCH_PAGE_AND_SQL = _page_sql(SEARCH_AND_SQL, 1, ops.PAGE_SIZE, False)
SEARCH_REQUEST_SQL = _page_sql(SEARCH_AND_SQL, DEFAULT_PAGE, ops.PAGE_SIZE, True)
SEARCH_RESULT_CACHE_SQL = SEARCH_REQUEST_SQL

SEARCH_PAGE_INFO_SQL = f"""
WITH h AS ({SEARCH_OR_SQL}), t AS (SELECT count(*) AS total_hits FROM h)
SELECT total_hits, CAST({(DEFAULT_PAGE - 1) * ops.PAGE_SIZE + 1} AS BIGINT) AS first,
       least(CAST({DEFAULT_PAGE * ops.PAGE_SIZE} AS BIGINT), total_hits) AS last,
       {str(DEFAULT_PAGE > 1).lower()} AS has_previous,
       least(CAST({DEFAULT_PAGE * ops.PAGE_SIZE} AS BIGINT), total_hits) < total_hits AS has_next
FROM t
"""
