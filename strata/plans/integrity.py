"""Integrity checks over the trip, song and discussion tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import discovery
from strata.operators import integrity as ops
from strata.session import fresh_path, work_path
from strata.sources import catalog, fs
from strata.sources.checked_load import Rules, checked_load
from strata.sources.stages import StageStore, fingerprint
from strata.sources.tables import read_table, table_path

STORY_PROJECTIONS = {
    "stories": ("id", "title", "author", "subreddit", "over_18", "created_utc"),
    "story_scores": ("id", "score"),
}


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated trip ids in the start log."""
    return ops.key_violations(read_table(spark, tables_dir, "trip_starts"), ["trip_id"])


def foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs whose artist id names no artist."""
    return ops.foreign_key_orphans(read_table(spark, tables_dir, "songs"),
                                   read_table(spark, tables_dir, "artists"),
                                   "artist_id", "artist_id", ["song_id", "artist_id"])


def column_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null and length breaches of the declared song and artist columns."""
    artists = ops.column_violations("artists", read_table(spark, tables_dir, "artists"),
                                    not_null=["artist_id"], max_length={"artist_name": 255})
    songs = ops.column_violations("songs", read_table(spark, tables_dir, "songs"),
                                  not_null=["song_id"], max_length={"song_name": 255, "page_link": 1000})
    return artists.unionByName(songs)


ARTIST_RULES = Rules("artist_id", {"artist_name": 255})
SONG_RULES = Rules("song_id", {"song_name": 255, "page_link": 1000}, references=("artist_id",))


def checked_song_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load artists and songs under their declared rules; every rejected row with each column at fault."""
    store = StageStore(spark, work_path(spark, "song_load"))
    version = fingerprint("song load", 1, *(fs.source_signature(spark, table_path(tables_dir, t)) for t in ("artists", "songs")))
    artists, bad_artists = checked_load(store, "artist", version, read_table(spark, tables_dir, "artists"), ARTIST_RULES)
    _, bad_songs = checked_load(store, "song", version, read_table(spark, tables_dir, "songs"), SONG_RULES,
                                {"artist_id": artists})
    return bad_artists.select(F.lit("artist").alias("table_name"), F.col("artist_id").alias("row_id"),
                              F.explode("faults").alias("column_name")).unionByName(
        bad_songs.select(F.lit("song").alias("table_name"), F.col("song_id").alias("row_id"),
                         F.explode("faults").alias("column_name")))


def fd_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Story ids carrying more than one score."""
    return ops.fd_violations(read_table(spark, tables_dir, "submissions"), ["id"], ["score"])


def decompose_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the story table's two projections as tables and return the stories projection."""
    parts = ops.decompose_table(read_table(spark, tables_dir, "submissions"),
                                {k: list(v) for k, v in STORY_PROJECTIONS.items()})
    store = StageStore(spark, fresh_path(spark, "decomposed"))
    written = {name: store.table(name, "v1", lambda df=df: df) for name, df in parts.items()}
    return written["stories"]


def lossless_join_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spurious rows from splitting comments into (id, author) and (author, flair)."""
    return ops.lossless_join_check(read_table(spark, tables_dir, "comments"),
                                   ["id", "author"], ["author", "author_flair_text"])


def mvd_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows implied by author ->> subreddit | flair but missing from comments."""
    return ops.mvd_missing_rows(read_table(spark, tables_dir, "comments"), ["author"],
                                [["subreddit"], ["author_flair_text"]])


def dependency_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minimal functional dependency of the comment and story tables; those without a key call for splitting a table."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("comments", "submissions")}
    return spark.createDataFrame(list(discovery.dependency_discovery(tables)),
                                 "table_name string, determinant string, dependent string, is_key boolean")


DOMAIN_TABLES = ("transit_rides", "station_occupancy", "station_weather", "road_conditions", "trip_starts", "trip_ends", "company_tags",
                 "artists", "songs", "submissions", "comments", "comment_labels")


def reference_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns refer to which across all tables, and how completely."""
    return discovery.reference_discovery({name: read_table(spark, tables_dir, name) for name in DOMAIN_TABLES})


def typed_tables(spark: SparkSession, tables_dir: str, namespace: str = "search", replace: bool = False) -> DataFrame:
    """Create the search namespace and tables if absent, load artists and songs into new ones, describe them.

    Tables that exist keep their rows unless ``replace`` is set.
    """
    created = catalog.typed_tables(spark, namespace, fresh_path(spark, "catalog", namespace), replace=replace)
    for table, source in (("artist", "artists"), ("song", "songs")):
        if table in created:
            catalog.load_table(spark, f"{namespace}.{table}", read_table(spark, tables_dir, source))
    return catalog.describe_tables(spark, namespace)


KEY_VIOLATIONS_SQL = """
SELECT trip_id, count(*) AS n_rows FROM trip_starts GROUP BY trip_id
HAVING count(*) > 1 OR trip_id IS NULL
"""

FOREIGN_KEY_ORPHANS_SQL = """
SELECT song_id, artist_id FROM songs s
WHERE artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = s.artist_id)
"""

COLUMN_VIOLATIONS_SQL = """
SELECT 'artists' AS table_name, 'artist_id' AS column_name, count_if(artist_id IS NULL) AS null_violations,
       0 AS length_violations FROM artists
UNION ALL SELECT 'artists', 'artist_name', 0, count_if(length(artist_name) > 255) FROM artists
UNION ALL SELECT 'songs', 'song_id', count_if(song_id IS NULL), 0 FROM songs
UNION ALL SELECT 'songs', 'song_name', 0, count_if(length(song_name) > 255) FROM songs
UNION ALL SELECT 'songs', 'page_link', 0, count_if(length(page_link) > 1000) FROM songs
"""

FD_VIOLATIONS_SQL = """
SELECT id, count(*) AS n_values FROM (SELECT DISTINCT id, score FROM submissions)
GROUP BY id HAVING count(*) > 1
"""

DECOMPOSE_TABLE_SQL = """
SELECT DISTINCT id, title, author, subreddit, over_18, created_utc FROM submissions
"""

LOSSLESS_JOIN_CHECK_SQL = """
WITH r AS (SELECT DISTINCT id, author, author_flair_text FROM comments),
r1 AS (SELECT DISTINCT id, author FROM r),
r2 AS (SELECT DISTINCT author, author_flair_text FROM r),
j AS (SELECT r1.id, r1.author, r2.author_flair_text FROM r1 JOIN r2 ON r1.author IS NOT DISTINCT FROM r2.author),
s AS (SELECT * FROM j EXCEPT SELECT * FROM r)
SELECT author, count(*) AS spurious FROM s GROUP BY author
"""

MVD_MISSING_ROWS_SQL = """
WITH r AS (SELECT DISTINCT author, subreddit, author_flair_text FROM comments),
s AS (SELECT author, count(*) AS ns FROM (SELECT DISTINCT author, subreddit FROM r) GROUP BY author),
f AS (SELECT author, count(*) AS nf FROM (SELECT DISTINCT author, author_flair_text FROM r) GROUP BY author),
n AS (SELECT author, count(*) AS nr FROM r GROUP BY author)
SELECT s.author, ns * nf AS implied, ns * nf - nr AS missing
FROM s JOIN f ON s.author IS NOT DISTINCT FROM f.author JOIN n ON s.author IS NOT DISTINCT FROM n.author
WHERE ns * nf - nr > 0
"""

TYPED_TABLES_SQL = """
SELECT t.table_name, t.column_name, t.data_type, CAST(t.position AS INTEGER) AS position,
       CASE t.table_name WHEN 'artist' THEN (SELECT count(*) FROM artists)
                         WHEN 'song' THEN (SELECT count(*) FROM songs) ELSE 0 END AS rows
FROM (VALUES ('artist', 'artist_id', 'bigint', 1), ('artist', 'artist_name', 'string', 2),
             ('song', 'song_id', 'bigint', 1), ('song', 'artist_id', 'bigint', 2),
             ('song', 'song_name', 'string', 3), ('song', 'page_link', 'string', 4),
             ('token', 'song_id', 'bigint', 1), ('token', 'token', 'string', 2), ('token', 'count', 'int', 3),
             ('tfidf', 'song_id', 'bigint', 1), ('tfidf', 'token', 'string', 2), ('tfidf', 'score', 'double', 3))
     AS t(table_name, column_name, data_type, position)
"""

CHECKED_SONG_LOAD_SQL = """
WITH a AS (SELECT *, artist_id IS NULL OR count(*) OVER (PARTITION BY artist_id) > 1 AS bad_id,
                  coalesce(length(artist_name) > 255, false) AS bad_name FROM artists),
s AS (SELECT *, song_id IS NULL OR count(*) OVER (PARTITION BY song_id) > 1 AS bad_id,
             artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM a WHERE NOT bad_id AND NOT bad_name) AS bad_artist
      FROM songs)
SELECT 'artist' AS table_name, artist_id AS row_id, 'artist_id' AS column_name FROM a WHERE bad_id
UNION ALL SELECT 'artist', artist_id, 'artist_name' FROM a WHERE bad_name
UNION ALL SELECT 'song', song_id, 'song_id' FROM s WHERE bad_id
UNION ALL SELECT 'song', song_id, 'artist_id' FROM s WHERE bad_artist
UNION ALL SELECT 'song', song_id, 'song_name' FROM s WHERE length(song_name) > 255
UNION ALL SELECT 'song', song_id, 'page_link' FROM s WHERE length(page_link) > 1000
"""
