import pytest
from pyspark.sql import functions as F

from strata.operators import search as ops
from strata.plans import search as plans
from strata.session import fresh_path
from tests.oracle import assert_same_rows

SQL_CASES = [
    (plans.search_terms, plans.SEARCH_TERMS_SQL),
    (plans.term_counts, plans.TERM_COUNTS_SQL),
    (plans.document_frequency, plans.DOCUMENT_FREQUENCY_SQL),
    (plans.tfidf_index, plans.TFIDF_INDEX_SQL),
    (plans.search_or, plans.SEARCH_OR_SQL),
    (plans.search_and, plans.SEARCH_AND_SQL),
    (plans.search_page, plans.SEARCH_PAGE_SQL),
    (plans.search_page_and, plans.SEARCH_PAGE_AND_SQL),
    (plans.search_page_info, plans.SEARCH_PAGE_INFO_SQL),
    (plans.search_index_build, plans.SEARCH_INDEX_BUILD_SQL),
    (plans.search_request, plans.SEARCH_REQUEST_SQL),
    (plans.search_result_cache, plans.SEARCH_RESULT_CACHE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_search_jobs_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", SQL_CASES[:6], ids=[c[0].__name__ for c in SQL_CASES[:6]])
def test_search_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.fixture
def four_songs(spark):
    songs = spark.createDataFrame(
        [(1, 10, "one", "/a/1", "red red sky"), (2, 10, "two", "/a/2", "red sea"),
         (3, 10, "three", "/a/3", "blue sky"), (4, 10, "four", "/a/4", "")],
        "song_id long, artist_id long, song_name string, page_link string, lyrics string")
    artists = spark.createDataFrame([(10, "band")], "artist_id long, artist_name string")
    index = ops.tfidf_index(ops.term_counts(songs), songs)
    return songs, artists, index


def test_worked_example_or(spark, four_songs):
    songs, artists, index = four_songs
    rows = ops.search_hits(index, songs, artists, ops.query_terms(spark, "Red, SKY!"), "or")
    got = {r.song_id: round(r.score, 6) for r in rows.collect()}
    assert got == {1: 0.90309, 2: 0.30103, 3: 0.30103}


def test_worked_example_and(spark, four_songs):
    songs, artists, index = four_songs
    def ids(q):
        return sorted(r.song_id for r in ops.search_hits(index, songs, artists, ops.query_terms(spark, q), "AND").collect())
    assert ids("red sky") == [1]
    assert ids("red moon") == []
    assert ids("red red") == [1, 2]


def test_query_without_terms_is_an_error(spark):
    with pytest.raises(ValueError):
        ops.query_terms(spark, "... !!")


def test_tab_stays_inside_a_term_and_edges_are_stripped(spark):
    row = spark.range(1).select(
        ops.search_terms_expr(F.lit("  (Can't)\tstop\r\nRE-RUN!! ...  x")).alias("t")).first()
    assert row.t == ["can't)\tstop", "re-run", "x"]


def test_paging_laws(spark, sf001):
    hits = plans.search_or(spark, sf001)
    total = hits.count()
    pages = []
    page = 1
    while True:
        rows = ops.search_page(hits, page, 20).collect()
        if not rows:
            break
        pages.extend(rows)
        page += 1
    assert [r.position for r in pages] == list(range(1, total + 1))
    assert len({r.song_id for r in pages}) == total
    info = ops.search_page_info(hits, page, 20).first()
    assert info.first > info.last and not info.has_next


@pytest.mark.parametrize("n,page,expect", [
    (0, 1, (0, 1, 0, False, False)), (20, 1, (20, 1, 20, False, False)),
    (21, 1, (21, 1, 20, False, True)), (21, 2, (21, 21, 21, True, False)),
    (21, 3, (21, 41, 21, True, False))])
def test_page_info_boundaries(spark, n, page, expect):
    hits = spark.range(n).select(F.col("id").alias("song_id"), F.lit(1.0).alias("score"))
    row = ops.search_page_info(hits, page, 20).first()
    assert tuple(row) == expect
    assert ops.page_bounds(n, page, 20) == ops.PageBounds(*expect)


def test_and_hits_are_a_subset_of_or_hits(spark, sf001):
    a = {r.song_id for r in plans.search_and(spark, sf001, "love the night").collect()}
    o = {r.song_id for r in plans.search_or(spark, sf001, "love the night").collect()}
    assert a <= o and o


def test_written_index_is_clustered_by_term(spark, sf001):
    import glob

    import pyarrow.parquet as pq

    from strata.session import fresh_path
    from strata.sources.tables import read_table
    songs = read_table(spark, sf001, "songs")
    # Small inputs are otherwise merged into one file by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        index = plans.build_search_index(spark, songs, fresh_path(spark, "index"), "v-test")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    folder = index.weights.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    ranges = []
    for path in sorted(glob.glob(f"{folder}/*.parquet")):
        tokens = pq.read_table(path, columns=["token"]).column("token").to_pylist()
        if tokens:
            assert tokens == sorted(tokens)
            ranges.append((tokens[0], tokens[-1]))
    ranges.sort()
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo
    assert index.weights.count() == plans.search_index_build(spark, sf001).count()


def test_index_is_built_in_bounded_tasks(spark, monkeypatch):
    rows = [(i, " ".join(f"w{i * k % 37}" for k in range(1, 30))) for i in range(400)] + [(400, None)]
    songs = spark.createDataFrame(rows, "song_id long, lyrics string")
    whole = plans.build_search_index(spark, songs, fresh_path(spark, "whole"), "v").weights
    monkeypatch.setattr(plans, "SONGS_COUNTED", 20)
    monkeypatch.setattr(plans, "POSTINGS_SORTED", 500)
    index = plans.build_search_index(spark, songs, fresh_path(spark, "parts"), "v")
    assert sorted(index.weights.collect()) == sorted(whole.collect())
    sizes = [r["count"] for r in index.weights.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 10 and max(sizes) < 1500
