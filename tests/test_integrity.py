import pytest

from strata.operators import integrity as ops
from strata.plans import integrity as plans
from tests.oracle import assert_same_rows

CASES = [
    (plans.key_violations, plans.KEY_VIOLATIONS_SQL),
    (plans.foreign_key_orphans, plans.FOREIGN_KEY_ORPHANS_SQL),
    (plans.column_violations, plans.COLUMN_VIOLATIONS_SQL),
    (plans.fd_violations, plans.FD_VIOLATIONS_SQL),
    (plans.decompose_table, plans.DECOMPOSE_TABLE_SQL),
    (plans.lossless_join_check, plans.LOSSLESS_JOIN_CHECK_SQL),
    (plans.mvd_missing_rows, plans.MVD_MISSING_ROWS_SQL),
    (plans.typed_tables, plans.TYPED_TABLES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_checks_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_checks_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_planted_violations_are_found(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, None)], "k long, v string")
    assert sorted((r.k, r.n_rows) for r in ops.key_violations(df, ["k"]).collect()
                  if r.k is not None) == [(1, 2)]
    assert ops.key_violations(df, ["k"]).where("k IS NULL").count() == 1
    fd = spark.createDataFrame([(1, 10), (1, 11), (1, None), (2, 5), (2, 5)], "id long, s long")
    assert [tuple(r) for r in ops.fd_violations(fd, ["id"], ["s"]).collect()] == [(1, 3)]


def test_worked_mvd_case(spark):
    # Three rows (a, bi, ci, di) with independent b, c and d: 27 implied, 24 missing.
    rows = [("a", f"b{i}", f"c{i}", f"d{i}") for i in range(3)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    got = ops.mvd_missing_rows(df, ["a"], [["b"], ["c"], ["d"]]).first()
    assert (got.implied, got.missing) == (27, 24)


def test_lossless_split_finds_nothing_when_key_determines_rest(spark):
    df = spark.createDataFrame([(1, "x", "f1"), (2, "x", "f1"), (3, "y", None)], "id long, author string, flair string")
    assert ops.lossless_join_check(df, ["id", "author"], ["author", "flair"]).count() == 0
    df2 = df.union(spark.createDataFrame([(4, "x", "f2")], df.schema))
    assert [tuple(r) for r in ops.lossless_join_check(df2, ["id", "author"], ["author", "flair"]).collect()] == [("x", 3)]


def test_typed_tables_keep_existing_tables(spark, sf0001):
    first = plans.typed_tables(spark, sf0001, namespace="keep_check")
    spark.sql("INSERT INTO keep_check.token VALUES (1, 'kept', 1)")
    spark.sql("INSERT INTO keep_check.artist VALUES (-1, 'added later')")
    artists = first.where("table_name = 'artist'").first().rows
    plans.typed_tables(spark, sf0001, namespace="keep_check")
    assert spark.table("keep_check.token").count() == 1
    assert spark.table("keep_check.artist").where("artist_id = -1").count() == 1
    again = plans.typed_tables(spark, sf0001, namespace="keep_check", replace=True)
    assert again.where("table_name = 'artist'").first().rows == artists - 1
