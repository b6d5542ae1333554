import pytest

from strata.plans import sentiment
from strata.sources.tables import read_table
from strata.sources.views import sql_over_views
from tests.oracle import assert_same_rows


def test_sql_over_named_frames_with_derived_tables(spark, sf001):
    rides = read_table(spark, sf001, "transit_rides")
    out = sql_over_views(spark, """
        SELECT hour, trips FROM (SELECT hour(datetime) AS hour, sum(throughput) AS trips FROM r GROUP BY 1) t
        WHERE hour = 8""", r=rides)
    expect = rides.where("hour(datetime) = 8").groupBy().sum("throughput").first()[0]
    assert out.first().trips == expect
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<datetime:timestamp_ntz,throughput:int>" in plan


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stance_by_story_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(sentiment.stance_by_story(spark, folder), folder, sentiment.STANCE_BY_STORY_SQL)


def test_a_statement_keeps_its_tables_when_names_are_reused(spark):
    first = sql_over_views(spark, "SELECT count(*) AS n FROM T", t=spark.range(3))
    sql_over_views(spark, "SELECT * FROM t", t=spark.range(5))
    assert first.first().n == 3
