import numpy as np
import pytest

from strata.operators import reports
from strata.operators import sentiment as ops
from strata.plans import sentiment as plans
from tests.oracle import assert_same_rows

CASES = [
    (plans.labeled_comments, plans.LABELED_COMMENTS_SQL),
    (plans.binary_labels, plans.BINARY_LABELS_SQL),
    (plans.sarcasm_quote_filter, plans.SARCASM_QUOTE_FILTER_SQL),
    (plans.sarcasm_or_quote_filter, plans.SARCASM_OR_QUOTE_FILTER_SQL),
    (plans.valid_state_filter, plans.VALID_STATE_FILTER_SQL),
    (plans.comment_story_join, plans.COMMENT_STORY_JOIN_SQL),
    (plans.reply_threads, plans.REPLY_THREADS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_jobs_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_sarcasm_quote_modes(spark):
    bodies = [("1", "&gt; quote /s"), ("2", "&gt; quote"), ("3", "sarcasm /s"), ("4", " &gt; x /s"),
              ("5", None), ("6", "plain")]
    df = spark.createDataFrame(bodies, "id string, body string")
    both = sorted(r.id for r in ops.sarcasm_quote_filter(df).collect())
    either = sorted(r.id for r in ops.sarcasm_quote_filter(df, drop="either").collect())
    assert both == ["2", "3", "4", "6"]
    assert either == ["6"]


def test_thresholds_are_strict(spark):
    df = spark.createDataFrame([("a", 0.2, 0.25), ("b", 0.21, 0.26), ("c", None, None)],
                               "id string, p_pos double, p_neg double")
    got = {r.id: (r.pos_label, r.neg_label) for r in ops.threshold_labels(df).collect()}
    assert got == {"a": (0, 0), "b": (1, 1), "c": (0, 0)}


def test_labels_keep_neutral_and_null_rows(spark):
    df = spark.createDataFrame([("a", 1), ("b", -1), ("c", 0), ("d", -99), ("e", None)], "id string, label int")
    got = {r.id: (r.poslabel, r.neglabel) for r in ops.binary_labels(df).collect()}
    assert got == {"a": (1, 0), "b": (0, 1), "c": (0, 0), "d": (0, 0), "e": (0, 0)}


def test_exact_state_names(spark):
    df = spark.createDataFrame([("1", "Texas"), ("2", "texas"), ("3", "New York "), ("4", "Puerto Rico"),
                                ("5", "District of Columbia"), ("6", None)], "id string, author_flair_text string")
    assert sorted(r.id for r in ops.valid_state_filter(df).collect()) == ["1", "5"]


def test_shade_edges(spark):
    df = spark.createDataFrame([("A", 0.32, 0.94, 0.44), ("B", 0.31, 0.95, 0.59), ("District of Columbia", 0.35, 0.9, 0.5)],
                               "state string, pos_percent double, neg_percent double, difference double")
    got = {r.state: tuple(r)[1:] for r in reports.state_shade(df).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"][0] == 1.0 and got["A"][1] == pytest.approx(0.0) and got["A"][2] is None
    assert got["B"][0] is None and got["B"][1] < 0 and got["B"][2] == pytest.approx(0.0)


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([("x", 1, 1, 1546300799), ("y", 0, 1, 1546300800), ("z", 1, 0, None)],
                               "submission_id string, pos_label int, neg_label int, unix_time long")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {r.date: r.pos_percent for r in ops.sentiment_by_day(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {"2018-12-31": 1.0, "2019-01-01": 0.0, None: 1.0}
    series = reports.sentiment_time_series(ops.sentiment_by_day(df)).collect()
    assert [str(r.date) for r in series] == ["2019-01-01"]


def test_intervals_are_near_those_of_drawing_stories_again(spark):
    """Invented facts: 40 stories of uneven size in one state, few or equal labels in others."""
    rng = np.random.default_rng(6)
    stories = [(f"s{i}", rng.binomial(n, rng.beta(2, 3)), n) for i, n in enumerate(rng.geometric(0.1, 40))]
    facts = [(s, "Ohio", int(k < pos), 1) for s, pos, n in stories for k in range(n)]
    facts += [("s1", "Utah", 1, 0), ("s1", "Utah", 0, 0), ("s2", None, 1, 1), ("s2", "Elsewhere", 1, 1)]
    df = spark.createDataFrame(facts, "submission_id string, state string, pos_label int, neg_label int")
    found = {r.state: r for r in ops.state_intervals(df).collect()}
    assert set(found) == {"Ohio", "Utah"} and found["Utah"].stories == 1
    ohio, pos, size = found["Ohio"], np.array([s[1] for s in stories]), np.array([s[2] for s in stories])
    drawn = rng.integers(0, 40, (100_000, 40))
    low, high = np.quantile(pos[drawn].sum(1) / size[drawn].sum(1), [0.025, 0.975])
    assert abs(ohio.pos_low - low) < (high - low) / 5 > abs(ohio.pos_high - high)
    assert ohio.pos_percent == pytest.approx(pos.sum() / size.sum()) and ohio.neg_low == ohio.neg_high == ohio.neg_percent == 1
    assert found["Utah"].pos_low == found["Utah"].pos_high == 0.5
