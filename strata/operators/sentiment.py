"""Comment-sentiment operators: training labels, filters, story joins, facts and shares.

The story join is keyed by story id, and one megathread may hold a large share
of all comments; adaptive execution splits that hot partition of the comment
side (or broadcasts the story side when its measured size is small), so no task
receives the whole megathread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.constants import US_STATES
from strata.functions.time import utc_day

POS_THRESHOLD = 0.2
NEG_THRESHOLD = 0.25
SHARES = ("pos_percent", "neg_percent")


def story_id(link_id: Column) -> Column:
    """The story id of a ``link_id``: the value without its leading ``t3_``."""
    return F.when(link_id.startswith("t3_"), F.substr(link_id, F.lit(4))).otherwise(link_id)


def labeled_comments(comments: DataFrame, labels: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """``id, body, label``: hand labels attached to comment bodies by exact id."""
    lab = labels.select(F.col("Input_id").alias("id"), F.col(label_col).alias("label"))
    return lab.join(comments.select("id", "body"), "id").select("id", "body", "label")


def binary_labels(labeled: DataFrame, positive: int = 1, negative: int = -1) -> DataFrame:
    """Add 0/1 ``poslabel`` and ``neglabel``; every other label, null included, gives (0, 0)."""
    def flag(value: int) -> Column:
        return F.when(F.col("label") == value, F.lit(1)).otherwise(F.lit(0))
    return labeled.withColumn("poslabel", flag(positive)).withColumn("neglabel", flag(negative))


def passes_sarcasm_quote(body: Column, drop: str = "both") -> Column:
    """True unless the body is sarcastic (``/s``) and a quote (starts with ``&gt``).

    With ``drop='either'`` a body that is sarcastic or a quote fails.  A null body
    yields null, which a filter drops.
    """
    sarcastic = body.contains("/s")
    quote = body.startswith("&gt")
    if drop == "either":
        return ~(sarcastic | quote)
    return ~(sarcastic & quote)


def sarcasm_quote_filter(comments: DataFrame, drop: str = "both") -> DataFrame:
    return comments.where(passes_sarcasm_quote(F.col("body"), drop))


def valid_state_filter(df: DataFrame, col: str = "author_flair_text", allowed=US_STATES) -> DataFrame:
    """Rows whose ``col`` equals a state name exactly."""
    return df.where(F.col(col).isin(list(allowed)))


def threshold_labels(scored: DataFrame, pos: float = POS_THRESHOLD, neg: float = NEG_THRESHOLD) -> DataFrame:
    """Add 0/1 ``pos_label`` and ``neg_label``: probability strictly above its threshold."""
    def label(p: str, t: float) -> Column:
        return F.when(F.col(p) > F.lit(t), F.lit(1)).otherwise(F.lit(0))
    return scored.withColumn("pos_label", label("p_pos", pos)).withColumn("neg_label", label("p_neg", neg))


def comment_story_rows(comments: DataFrame, submissions: DataFrame, drop: str = "both") -> DataFrame:
    """Comments that pass the sarcasm-quote filter, joined to their story rows.

    Keeps the comment's columns and adds ``submission_id, title, story_score``.
    """
    c = sarcasm_quote_filter(comments, drop).withColumn("submission_id", story_id(F.col("link_id")))
    s = submissions.select(F.col("id").alias("submission_id"), "title", F.col("score").alias("story_score"))
    return c.join(s, "submission_id")


def comment_story_join(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """``id, title, author_flair_text, created_utc, body`` for the comments to score."""
    return comment_story_rows(comments, submissions).select("id", "title", "author_flair_text", "created_utc", "body")


def merge_predictions(pos: DataFrame, neg: DataFrame, pos_t: float = POS_THRESHOLD,
                      neg_t: float = NEG_THRESHOLD) -> DataFrame:
    """Join separately scored tables ``(id, p_pos)`` and ``(id, p_neg)`` and threshold them."""
    return threshold_labels(pos.join(neg, "id"), pos_t, neg_t).select("id", "pos_label", "neg_label")


def sentiment_facts(scored_rows: DataFrame) -> DataFrame:
    """Fact rows from scored comment-story rows carrying ``pos_label`` and ``neg_label``."""
    return scored_rows.select(
        F.col("id").alias("comment_id"), "submission_id", F.col("author_flair_text").alias("state"),
        F.col("created_utc").alias("unix_time"), F.col("score").alias("comment_score"), "story_score",
        F.col("pos_label").cast("int"), F.col("neg_label").cast("int"))


def shares_by(facts: DataFrame, key: Column | str, name: str | None = None) -> DataFrame:
    """Mean positive and negative label per group: ``key, pos_percent, neg_percent``."""
    k = F.col(key) if isinstance(key, str) else key
    if name:
        k = k.alias(name)
    return facts.groupBy(k).agg(F.avg("pos_label").alias("pos_percent"),
                                F.avg("neg_label").alias("neg_percent"))


def sentiment_by_submission(facts: DataFrame) -> DataFrame:
    return shares_by(facts, "submission_id")


def sentiment_by_day(facts: DataFrame) -> DataFrame:
    """Shares per UTC calendar day of ``unix_time`` as a ``yyyy-MM-dd`` string."""
    return shares_by(facts, utc_day(F.col("unix_time")).cast("string"), "date")


def sentiment_by_state(facts: DataFrame) -> DataFrame:
    return shares_by(valid_state_filter(facts, "state"), "state")


def sentiment_by_comment_score(facts: DataFrame) -> DataFrame:
    return shares_by(facts, "comment_score")


def sentiment_by_story_score(facts: DataFrame) -> DataFrame:
    return shares_by(facts, "story_score")


def story_sentiment(by_submission: DataFrame, submissions: DataFrame) -> DataFrame:
    """``submission_id, title, pos_percent, neg_percent``; a re-crawled story gives two rows."""
    titles = submissions.select(F.col("id").alias("submission_id"), "title")
    return by_submission.join(titles, "submission_id").select("submission_id", "title", *SHARES)


def top_stories(stories: DataFrame, by: str, k: int = 10) -> DataFrame:
    """The ``k`` stories with the largest ``by`` share, ties by id then title."""
    return stories.orderBy(F.col(by).desc(), F.col("submission_id").asc(),
                           F.col("title").asc_nulls_last()).limit(k)


REPLICATES = 1000
# Chance of being drawn at most 0, 1, ... times when as many are drawn, with replacement, as there are.
DRAWN_AT_MOST = (0.36787944, 0.73575888, 0.91969860, 0.98101184, 0.99634015, 0.99940582, 0.99991676, 0.99998975)


def share_intervals(facts: DataFrame, key: str, name: str, cluster: str = "submission_id") -> DataFrame:
    """``name, stories, pos_percent, pos_low, pos_high, neg_percent, neg_low, neg_high``: 95% intervals of both shares.

    Facts of one ``cluster`` resemble each other, so whole clusters are drawn again: every resample
    gives each cluster a weight from a Poisson distribution with mean 1, taken from a hash, and the
    bounds are quantiles of the shares of ``REPLICATES`` resamples.  Clusters are weighed one by one
    and only sums for each key and resample leave a task, so all resamples take one aggregation.
    """
    clusters = facts.groupBy(F.col(key).alias(name), cluster).agg(
        F.count(F.lit(1)).alias("n"), F.sum("pos_label").alias("pos"), F.sum("neg_label").alias("neg"))
    luck = F.pmod(F.xxhash64(name, cluster, "replicate"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    drawn = clusters.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(REPLICATES)))).withColumn("luck", luck) \
        .withColumn("times", sum((F.when(F.col("luck") >= p, 1).otherwise(0) for p in DRAWN_AT_MOST), F.lit(0)))
    shares = drawn.groupBy(name, "replicate").agg(*(
        F.try_divide(F.sum(F.col("times") * F.col(c)), F.sum(F.col("times") * F.col("n"))).alias(c) for c in ("pos", "neg")))
    bounds = shares.groupBy(name).agg(*(F.percentile(c, F.lit(q)).alias(f"{c}_{side}")
                                        for c in ("pos", "neg") for side, q in (("low", 0.025), ("high", 0.975))))
    seen = clusters.groupBy(name).agg(F.count(F.lit(1)).alias("stories"), *(
        (F.sum(c) / F.sum("n")).alias(f"{c}_percent") for c in ("pos", "neg")))

    def bound(column: str) -> Column:  # of one cluster, every resample may be empty
        return F.coalesce(column, f"{column[:3]}_percent").alias(column)

    return seen.join(bounds, name).select(name, "stories", "pos_percent", bound("pos_low"), bound("pos_high"),
                                          "neg_percent", bound("neg_low"), bound("neg_high"))


def state_intervals(facts: DataFrame) -> DataFrame:
    """How far the shares of :func:`sentiment_by_state` can be trusted."""
    return share_intervals(valid_state_filter(facts, "state"), "state", "state")
