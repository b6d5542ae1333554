import random

from pyspark.sql import functions as F

from strata.operators.threads import _look_up, reply_threads


def walked(parents):
    """Replies and depth of every comment, by walking up from each one."""
    below = {i: [] for i in parents}
    for i in parents:
        at, steps, seen = parents[i], 1, set()
        while at in parents and at not in seen:
            below[at].append((i, steps))
            seen.add(at)
            at, steps = parents[at], steps + 1
    return {i: (None, None) if any(x == i for x, _ in found) else (len(found), max((s for _, s in found), default=0))
            for i, found in below.items()}


def check(spark, parents):
    rows = [(str(i), f"t1_{p}" if p is not None else "t3_0") for i, p in parents.items()]
    found = reply_threads(spark.createDataFrame(rows + rows[:2], "id string, parent_id string")).collect()
    assert {int(r.id): (r.replies, r.depth) for r in found} == walked(parents) and len(found) == len(parents)


def test_trees_chains_and_circles(spark):
    rng = random.Random(5)
    trees = {i: rng.choice([None, 9999, *range(max(0, i - 9), i)]) for i in range(300)}
    chain = {1000 + i: 999 + i for i in range(1, 130)} | {1000: None}
    circles = {2000: 2000, 2001: 2003, 2002: 2001, 2003: 2002, 2010: 2001, **{2010 + i: 2009 + i for i in range(1, 20)}}
    check(spark, trees | chain | circles)
    check(spark, {1: None, 2: None})


def test_comments_without_a_parent_are_dealt_out(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(4000).selectExpr("string(id) AS id", "string(null) AS above")
        found = _look_up(rows, rows.select("id", F.lit(1).alias("n")))
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert found.where("n is not null").count() == 0 and sum(sizes) == 4000 and max(sizes) < 1000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
