"""Reply trees of discussion comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import written

COMMENT_PREFIX = "t1_"


def _look_up(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``found`` has for the id in ``above``, or nulls.

    Rows without ``above`` match nothing.  They take their own id as the key, as equal keys, nulls
    included, would all meet in one task.
    """
    keyed = rows.withColumn("_key", F.coalesce("above", "id")).withColumn("_linked", F.col("above").isNotNull())
    return keyed.join(found.withColumnRenamed("id", "_key").withColumn("_linked", F.lit(True)), ["_key", "_linked"], "left")


def reply_threads(comments: DataFrame) -> DataFrame:
    """``id, replies, depth``: how many comments stand below each one, and how many steps down they go.

    ``comments`` has ``id, parent_id``; copies count once.  Comments that answer each other in a
    circle have nulls; those that hang from a circle count as usual.

    Every comment knows the ancestor 1, 2, 4, ... steps up and what lies less than that far below
    it.  Adding up what the comments exactly that far below know doubles the distance, so a chain of a
    million answers takes twenty rounds, and no round makes more rows than there are comments.  A
    comment with very many answers is summed in each task before the shuffle, and comments without
    an ancestor so far up, soon nearly all, are dealt out by their own id.
    """
    every = comments.groupBy("id").agg(F.min("parent_id").alias("parent_id"))
    parent = F.when(F.col("parent_id").startswith(COMMENT_PREFIX), F.substring("parent_id", len(COMMENT_PREFIX) + 1, 1 << 20))
    known = every.select("id", F.lit(True).alias("known"))
    tree = written(_look_up(every.withColumn("above", parent), known).select(
        "id", F.when(F.col("known"), F.col("above")).alias("above"), F.lit(1).cast("decimal(38,0)").alias("n"), F.lit(0).cast("long").alias("depth")), "threads")
    step, before = 1, None
    while True:
        below = written(tree.where("above is not null").groupBy(F.col("above").alias("id")).agg(
            F.sum("n").cast("decimal(38,0)").alias("more"), (F.max("depth") + step).alias("deeper")), "threads")
        reached = below.count()
        # Comments with anything so far below them get fewer each time, until only circles are left.
        if reached == before or not reached:
            break
        further = tree.select("id", F.col("above").alias("next"))
        tree = written(_look_up(tree.join(below, "id", "left"), further).select(
            "id", F.col("next").alias("above"), (F.col("n") + F.coalesce("more", F.lit(0))).cast("decimal(38,0)").alias("n"),
            F.greatest("depth", F.coalesce("deeper", F.lit(0))).alias("depth")), "threads")
        step, before = step * 2, reached
    circle = below.select("id", F.lit(True).alias("circular"))
    outside = F.col("circular").isNull()
    return tree.join(circle, "id", "left").select(
        "id", F.when(outside, F.col("n").cast("long") - 1).alias("replies"), F.when(outside, F.col("depth")).alias("depth"))
