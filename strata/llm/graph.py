"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.stages import save

# Keys that are answered without a shuffle.  No other key can have more than a thousandth of all rows.
FREQUENT_KEYS = 1000


def join_found(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``found``, which has one row for each key and tells how many ``rows`` have it (n).

    The most frequent keys are broadcast, so their rows stay where they are; only the others
    are brought together by key.  So no task gets all rows of a key that a third of them share.
    """
    frequent = F.broadcast(found.orderBy(F.desc("n"), key).limit(FREQUENT_KEYS))
    return rows.join(frequent, key).unionByName(rows.join(frequent, key, "left_anti").join(found, key))


def _lowest(links: DataFrame) -> DataFrame:
    """The lowest neighbour of each node, or the node itself if that is lower, and its number of links."""
    return save(links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
                .withColumn("low", F.least("a", "low")), "lowest")


def _hang_higher(links: DataFrame) -> DataFrame:
    """Hang the higher neighbours of each node on its lowest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return join_found(both, _lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _hang_lower(links: DataFrame) -> DataFrame:
    """Hang each node and its lower neighbours on the lowest of them."""
    low = _lowest(links)
    moved = join_found(links, low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def _is_flat(links: DataFrame) -> bool:
    """Whether every node hangs on one other node only, which hangs on none."""
    hung = links.groupBy("a").count()
    if hung.where("count > 1").limit(1).count():
        return False
    return not links.select(F.col("b").alias("a")).distinct().join(hung, "a").limit(1).count()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its lowest node.

    Alternates two re-hanging steps until every node hangs on the lowest node of its component.
    The number of rounds grows with the logarithm of the longest chain.  The links of a node with
    very many of them are neither gathered to find its lowest neighbour nor to pass that on.  Each
    step is written to the shared folder, so a lost executor costs at most one step.
    """
    links = save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    while not _is_flat(links):
        links = save(_hang_lower(save(_hang_higher(links), "higher")), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
