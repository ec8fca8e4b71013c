"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
        F.struct(F.col("b").alias("u"), F.col("a").alias("v")),
    )).alias("link")).select("link.*")


def _to_smallest(pairs: DataFrame, keep) -> DataFrame:
    """Link the neighbours ``v`` that ``keep`` selects, and ``u`` itself, to the smallest node around ``u``."""
    smallest = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    ends = pairs.where(keep).join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return ends.unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))).where("a > b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node its links reach, for every node that has a link to another.

    ``links`` has two columns of one ordered type.  The links of each node are
    moved, in turn, from its larger and from its smaller neighbours to the
    smallest node among them; after a number of turns logarithmic in the size
    of the largest component every node links straight to its smallest one.
    Each turn is two joins on narrow rows, written to the shared folder.
    Null ends and links of a node to itself are ignored.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = saved(links.where(F.col("a") > F.col("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        links = _to_smallest(_both_ways(links), F.col("v") > F.col("u"))
        links = saved(_to_smallest(links.select(F.col("a").alias("u"), F.col("b").alias("v")), F.lit(True)), "links")
