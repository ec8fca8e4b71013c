"""Influence of handles in the network of who mentions whom.

A handle's influence is the share of time that a reader spends on it who keeps
following mentions: from an author to one of the handles it mentions, as often
as it does so, and now and then, or where an author mentions nobody, to any
handle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.session import saved

# How often the reader follows a mention rather than turning to any handle.
FOLLOWED = 0.85
# Largest error of all influences together; they sum to 1.
TOLERANCE = 1e-11
# Steps worked out in one job before its result is stored and measured.
STEPS_AT_ONCE = 6


def mention_network(messages: DataFrame) -> DataFrame:
    """``author``, ``handle`` and ``n``: how many messages of an author mention a handle.

    ``messages`` has ``author`` and ``handles``, those mentioned.  A handle
    counts once for each message; authors who mention themselves, and messages
    without an author, do not count.
    """
    pairs = messages.where("author IS NOT NULL").select("author", F.explode(F.array_distinct("handles")).alias("handle"))
    return pairs.where("author <> handle").groupBy("author", "handle").agg(F.count("*").alias("n"))


def influence(network: DataFrame, followed: float = FOLLOWED, tolerance: float = TOLERANCE) -> DataFrame:
    """``handle``, its ``influence`` and ``mentioned_by``, the number of authors that mention it.

    Every handle hands on a part of what it has, so ``received`` is worked out
    over and over until it no longer changes.  Turning to any handle gives all
    of them the same, whatever that amounts to, so it counts as 1 here and the
    results are scaled to a sum of 1 at the end.  Only handles that are
    mentioned and mention others pass on what they receive, so the steps follow
    the links between these alone; one last step follows all links.
    """
    totals = network.groupBy("author").agg(F.sum("n").alias("total"))
    links = saved(network.join(totals, "author").select("author", "handle", (followed * F.col("n") / F.col("total")).alias("share")), "mention-network")
    first = links.groupBy("handle").agg(F.sum("share").alias("now"))
    first = saved(first.join(totals.select(F.col("author").alias("handle")), "handle", "left_semi"), "first-received")
    passing = first.select("handle")
    between = saved(links.join(passing, "handle", "left_semi").join(passing.withColumnRenamed("handle", "author"), "author", "left_semi"), "passing-links")
    received = first.withColumn("before", F.lit(0.0))
    while True:
        for _ in range(STEPS_AT_ONCE):
            # The step before is taken along, to see what the last one changed.
            met = between.join(received.withColumnRenamed("handle", "author"), "author")
            handed = met.select("handle", (F.col("share") * F.col("now")).alias("now"), (F.col("share") * F.col("before")).alias("before"))
            received = handed.unionByName(first.withColumn("before", F.col("now"))).groupBy("handle").agg(
                F.sum("now").alias("now"), F.sum("before").alias("before"))
        received = saved(received, "influence")
        changed, total = received.agg(F.sum(F.abs(F.col("now") - F.col("before"))), F.sum("now")).first()
        # What is still to come is at most a geometric series of the last change.
        if changed is None or changed * followed / (1 - followed) <= tolerance * total:
            break
    met = links.join(received.select(F.col("handle").alias("author"), "now"), "author", "left")
    received = saved(met.groupBy("handle").agg(F.sum(F.col("share") * (1 + F.coalesce("now", F.lit(0.0)))).alias("now")), "influence")
    total = received.agg(F.sum("now")).first()[0]
    mentioned = links.groupBy("handle").agg(F.count("*").alias("mentioned_by"))
    handles = links.select("handle").union(links.select("author")).distinct()
    n_handles = handles.count()
    every = handles.join(received, "handle", "left").join(mentioned, "handle", "left")
    return every.select(
        "handle", ((1 + F.coalesce("now", F.lit(0.0))) / F.lit(n_handles + (total or 0.0))).alias("influence"),
        F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"))
