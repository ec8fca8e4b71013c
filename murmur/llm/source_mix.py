"""Mixing documents of many sources to target weights.

Sources hang in a tree (domain, language, source).  A budget of tokens is
handed down from the root: each node splits its budget among its children by
weight, and what a child cannot use, because all its documents together are
too few even when repeated, goes to its siblings first.  Only what a whole
family cannot use returns to the parent's siblings.  Each source then takes
whole passes (epochs) over its documents and, of the last one, the leading
documents in that epoch's own random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.storage import saved, table

TREE = ("domain", "lang", "source")
SEED = 17
# The budget, as a share of all tokens given, and how often a document may be repeated.
TOKEN_SHARE = 1.0
MOST_EPOCHS = 4
# Bits of a document's place in the random order that make up its slot; slots are added up on their own.
SLOT_BITS = 12


def token_count(text: Column) -> Column:
    """Words of a text; 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def tree_path() -> dict[str, Column]:
    """A document's place in the tree: its source's family (the name without a final number), language and source."""
    source = F.coalesce("source", F.lit(""))
    return {"domain": F.regexp_replace(source, "[0-9]+$", ""), "lang": F.coalesce("lang", F.lit("")), "source": source}


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    given = [F.when(F.col(f"_{level}") == name, F.lit(float(w))) for name, w in weights.get(level, {}).items()]
    return F.coalesce(*given, F.lit(1.0))


def share_out(nodes: DataFrame, parent: list[str], node: str) -> DataFrame:
    """Split ``parent_budget`` among the rows of one ``parent`` by ``weight``; adds ``budget``.

    No row gets more than its ``capacity``; what it leaves goes to the others
    by weight.  With the rows in the order in which they fill up, sums over
    the rows before and after tell how much each is offered per unit of weight.
    """
    siblings = Window.partitionBy(*parent)
    in_order = siblings.orderBy(F.col("capacity") / F.col("weight"), node)
    before = F.coalesce(F.sum("capacity").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("offer", F.greatest(F.lit(0.0), F.col("parent_budget") - before) / sharing)
    # The first row that its offer does not fill, and all after it, share at that row's rate.
    unfilled = F.max(F.when(F.col("offer") * F.col("weight") < F.col("capacity"), F.col("offer"))).over(siblings)
    share = F.least("capacity", F.coalesce(unfilled * F.col("weight"), F.col("capacity")))
    return nodes.withColumn("budget", share).drop("offer")


def budgets(leaves: DataFrame, total: float, weights: dict[str, dict[str, float]]) -> DataFrame:
    """The token budget of every leaf, handed down the tree level by level."""
    above = leaves.sparkSession.createDataFrame([(0, float(total))], "root int, parent_budget double")
    path = ["root"]
    for level in TREE:
        nodes = leaves.withColumn("root", F.lit(0)).groupBy(*path, f"_{level}").agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(level, weights)).where("weight > 0").join(above, path)
        above = share_out(nodes, path, f"_{level}").select(*path, f"_{level}", F.col("budget").alias("parent_budget"))
        path.append(f"_{level}")
    return above.select(*path[1:], F.col("parent_budget").alias("budget"))


def _place(epoch: Column, seed: int) -> Column:
    """A document's place in the random order of one epoch."""
    return F.xxhash64("doc_id", epoch, F.lit(seed))


def mix(docs: DataFrame, weights: dict[str, dict[str, float]] | None = None, token_share: float = TOKEN_SHARE,
        most_epochs: int = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that the mix takes, once for every epoch that takes them, with ``epoch`` (from 0).

    ``weights`` holds, per level of the tree, the weight of each name among
    its siblings: 1 unless given, and 0 leaves it out.  The mix has
    ``token_share`` times the tokens of ``docs``, as far as ``most_epochs``
    passes over the documents reach.  A null language or source counts as an
    empty name, and a text without words as one token.  Rows that share a
    ``doc_id`` are taken together.  All columns stay; one called ``epoch`` is
    replaced.  The same ``seed`` gives the same mix.
    """
    levels = [f"_{level}" for level in TREE]
    placed = {f"_{level}": column for level, column in tree_path().items()}
    sizes = saved(docs.select(
        *[c.alias(name) for name, c in placed.items()], "doc_id", F.greatest(F.lit(1), token_count(F.col("text"))).alias("tokens")), "token-counts")
    leaves = saved(sizes.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), "sources")
    leaves = leaves.withColumn("capacity", F.col("tokens").cast("double") * most_epochs)
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0] * token_share
    plan = budgets(leaves, total, weights or {}).join(leaves, levels)
    plan = plan.withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
    # A budget of whole epochs can be rounded to just below them.
    rest = F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens"))
    plan = saved(plan.select(*levels, "whole", rest.alias("rest")), "source-budgets")

    ordered = sizes.join(plan, levels).withColumn("place", _place(F.col("whole"), seed))
    ordered = ordered.withColumn("slot", F.shiftright("place", 64 - SLOT_BITS))
    slots = ordered.groupBy(*levels, "slot", "rest").agg(F.sum("tokens").alias("filled"))
    by_slot = Window.partitionBy(*levels).orderBy("slot")
    slots = slots.withColumn("before", F.sum("filled").over(by_slot) - F.col("filled"))
    border = slots.where("before <= rest AND before + filled > rest").select(*levels, "slot", "before")
    by_place = Window.partitionBy(*levels).orderBy("place")
    within = ordered.join(border, [*levels, "slot"]).withColumn("upto", F.col("before") + F.sum("tokens").over(by_place))
    last = within.groupBy(*levels).agg(
        F.min("slot").alias("border"), F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("last"))
    plan = saved(plan.join(last, levels, "left").select(*levels, "whole", "border", "last"), "source-plan")

    kept = [c for c in docs.columns if c.lower() != "epoch"]
    taken = docs.withColumns(placed).join(plan, levels)
    place = _place(F.col("whole"), seed)
    once_more = F.coalesce(place <= F.col("last"), F.shiftright(place, 64 - SLOT_BITS) < F.col("border"), F.lit(False))
    epochs = F.col("whole") + once_more.cast("long")
    passes = F.when(epochs > 0, F.sequence(F.lit(0), epochs.cast("int") - 1)).otherwise(F.array().cast("array<int>"))
    return taken.select(*[F.col(f"`{c}`") for c in kept], F.explode(passes).alias("epoch"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents mixed so that sources weigh alike within a language, and languages within a domain."""
    return mix(table(spark, tables_dir, "documents")).select("doc_id", *[c.alias(n) for n, c in tree_path().items()], "epoch")
