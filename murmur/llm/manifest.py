"""A manifest that proves, row by row, whether a stored dataset is unchanged.

Every row is a leaf of a Merkle tree.  The rows of a shard, ordered by key, form
a tree in which every two consecutive nodes are hashed to one, and the shards'
roots form the tree above them.  A row is then proved by the few siblings on
its way to the root, without reading any other row.

The tree is stored as rows linked to their parents.  A stored row covers
``STRETCH`` levels of the tree: it holds the siblings met on the way up through
them.  The leaves' own rows hold the lowest levels; a recursive query climbs on
from all leaves at once, with one join for every ``STRETCH`` levels.  The rows
joined there are so few that Spark sends them to every task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.storage import saved

# Tree levels that a stored row spans; 2 ** STRETCH nodes are hashed at a time.
STRETCH = 9
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# One step up: the hash that a row's siblings lead to, and those siblings one after the other.
FOLDED = "aggregate({row}.siblings, {hash}, (f, s) -> unhex(sha2(lower(concat_ws('', hex(s.before), hex(f), hex(s.after))), 256)))"
PASSED = "aggregate({row}.siblings, {proof}, (p, s) -> concat(p, coalesce(s.before, s.after, X'')))"
CLIMB = f"""
WITH RECURSIVE climb (key, leaf, claimed, tree, folded, proof, next) AS (
  SELECT l.key, l.leaf, l.claimed, l.tree,
         coalesce({FOLDED.format(row="n", hash="l.claimed")}, l.claimed), coalesce({PASSED.format(row="n", proof="X''")}, X''),
         CASE WHEN n.node IS NULL THEN l.next ELSE n.parent END
  FROM {{leaves}} l LEFT JOIN {{lowest}} n ON n.node = l.next
  UNION ALL
  SELECT c.key, c.leaf, c.claimed, c.tree,
         {FOLDED.format(row="n", hash="c.folded")}, {PASSED.format(row="n", proof="c.proof")}, n.parent
  FROM climb c JOIN {{upper}} n ON n.node = c.next
)
SELECT key, leaf, claimed, tree, folded, proof FROM climb WHERE next IS NULL
"""


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (32 bytes) of a row's values: each as its length in bytes, a colon and its text, or ``-`` for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _joint(left: Column, right: Column) -> Column:
    return F.unhex(F.sha2(F.lower(F.concat_ws("", F.hex(left), F.hex(right))), 256))


def _numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with their ``position`` (from 0) in their group, and the group's ``count``.

    All rows are sorted together, so a group of any size is spread over many
    tasks; only the number of rows that each task holds of a group is summed.
    """
    rows = saved(rows.orderBy(group, *order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("_task", F.shiftright("_at", 33))
    own = Window.partitionBy("_group")
    before = F.sum("_rows").over(own.orderBy("_in").rowsBetween(Window.unboundedPreceding, -1))
    tasks = rows.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_in")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tasks = tasks.select("*", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_rows").over(own).alias("count"))
    met = rows.join(tasks, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_in")))
    return met.withColumn("position", F.col("_at") - F.col("_first") + F.col("_before")).select(*rows.drop("_at", "_task").columns, "position", "count")


def _node(tree: Column, level: int, position: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), F.lit(level).alias("level"), position.cast("long").alias("position"))


def _next(level: int, position: Column, count: Column, trees: int) -> Column:
    """The stored row from which the way leads on; null at the root of all.

    ``count`` is the number of nodes that the tree has at this level.  Above
    the last node of a shard's tree (1, 2, ...) comes the tree of shards (0).
    """
    tree = F.col("tree")
    return F.when(count > 1, _node(tree, level, position)).when((tree > 0) & F.lit(trees > 1), _node(F.lit(0), 0, tree - 1))


def _climbed(nodes: DataFrame, level: int, trees: int) -> DataFrame:
    """A stored row for each of ``nodes`` (``tree``, ``position``, ``digest``, ``count``): its siblings on the way up."""
    runs = nodes.groupBy("tree", "count", F.shiftright("position", STRETCH).alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("position", "digest"))).alias("nodes"))
    height = F.least(F.lit(STRETCH), F.length(F.bin(F.col("count") - 1)))
    hashed = lambda row: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(row) - 1) / 2).cast("int")), lambda i: _joint(F.get(row, 2 * i), F.get(row, 2 * i + 1)))
    levels = F.aggregate(F.sequence(F.lit(1), height), F.array("nodes.digest"), lambda done, _: F.concat(done, F.array(hashed(F.element_at(done, -1)))))
    runs = runs.withColumn("height", height).withColumn("levels", levels)

    def siblings(i: Column) -> Column:
        def at(level: Column) -> Column:
            row, place = F.get("levels", level), F.floor(i / F.pow(F.lit(2), level)).cast("int")
            odd = place % 2 == 1
            return F.struct(F.when(odd, F.get(row, place - 1)).alias("before"), F.when(~odd, F.get(row, place + 1)).alias("after"))
        return F.transform(F.sequence(F.lit(0), F.col("height") - 1), at)

    members = F.transform("nodes", lambda n, i: F.struct(n["position"].alias("position"), n["digest"].alias("digest"), siblings(i).alias("siblings")))
    above = F.ceil(F.col("count") / (1 << STRETCH)).cast("long")
    rows = runs.select("tree", "run", above.alias("count"), F.element_at("levels", -1)[0].alias("parent_digest"), F.explode(members).alias("m"))
    return rows.select(
        _node(F.col("tree"), level, F.col("m.position")).alias("node"), "m.digest", "m.siblings",
        _next(level + 1, F.col("run"), F.col("count"), trees).alias("parent"), "parent_digest", "tree", "run", "count")


def _built(nodes: DataFrame, largest: int, trees: int) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels above ``nodes``, and each tree's root (``tree``, ``digest``)."""
    levels, roots = [], [nodes.where("count = 1").select("tree", "digest")]
    while largest > 1:
        levels.append(saved(_climbed(nodes.where("count > 1"), len(levels), trees), "manifest-level"))
        first = levels[-1].where(F.col("node.position") % (1 << STRETCH) == 0)
        nodes = first.select("tree", F.col("run").alias("position"), F.col("parent_digest").alias("digest"), "count")
        roots.append(nodes.where("count = 1").select("tree", "digest"))
        largest = -(-largest >> STRETCH)
    return levels, reduce(DataFrame.unionByName, roots)


@dataclass(frozen=True)
class Manifest:
    """The stored tree: its ``leaves``, the linked rows (``lowest`` for the leaves, ``upper`` above them), each shard's root and the ``root`` of all."""

    leaves: DataFrame
    lowest: DataFrame
    upper: DataFrame
    shard_roots: DataFrame
    root: bytes | None


def build_manifest(rows: DataFrame) -> Manifest:
    """Build the tree over ``rows`` with ``shard``, ``key`` and ``digest`` (see :func:`row_digest`).

    Null shards and keys come first.  Rows that share shard and key are leaves
    of their own, ordered by digest.  Without rows the root is null.
    """
    leaves = _numbered(saved(rows.select("shard", "key", "digest"), "digests"), "shard", "key", "digest")
    shards = _numbered(leaves.select(F.col("shard").alias("name")).distinct().withColumn("all", F.lit(0)), "all", "name")
    shards = shards.select("name", (F.col("position") + 1).alias("tree"))
    leaves = leaves.join(shards, F.col("shard").eqNullSafe(F.col("name"))).drop("name")
    leaves = saved(leaves, "leaves")
    largest, trees = leaves.agg(F.coalesce(F.max("count"), F.lit(0)), F.coalesce(F.max("tree"), F.lit(0))).first()
    levels, shard_roots = _built(leaves, largest, trees)
    shard_roots = saved(shard_roots, "shard-roots")
    top = shard_roots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("position"), "digest", F.lit(trees).cast("long").alias("count"))
    above, roots = _built(top, trees, trees)
    root = roots.first()
    none = _climbed(top, 0, trees).limit(0)
    lowest, *upper = [level.select("node", "siblings", "parent") for level in (levels or [none]) + above + [none]]
    leaves = leaves.withColumn("next", _next(0, F.col("position"), F.col("count"), trees))
    return Manifest(leaves, lowest, reduce(DataFrame.unionByName, upper), shard_roots, root and bytes(root["digest"]))


def verify(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Prove the present ``rows`` (``key`` and ``digest``) against the manifest, a row for each of its leaves.

    Returns ``key``, ``leaf`` and ``shard_root`` of the manifest, ``proof`` (the
    siblings on the way up, one after the other), ``folded_root``, to which the
    present row and those siblings lead, and ``verified``, whether that is the
    manifest's root.  All digests are binary.

    Among several present rows of a key, a leaf takes the one that equals it,
    or else the one with the smallest digest.  A leaf whose row is gone has no
    ``folded_root`` and is not verified.  Rows of new keys have no leaf.
    """
    present = saved(rows.select(F.col("key").alias("_key"), F.col("digest").alias("_digest")).distinct(), "present")
    least = present.groupBy("_key").agg(F.min("_digest").alias("_least"))
    same = F.col("key").eqNullSafe(F.col("_key"))
    leaves = manifest.leaves.join(present, same & (F.col("digest") == F.col("_digest")), "left").drop("_key").join(least, same, "left")
    leaves = leaves.select("key", F.col("digest").alias("leaf"), F.coalesce("_digest", "_least").alias("claimed"), "tree", "next")
    spark = rows.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    # The climb returns every leaf once for each stretch, however many there are.
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        found = saved(spark.sql(CLIMB, leaves=leaves, lowest=manifest.lowest, upper=manifest.upper), "proofs")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    folded = F.when(F.col("claimed").isNotNull(), F.col("folded"))
    return found.join(manifest.shard_roots.withColumnRenamed("digest", "shard_root"), "tree").select(
        "key", "leaf", "shard_root", "proof", folded.alias("folded_root"), F.coalesce(folded == F.lit(manifest.root), F.lit(False)).alias("verified"))
