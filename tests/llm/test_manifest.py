"""Merkle manifests against a plain tree over the same rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from murmur.llm import manifest as M
from murmur.llm.manifest import build_manifest, row_digest, verify


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def climb(nodes):
    """The root over ``nodes``, and for each of them its siblings on the way."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            proofs[i] += nodes[place ^ 1:][:1]
            places[i] = place // 2
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return (nodes or [None])[0], proofs


def plain_manifest(leaves):
    """Root, and per (shard, key, digest) the shard's root and the proof."""
    shards = {}
    for shard, key, digest in sorted(leaves, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        shards.setdefault(shard, []).append((key, digest))
    trees = {shard: climb([d for _, d in rows]) for shard, rows in shards.items()}
    root, upper = climb([r for r, _ in trees.values()])
    found = []
    for (shard, rows), above in zip(shards.items(), upper):
        subroot, proofs = trees[shard]
        found += [(key, digest, subroot, "".join(p + above)) for (key, digest), p in zip(rows, proofs)]
    return root, found


SIZES = {"none": {}, "one row": {"a": 1}, "one shard": {"a": 67}, "lone rows": {None: 1, "a": 1, "b": 1}, "shards": {None: 3, "a": 130, "é": 64, "z": 1, "b": 65}}


@pytest.mark.parametrize("stretch", [2, M.STRETCH])
@pytest.mark.parametrize("sizes", SIZES.values(), ids=SIZES)
def test_proofs_equal_a_plain_tree(spark, monkeypatch, sizes, stretch):
    monkeypatch.setattr(M, "STRETCH", stretch)
    rows = [(shard, i * 7 + len(str(shard)), f"text {i}", 5) for shard, n in sizes.items() for i in range(n)]
    rows += [rows[0]] * 2 if len(rows) > 3 else []
    rows += [("a", None, None, 1)] if len(rows) > 3 else []
    # Columns named like the operator's own.
    docs = spark.createDataFrame(rows, "shard string, key long, text string, position int").withColumn("count", F.lit(0))
    docs = docs.withColumn("digest", row_digest("key", "text"))
    manifest = build_manifest(docs)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    root, expected = plain_manifest([(s, k, h(field(k), field(t))) for s, k, t, _ in rows])
    assert (manifest.root and manifest.root.hex()) == root
    changed = docs.withColumn("digest", F.when(F.col("key") % 3 == 0, row_digest("text")).otherwise(F.col("digest"))).where("key IS NULL OR key <> 15")
    found = verify(manifest, changed).collect()
    text = lambda b: bytes(b).hex()
    assert sorted((r.key is None, r.key or 0, text(r.leaf), text(r.shard_root), text(r.proof)) for r in found) == sorted((k is None, k or 0, *rest) for k, *rest in expected)
    for r in found:
        gone = r.key == 15
        assert r.verified == (not gone and (r.key is None or r.key % 3 != 0))
        assert (r.folded_root is None) == gone
        assert r.verified == (r.folded_root is not None and bytes(r.folded_root) == manifest.root)


def test_digest_tells_values_apart(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), (None, "ab"), ("", "ab"), ("-", "é")], "x string, y string")
    found = [bytes(r[0]).hex() for r in rows.select(row_digest("x", "y")).collect()]
    assert found[4] == h("1:-2:é") and found[2] == h("-2:ab") and len(set(found)) == 5
