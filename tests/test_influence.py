"""Influence of handles against a dense solution of the same equations."""

import re
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import functions as F

from murmur.operators import influence as I
from murmur.operators.influence import influence, mention_network
from murmur.plans import network


def dense_influence(counts):
    """The solution of the linear system, and how many authors mention each handle."""
    handles = sorted({h for pair in counts for h in pair})
    at = {h: i for i, h in enumerate(handles)}
    w = np.zeros((len(handles), len(handles)))
    for (a, b), n in counts.items():
        w[at[b], at[a]] = n
    sums = w.sum(axis=0)
    # An author who mentions nobody is followed by any handle at all.
    step = np.where(sums > 0, w / np.where(sums > 0, sums, 1), 1 / len(handles))
    solved = np.linalg.solve(np.eye(len(handles)) - 0.85 * step, np.full(len(handles), 0.15 / len(handles)))
    return {h: (solved[i], int((w[i] > 0).sum())) for h, i in at.items()}


def test_influence_equals_the_dense_solution(spark, small_tables):
    rows = duckdb.sql(f"""SELECT DISTINCT key, value, topic, partition, "offset" FROM '{small_tables}/feed_records.parquet'
                          WHERE key IS NOT NULL AND value IS NOT NULL""").fetchall()
    counts = Counter()
    for key, value, *_ in rows:
        author = key.decode().lower()
        for handle in {h.lower() for h in re.findall(r"@([A-Za-z0-9_]+)", value.decode("utf8", "replace"))} - {author}:
            counts[author, handle] += 1
    expected = dense_influence(counts)
    found = {r.handle: (r.influence, r.mentioned_by) for r in network.mention_influence(spark, small_tables).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    assert abs(sum(i for i, _ in found.values()) - 1) < 1e-9
    for handle, (value, by) in expected.items():
        assert abs(found[handle][0] - value) < 1e-10 and found[handle][1] == by, handle


def test_small_networks(spark):
    def found(*messages):
        rows = spark.createDataFrame(messages, "author string, handles array<string>")
        return {r.handle: r.influence for r in influence(mention_network(rows)).collect()}

    assert found(("a", ["a"]), (None, ["b"]), ("c", [])) == {}
    cycle = found(("a", ["b", "b"]), ("b", ["c"]), ("c", ["a"]))
    assert all(abs(i - 1 / 3) < 1e-10 for i in cycle.values()) and len(cycle) == 3
    twice = found(("a", ["b"]), ("a", ["b"]), ("a", ["c"]))
    expected = dense_influence({("a", "b"): 2, ("a", "c"): 1})
    assert all(abs(i - expected[h][0]) < 1e-10 for h, i in twice.items())


def test_repeated_reads_change_nothing(spark, small_tables, tmp_path):
    recs = spark.read.parquet(f"{small_tables}/feed_records.parquet")
    recs.union(recs.where(F.col("offset") % 2 == 0)).write.parquet(str(tmp_path / "feed_records.parquet"))

    def rows(folder):
        return {r.handle: (round(r.influence, 10), r.mentioned_by) for r in network.mention_influence(spark, folder).collect()}

    assert rows(str(tmp_path)) == rows(small_tables)


def test_steps_follow_only_links_that_pass_influence_on(spark, monkeypatch):
    rows = []
    saved = I.saved
    monkeypatch.setattr(I, "saved", lambda df, name: (kept := saved(df, name), rows.append(kept.count()))[0])
    leaves = [f"h{i}" for i in range(50)]
    messages = spark.createDataFrame([("a", ["b", *leaves]), ("b", ["a"])], "author string, handles array<string>")
    found = {r.handle: r.influence for r in influence(mention_network(messages)).collect()}
    expected = dense_influence({("a", h): 1 for h in ["b", *leaves]} | {("b", "a"): 1})
    assert all(abs(found[h] - i) < 1e-10 for h, (i, _) in expected.items())
    # The links, and what all handles receive in the end.
    assert sum(n > 2 for n in rows) == 2
