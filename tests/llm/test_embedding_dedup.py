"""Near-duplicate vectors against cosines of all pairs."""

import numpy as np
import pytest
from brute_force import components

from murmur.llm.embedding_dedup import near_duplicate_vectors


def expected_rows(vectors):
    good = {i: np.array(v, dtype=np.float64) for i, v in vectors.items()
            if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}

    def near(a, b):
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95

    component = {i: i for i in vectors} | components(good, near)
    links = {i: sum(near(v, w) for j, w in good.items() if j != i) for i, v in good.items()}
    return {(i, links.get(i, 0), component[i], component[i] == i) for i in vectors}


@pytest.mark.parametrize("part_size", [16, 64, 1024])
def test_links_equal_brute_force(spark, monkeypatch, part_size):
    """Loose clusters leave many pairs near the threshold and across cell borders."""
    monkeypatch.setattr("murmur.llm.embedding_dedup.PART_SIZE", part_size)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    rows = (centres[rng.integers(0, 12, 400)] + rng.normal(size=(400, 8)) * 0.28).astype(np.float32)
    vectors = {i: [float(x) for x in v] for i, v in enumerate(rows, 10)}
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [None] + [1.0] * 7, [1e30] * 8, [1e-30] * 8]
    vectors |= dict(enumerate(odd + [vectors[10]] * 40, 1000))
    table = spark.createDataFrame([(i, v, "a", 1) for i, v in vectors.items()], "vec_id long, embedding array<float>, id string, cell int")
    found = {tuple(r) for r in near_duplicate_vectors(table).collect()}
    assert found == expected_rows({r.vec_id: r.embedding for r in table.collect()})


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_copies_across_borders_of_long_vectors(spark, monkeypatch):
    """Vectors without clusters lie near many borders."""
    monkeypatch.setattr("murmur.llm.embedding_dedup.PART_SIZE", 32)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 64))
    rows = np.concatenate([base, base + rng.normal(size=base.shape) * 0.2])
    vectors = {i: [float(x) for x in v] for i, v in enumerate(rows)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    assert {tuple(r) for r in near_duplicate_vectors(table).collect()} == expected_rows(vectors)


def test_long_vectors_that_vary_in_few_directions(spark, monkeypatch):
    """Linked vectors then differ mostly across the borders; one longer vector changes nothing."""
    monkeypatch.setattr("murmur.llm.embedding_dedup.PART_SIZE", 32)
    rng = np.random.default_rng(3)
    rows = np.concatenate([rng.normal(size=(600, 4)), np.zeros((600, 60))], axis=1) + rng.normal(size=(600, 64)) * 0.01
    vectors = {i: [float(x) for x in v] for i, v in enumerate(rows)} | {600: [0.0] * 299 + [1.0]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    padded = {i: v + [0.0] * (300 - len(v)) for i, v in vectors.items()}
    assert {tuple(r) for r in near_duplicate_vectors(table).collect()} == expected_rows(padded)


def test_repeated_and_missing_ids(spark):
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.01]), (7, [0.0, 1.0]), (7, [-1.0, 0.0]), (8, [0.0, 2.0]), (None, None)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (None, 1, None, True), (None, 1, None, True), (7, 1, 7, True), (7, 0, 7, True), (8, 1, 7, False), (None, 0, None, True)], key=str)
