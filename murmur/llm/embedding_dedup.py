"""Near-duplicate vectors by cosine similarity.

Spherical k-means deals the vectors into cells, and cosine products are taken
in blocks within each cell.  Two close vectors can still fall on different
sides of a border between cells, so a vector also visits every earlier cell
that holds points close enough to it.  Each pair so meets in one cell.

Vectors in no particular arrangement lie near most borders.  Cells are
therefore large and few: comparing within a cell is cheap, visits are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.components import smallest_reachable
from murmur.llm.meetings import spanning_parents, whole_units
from murmur.llm.storage import saved, table

MIN_COSINE = 0.95
# Vectors, at most, that k-means is fitted on, and the fewest and most cells that it makes.
SAMPLE_SIZE = 50_000
FEWEST_CELLS = 2
MAX_CELLS = 2_000
# Vectors, at most, that meet in one cosine product, from each side; most cells have no more of their own.
PART_SIZE = 8192
# Rows of a cosine product worked out at a time.
ROWS_COMPARED = 512
# Rows handed on at a time.
ROWS_AT_ONCE = 4096
# Covers rounding in the distance to a border between cells.
ROUNDING = 1e-9


def _has_direction(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit_rows(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of length one in double precision; shorter vectors count as padded with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cell_centres(vectors: DataFrame, count: int, width: int) -> np.ndarray:
    """Centres, of length one, of the cells, fitted on at most about ``SAMPLE_SIZE`` vectors."""
    largest = F.array_max(F.transform("vector", F.abs)).cast("double")
    padded = F.concat(F.transform("vector", lambda x: x.cast("double") / largest),
                      F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    sample = vectors.sample(min(1.0, SAMPLE_SIZE / count), seed=7).select(array_to_vector(padded).alias("features"))
    # A quarter of a part is left free, since cells differ in size.
    cells = min(max(FEWEST_CELLS, -(-4 * count // (3 * PART_SIZE))), MAX_CELLS, count)
    if cells < FEWEST_CELLS or sample.isEmpty():
        return np.eye(1, width)
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=8, seed=7).fit(sample)
    centres = np.array(model.clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)


def _homes_and_visits(rows: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own cell, and whether it visits each of the others.

    Where vectors at most ``reach`` apart have a border between them, neither
    is farther than that from it.  The one whose own cell comes later visits.
    """
    near = rows @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * (centres @ centres.T)))[home]
    visits = near[np.arange(len(rows)), home][:, None] - near <= reach * apart + ROUNDING
    return home, visits & (np.arange(len(centres)) < home[:, None])


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, size) for batch in batches for first in range(0, batch.num_rows, size))


def _cell_sizes(vectors: DataFrame, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors live in each cell, and how many visit it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        living, visiting = np.zeros((2, len(centres)), dtype=np.int64)
        for some in _slices(batches, ROWS_AT_ONCE):
            home, visits = _homes_and_visits(_unit_rows(some["vector"], centres.shape[1]), centres, reach)
            living += np.bincount(home, minlength=len(centres))
            visiting += visits.sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(centres))), pa.array(living), pa.array(visiting)], names=["cell", "living", "visiting"])

    living, visiting = np.zeros((2, len(centres)), dtype=np.int64)
    counts = vectors.select("vector").mapInArrow(count, "cell long, living long, visiting long")
    for row in counts.groupBy("cell").agg(F.sum("living").alias("living"), F.sum("visiting").alias("visiting")).collect():
        living[row["cell"]], visiting[row["cell"]] = row["living"], row["visiting"]
    return living, visiting


def _parts(living: np.ndarray, visiting: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Into how many parts each cell's own vectors go, and its visitors; no parts of their own for few visitors."""
    together = living + visiting
    own = np.where(together > 1, -(-living // PART_SIZE), 0)
    return own, np.where(together > PART_SIZE, -(-visiting // PART_SIZE), 0)


def _deal(centres: np.ndarray, reach: float, own_parts: np.ndarray, visitor_parts: np.ndarray):
    """Send every vector to the units it takes part in: pairs of parts of a cell, of which one at least lives there."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _slices(batches, ROWS_AT_ONCE):
            home, visits = _homes_and_visits(_unit_rows(some["vector"], centres.shape[1]), centres, reach)
            visits[np.arange(len(home)), home] = True
            row, cell = np.nonzero(visits)
            lives, node, own, visitors = home[row] == cell, some["node"].to_numpy()[row], own_parts[cell], visitor_parts[cell]
            part = np.where(lives | (visitors == 0), node % np.maximum(own, 1), own + node % np.maximum(visitors, 1))
            times = own + np.where(lives, visitors, 0)
            other = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)
            row, cell, lives, part = (np.repeat(x, times) for x in (row, cell, lives, part))
            for first in range(0, len(row), ROWS_AT_ONCE):
                s = slice(first, first + ROWS_AT_ONCE)
                taken = pa.array(row[s])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell[s]), pa.array(np.minimum(part[s], other[s])), pa.array(np.maximum(part[s], other[s])), pa.array(part[s]),
                     pa.array(lives[s]), *[some[c].take(taken) for c in ("node", "copies", "vector")]],
                    names=["cell", "low", "high", "part", "lives", "node", "copies", "vector"])

    return deal


def _links(rows: np.ndarray, lives: np.ndarray, copies: np.ndarray, split: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Which of the first ``split`` rows link to which of the others, and how many links each row has.

    With ``split`` 0 all rows meet all, but for two visitors.
    """
    left, right = slice(0, split or len(rows)), slice(split, len(rows))
    linked = np.zeros((left.stop, len(rows) - split), dtype=bool)
    links = np.zeros(len(rows))
    for first in range(0, left.stop, ROWS_COMPARED):
        some = slice(first, min(first + ROWS_COMPARED, left.stop))
        near = rows[some] @ rows[right].T >= min_cosine
        if not split:
            near &= lives[some, None] | lives
            near[np.arange(len(near)), np.arange(some.start, some.stop)] = False
        if near.any():
            linked[some] = near
            links[some] += near @ copies[right]
            if split:
                links[right] += copies[some] @ near
    return linked, links.astype(np.int64)


def _compare(width: int, min_cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table_, starts in whole_units(batches, ["cell", "low", "high"]):
            table_ = table_.combine_chunks()
            for s, e in zip(starts, np.append(starts[1:], table_.num_rows)):
                unit = table_.slice(s, e - s)
                low, high = unit["low"][0].as_py(), unit["high"][0].as_py()
                nodes, lives = unit["node"].to_numpy(), unit["lives"].to_numpy()
                # Rows are sorted by part.
                split = int((unit["part"].to_numpy() == low).sum()) if low != high else 0
                if low != high and split in (0, len(nodes)):
                    continue
                rows = _unit_rows(unit["vector"].combine_chunks(), width)
                linked, links = _links(rows, lives, unit["copies"].to_numpy().astype(np.float64), split, min_cosine)
                some = np.flatnonzero(links)

                def linked_some(x: np.ndarray, y: np.ndarray) -> np.ndarray:
                    x, y = some[x], some[y]
                    if not split:
                        return linked[np.ix_(x, y)]
                    found = np.zeros((len(x), len(y)), dtype=bool)
                    found[np.ix_(x < split, y >= split)] = linked[np.ix_(x[x < split], y[y >= split] - split)]
                    found[np.ix_(x >= split, y < split)] = linked[np.ix_(y[y < split], x[x >= split] - split)].T
                    return found

                parent = spanning_parents(len(some), linked_some)
                to = pa.array(nodes[some[parent]], mask=parent < 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[some]), pa.array(links[some]), to], names=["node", "links", "parent"])

    return compare


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors are linked when the cosine between them, in double precision,
    is at least ``min_cosine``.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest ``vec_id`` that links reach, and
    ``kept`` marks that one vector of each group.  Vectors that are null, zero
    or hold a null or non-finite component link with nothing.  Equal vectors
    are compared once and counted as often as they occur.  A null ``vec_id`` is
    a group's id only when all its members lack one.  Other columns are not used.

    Every such pair is found, whatever the data.  The cost depends on it: vectors
    that lie in clusters or vary in few directions visit few cells, long ones in
    no arrangement most of them.
    """
    has_direction = _has_direction(F.col("embedding"))
    # Two hashes stand for a vector where rows are joined; rows without direction match none.
    keys = [F.when(has_direction, F.xxhash64("embedding")).otherwise(F.xxhash64("vec_id")).alias("key"),
            F.when(has_direction, F.xxhash64(F.lit(1), "embedding")).alias("key2")]
    distinct = vectors.where(has_direction).groupBy(F.col("embedding").alias("vector")).agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = saved(distinct.select(
        F.monotonically_increasing_id().alias("node"), "first_id", "copies", F.xxhash64("vector").alias("key"),
        F.xxhash64(F.lit(1), "vector").alias("key2"), "vector"), "distinct-vectors")
    count, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    centres = _cell_centres(distinct, max(count, 1), width)
    # Vectors of length one with that cosine are so far apart.
    reach = sqrt(max(0.0, 2 - 2 * min_cosine))
    own_parts, visitor_parts = _parts(*_cell_sizes(distinct, centres, reach))

    vector_type = distinct.schema["vector"].dataType.simpleString()
    units = distinct.select("node", "copies", "vector").mapInArrow(
        _deal(centres, reach, own_parts, visitor_parts),
        f"cell long, low long, high long, part long, lives boolean, node long, copies long, vector {vector_type}")
    unit = ["cell", "low", "high"]
    found = saved(units.repartition(*unit).sortWithinPartitions(*unit, "part").mapInArrow(
        _compare(width, min_cosine), "node long, links long, parent long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = smallest_reachable(found.select("node", "parent").where("parent IS NOT NULL"))
    nodes = distinct.drop("vector").join(links, "node", "left").join(reached, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    firsts = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = nodes.join(firsts, "component").select(
        "key", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("grouped"))
    return vectors.select("vec_id", *keys).join(classes, ["key", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))
