"""Comparing the members of groups, however large a group is.

Members of a group are dealt into parts of bounded size, and every two parts
meet in a unit of their own.  A task holds one unit at a time, whatever the
size of the group, and returns at most one row per member and unit: how many
links the member has there, and the member its first link leads to.  Those
``parent`` links connect the same members as all links together, so a group
of copies never expands into its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_into_units(members: DataFrame, group: str, member: str, part_size: int) -> DataFrame:
    """Rows of ``members`` for every unit they take part in, sorted by unit within each task.

    Adds ``part`` (the member's own part), ``low`` and ``high`` (the two parts
    that meet).  Members alone in their group are left out.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
    dealt = members.join(sizes, group).withColumn("parts", F.ceil(F.col("size") / part_size).cast("int"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(member, F.lit(1)), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    unit = [group, "low", "high"]
    return dealt.drop("parts", "size", "other").repartition(*unit).sortWithinPartitions(*unit)


def whole_units(batches: Iterator[pa.RecordBatch], unit: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches into tables of whole units, each with the row numbers where its units begin."""
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        starts = _unit_starts(held, unit)
        if len(starts) > 1:
            yield held.slice(0, starts[-1]), starts[:-1]
            held = held.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held, _unit_starts(held, unit)


def _unit_starts(rows: pa.Table, unit: list[str]) -> np.ndarray:
    changed = np.zeros(max(rows.num_rows - 1, 0), dtype=bool)
    for name in unit:
        values = rows[name].to_numpy()
        changed |= values[1:] != values[:-1]
    return np.concatenate(([0], np.flatnonzero(changed) + 1)) if rows.num_rows else np.zeros(0, dtype=int)


def spanning_parents(n: int, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` members a member it links to, or -1, such that these links connect what all links connect.

    ``linked(frontier, rest)`` says which of ``rest`` link to which of
    ``frontier`` (a row for each of the frontier).
    """
    parent = np.full(n, -1)
    rest = np.arange(n)
    while len(rest):
        frontier, rest = rest[:1], rest[1:]
        while len(frontier) and len(rest):
            hits = linked(frontier, rest)
            found = hits.any(axis=0)
            parent[rest[found]] = frontier[hits[:, found].argmax(axis=0)]
            frontier, rest = rest[found], rest[~found]
    return parent
