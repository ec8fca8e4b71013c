"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; bit i is set when it is set in more
than half of the hashes of the document's word shingles.  Texts that differ
in few words have fingerprints that differ in few bits.  To find all pairs
within ``max_distance`` bits without comparing every pair, the fingerprint is
split into ``max_distance + 2`` or more blocks of bits: two fingerprints that
close agree on at least ``blocks - max_distance`` whole blocks, so they meet
under the key of one such choice of blocks, and only those that meet are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.components import smallest_reachable
from murmur.llm.meetings import deal_into_units, spanning_parents, whole_units
from murmur.llm.storage import saved, table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Words hashed at a time, so that a very long text needs little memory.
WORDS_AT_ONCE = 1 << 16
# Fingerprints of one group that a task compares at a time.
PART_SIZE = 1024


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, as an unsigned number; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = len(words) - size + 1
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_digest
    for first in range(0, shingles, WORDS_AT_ONCE):
        some = words[first:first + WORDS_AT_ONCE + size - 1]
        line = b" ".join(some)
        ends = list(accumulate([len(w) + 1 for w in some]))
        starts = [0, *ends]
        hashes = b"".join([digest(line[s:e - 1], SEED) for s, e in zip(starts, ends[size - 1:])])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8))
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each text, its 64 bits held in a signed long."""

    @F.arrow_udf("long")
    def hashed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch]
            yield pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return hashed(text.cast("binary"))


def _block_keys(fp: Column, blocks: int, max_distance: int) -> Column:
    """A key for every choice of ``blocks - max_distance`` blocks: which choice it is, and the bits in it."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, blocks - max_distance)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def _links_within(max_distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_units(batches, ["block", "low", "high"]):
            fps = rows["fp"].to_numpy()
            bits = fps.view(np.uint64)
            ends = np.append(starts[1:], len(fps))
            pairs = starts[ends - starts == 2]
            near = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= max_distance]
            a, b = [fps[near]], [fps[near + 1]]
            for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                own = bits[s:e]
                parent = spanning_parents(
                    e - s, lambda x, y, own=own: np.bitwise_count(own[x][:, None] ^ own[y]) <= max_distance)
                found = np.flatnonzero(parent >= 0)
                a.append(fps[s:e][found])
                b.append(fps[s:e][parent[found]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return compare


def close_fingerprints(fps: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int | None = None) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` within ``max_distance`` bits of each other.

    The number of blocks changes the work, not the result: by default it is
    the least at which the chosen blocks hold as many bits as are needed to
    tell that many fingerprints apart.
    """
    if blocks is None:
        needed = max(1, fps.count()).bit_length()
        blocks = next(b for b in range(max_distance + 1, 65) if 64 * (b - max_distance) // b >= min(needed, 40))
    keyed = fps.select("fp", F.explode(_block_keys(F.col("fp"), blocks, max_distance)).alias("block"))
    units = deal_into_units(keyed, "block", "fp", PART_SIZE).select("block", "low", "high", "fp")
    return units.mapInArrow(_links_within(max_distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between documents whose fingerprints differ in at most ``max_distance``
    bits.  Null and empty texts and texts without words have fingerprint zero
    and link like any other.  Rows that repeat a ``doc_id`` get a row each; a
    null ``doc_id`` is never a component's id unless all its members lack one.
    Other columns of ``docs`` are not used.
    """
    prints = saved(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    groups = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    reached = smallest_reachable(close_fingerprints(groups, max_distance))
    merged = groups.join(reached.withColumnRenamed("node", "fp"), "fp", "left")
    merged = merged.withColumn("component", F.coalesce("component", "fp"))
    firsts = merged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = merged.join(firsts, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(table(spark, tables_dir, "documents"))
