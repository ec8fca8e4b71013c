"""Operators on raw topic records: decode, de-duplicate, validate, describe.

A topic record is identified by (topic, partition, offset).  Reading a range of
offsets twice yields exact copies, which these operators remove or report.
Producer retries (the same key and value at a later offset) are separate
records and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.text import decode_utf8

RECORD_ID = ("topic", "partition", "offset")


def decode_records(records: DataFrame) -> DataFrame:
    """Keep the record identity and decode key and value bytes as UTF-8 text."""
    return records.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("Tweets"),
    )


def dedupe_replayed_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies agree in every column, so any one may be kept.  The shuffle is
    hashed on the record identity, which spreads evenly even when one author
    or one partition holds most of the records; partial de-duplication before
    the shuffle drops copies that share an input split.
    """
    return records.dropDuplicates(list(RECORD_ID))


def validate_feed_records(records: DataFrame) -> DataFrame:
    """Flags per record identity: copies, null, empty or invalid UTF-8 value.

    All flags are computed per row before the one shuffle on the identity, so
    only small flag rows are exchanged, not the message bodies.
    """
    text = F.col("value").cast("string")
    flagged = records.select(
        *RECORD_ID,
        F.col("value").isNull().alias("null_value"),
        (F.length("value") == 0).alias("empty_value"),
        (F.col("value").isNotNull() & ~F.is_valid_utf8(text)).alias("invalid_utf8"),
    )
    per_record = flagged.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("null_value").alias("null_value"),
        F.coalesce(F.max("empty_value"), F.lit(False)).alias("empty_value"),
        F.max("invalid_utf8").alias("invalid_utf8"),
    )
    return per_record.where(
        (F.col("copies") > 1) | F.col("null_value") | F.col("empty_value") | F.col("invalid_utf8")
    ).select(*RECORD_ID, "copies", "null_value", "empty_value", "invalid_utf8")


def split_valid_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(validated, quarantined): records with a usable value, one copy each, and the flagged ones."""
    text = F.col("value").cast("string")
    usable = F.col("value").isNotNull() & (F.length("value") > 0) & F.is_valid_utf8(text)
    validated = dedupe_replayed_records(records.where(usable))
    return validated, validate_feed_records(records)


def feed_offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, copies, gaps and time range."""
    per_record = records.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("ts"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
    )
    out = per_record.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum("n").alias("rows"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.sum("null_value").cast("bigint").alias("null_values"),
    )
    return out.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "records",
        "rows",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "min_ts",
        "max_ts",
        "null_values",
    )


def late_record_report(
    records: DataFrame, threshold_us: int = 300_000_000, block_offsets: int = 1 << 20
) -> DataFrame:
    """Records stamped more than ``threshold_us`` before a record with a smaller offset.

    ``ahead_max`` is a running maximum of timestamps in offset order within a
    topic partition.  One topic partition may hold a large share of all
    records, so the running maximum is not computed in one window over the
    whole partition.  Offsets are cut into blocks of ``block_offsets``; each
    block computes its own running maximum in its own task, and the maximum of
    all earlier blocks comes from a prefix maximum over the small table of
    per-block maxima.
    """
    distinct = dedupe_replayed_records(records.select(*RECORD_ID, "timestamp"))
    blocked = distinct.withColumn("block", F.floor(F.col("offset") / F.lit(block_offsets)))
    block_max = blocked.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("block_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = block_max.select("topic", "partition", "block", F.max("block_max").over(earlier).alias("before_max"))
    within = (
        Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    )
    with_ahead = (
        blocked.withColumn("within_max", F.max("timestamp").over(within))
        .join(before, ["topic", "partition", "block"], "left")
        .withColumn("ahead_max", F.greatest("within_max", "before_max"))
    )
    lateness = F.unix_micros("ahead_max") - F.unix_micros("timestamp")
    return (
        with_ahead.withColumn("lateness_us", lateness)
        .where(F.col("lateness_us") > threshold_us)
        .select(*RECORD_ID, "timestamp", "ahead_max", "lateness_us")
    )


def offset_range_filter(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records inside per-partition [start_offset, end_offset) ranges.

    ``ranges`` has one row per (topic, partition), which is little however many
    records there are, so it is broadcast and the records stay where they are.  Against a live
    topic, :func:`murmur.sources.feed.read_kafka_range` bounds the read itself.
    """
    bounds = ranges.select("topic", "partition", F.col("start_offset").alias("_from"), F.col("end_offset").alias("_to"))
    inside = records.join(F.broadcast(bounds), ["topic", "partition"]).where("offset >= _from AND offset < _to")
    return inside.select(records.columns)


def first_half_ranges(records: DataFrame) -> DataFrame:
    """Per partition, from the smallest offset up to the midpoint of smallest and largest."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"),
        F.floor((F.min("offset") + F.max("offset")) / 2).cast("bigint").alias("end_offset"),
    )


def second_half_ranges(records: DataFrame) -> DataFrame:
    """The complement of :func:`first_half_ranges`, up to and including the largest offset."""
    return records.groupBy("topic", "partition").agg(
        F.floor((F.min("offset") + F.max("offset")) / 2).cast("bigint").alias("start_offset"),
        (F.max("offset") + 1).alias("end_offset"),
    )
