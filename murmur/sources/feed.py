"""Topic records: the Kafka source, its table stand-in, and offset-bounded reads.

Records arrive in the layout of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType).  The same layout can be read
from a Parquet table holding a topic export, as a batch or as a file stream,
so every job runs on a live topic or on a stored copy of one.
"""

from __future__ import annotations

import glob as _glob
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


class SchemaMismatch(ValueError):
    pass


def check_feed_schema(df: DataFrame) -> DataFrame:
    """Fail unless ``df`` has exactly the record columns and types, in order."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in FEED_SCHEMA.fields]
    if got != want:
        raise SchemaMismatch(f"expected record schema {FEED_SCHEMA.simpleString()}, got {df.schema.simpleString()}")
    return df


def kafka_options(brokers: str, topic: str, starting_offsets: str = "earliest", **extra: str) -> dict[str, str]:
    """Options of Spark's Kafka source: subscribe to ``topic`` from ``starting_offsets``.

    No ``maxOffsetsPerTrigger`` is set, so a micro-batch takes every record
    available; pass one in ``extra`` to bound batch size.
    """
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topic, "startingOffsets": starting_offsets}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_kafka_stream(spark: SparkSession, brokers: str, topic: str, **options: str) -> DataFrame:
    """Stream a topic from its earliest offsets (needs the spark-sql-kafka package)."""
    df = spark.readStream.format("kafka").options(**kafka_options(brokers, topic, **options)).load()
    return check_feed_schema(df)


def offsets_json(topic: str, offsets: dict[int, int]) -> str:
    """Per-partition offsets in the JSON form the Kafka source takes."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})


def read_kafka_range(
    spark: SparkSession, brokers: str, topic: str, start: dict[int, int], end: dict[int, int]
) -> DataFrame:
    """Bounded batch read of per-partition offset ranges [start, end) of a topic."""
    df = (
        spark.read.format("kafka")
        .options(**kafka_options(brokers, topic, offsets_json(topic, start)))
        .option("endingOffsets", offsets_json(topic, end))
        .load()
    )
    return check_feed_schema(df)


def stream_path(path: str) -> str:
    """A file stream source needs a folder or a pattern; a single file becomes a one-file pattern."""
    if os.path.isfile(path) or (not _glob.has_magic(path) and path.endswith(".parquet") and not os.path.isdir(path)):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a stored topic export, checked against the record schema."""
    return check_feed_schema(spark.read.parquet(path))


def stream_feed_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic export read as a stream, with the declared record schema.

    Files already present must have exactly the record schema; the check reads
    only their footers.
    """
    if _has_files(spark, path):
        check_feed_schema(spark.read.parquet(path))
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return check_feed_schema(reader.parquet(stream_path(path)))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a batch input that has fewer partitions than the cluster has cores.

    A small export in one file is one scan task; text cleaning and scoring are
    CPU-bound, so such input is spread before them.  Inputs that already have
    enough splits (any large table) are left alone, with no shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        # The partition count of a micro-batch is not known up front; a stream
        # source with few splits (a single exported file) is spread each batch.
        # On Kafka, prefer the source's ``minPartitions`` option, which splits
        # topic partitions without a shuffle.
        return df.repartition(want) if min_partitions else df
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
