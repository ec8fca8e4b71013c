"""Bursts of words: hours in which a word occurs far more often than in the day before, found as messages stream in.

After each micro-batch the bursts seen so far are written, those still going on
included.  A record stamped more than ``LATENESS`` before an earlier one of its
topic partition does not count.  Once every partition has moved on that far from
an hour, nothing can be added to it, and it is closed.  Only the counts of open hours,
those of the day before them and bursts that reach into an open hour are stored,
so a word leaves the store a day after its last message.  The result does not
depend on how the records fall into micro-batches.

Each micro-batch writes what is stored, and its bursts, to folders of its own, so
one that is repeated after a failure begins where it did before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.operators.preprocess import preprocess
from murmur.operators.records import RECORD_ID, late_record_report
from murmur.session import saved

MICROS_PER_HOUR = 3_600_000_000
LATENESS = 3 * MICROS_PER_HOUR
# A word is hot in an hour with so many messages, if they are more than so many times the mean of the day before.
LEAST_MESSAGES, TIMES_MEAN, HOURS_BEFORE = 5, 3, 24
# Before all hours, which are numbered from 1970 on.
NONE_CLOSED = -(1 << 40)

PARTITIONS = "topic string, partition int, last_offset long, ahead timestamp, earliest long, closed long"
COUNTS = "word string, hour long, n long"
RUNS = "word string, start long, hour long, hours long, messages long, peak long"


@dataclass(frozen=True)
class Store:
    """What is kept between micro-batches.

    ``partitions`` has how far each topic partition was read, and the earliest hour
    and the first open one; ``counts`` the messages per word and hour, and
    ``runs`` the bursts that last up to the first open hour.
    """

    partitions: DataFrame
    counts: DataFrame
    runs: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> Store:
        return cls(*[spark.createDataFrame([], schema) for schema in (PARTITIONS, COUNTS, RUNS)])

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Store:
        return cls(*[spark.read.schema(s).parquet(f"{path}/{n}") for n, s in (("partitions", PARTITIONS), ("counts", COUNTS), ("runs", RUNS))])

    def write(self, path: str) -> None:
        for name in ("partitions", "counts", "runs"):
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")


def new_records(messages: DataFrame, partitions: DataFrame) -> DataFrame:
    """Messages that no earlier micro-batch had, one row each, with ``late`` for those that do not count."""
    read = partitions.select("topic", "partition", "last_offset", F.col("ahead").alias("_ahead"))
    words = F.array_distinct(F.filter(F.split("CleanedTweets", " "), lambda w: w != ""))
    rows = messages.select(*RECORD_ID, F.col("Time").alias("timestamp"), words.alias("words")).join(read, ["topic", "partition"], "left")
    rows = rows.where("last_offset IS NULL OR offset > last_offset").drop("last_offset").distinct()
    rows = saved(rows, "burst-messages")
    late = late_record_report(rows, LATENESS).select(*RECORD_ID, F.lit(True).alias("_late"))
    behind = F.unix_micros("_ahead") - F.unix_micros("timestamp") > LATENESS
    return rows.join(late, list(RECORD_ID), "left").withColumn("late", F.coalesce("_late", behind, F.lit(False))).drop("_late", "_ahead")


def hot_runs(counts: DataFrame, runs: DataFrame, earliest: int, first_open: int) -> DataFrame:
    """Hot hours from ``first_open`` on, and the stored ``runs`` before it, with ``run`` equal for successive ones of a word."""
    by_hour = Window.partitionBy("word").orderBy("hour")
    before = F.coalesce(F.sum("n").over(by_hour.rangeBetween(-HOURS_BEFORE, -1)), F.lit(0))
    hot = counts.withColumn("before", before).where(
        (F.col("hour") >= max(first_open, earliest + HOURS_BEFORE)) & (F.col("n") >= LEAST_MESSAGES) & (HOURS_BEFORE * F.col("n") > TIMES_MEAN * F.col("before")))
    hot = hot.select("word", F.col("hour").alias("start"), "hour", F.lit(1).cast("long").alias("hours"), F.col("n").alias("messages"), F.col("n").alias("peak"))
    return runs.unionByName(hot).withColumn("run", F.col("hour") - F.row_number().over(by_hour))


def joined_runs(parts: DataFrame) -> DataFrame:
    """One row per run of :func:`hot_runs`; ``hour`` is its last one."""
    return parts.groupBy("word", "run").agg(
        F.min("start").alias("start"), F.max("hour").alias("hour"), F.sum("hours").alias("hours"), F.sum("messages").alias("messages"),
        F.max("peak").alias("peak")).drop("run")


def add_messages(store: Store, messages: DataFrame, topic_partitions: int) -> tuple[Store, DataFrame]:
    """The store after a micro-batch of preprocessed messages, and the bursts that ended in it or still go on.

    These have ``ended``, which tells that nothing can change them any more.
    """
    rows = saved(new_records(messages, store.partitions), "burst-words")
    hour = F.floor(F.unix_micros("timestamp") / MICROS_PER_HOUR)
    known = store.partitions.agg(F.min("earliest"), F.max("closed")).first()
    earliest = min((h for h in (known[0], rows.where("NOT late").agg(F.min(hour)).first()[0]) if h is not None), default=0)
    was_open = NONE_CLOSED if known[1] is None else known[1]

    reached = rows.select("topic", "partition", F.col("offset").alias("last_offset"), F.col("timestamp").alias("ahead"))
    reached = store.partitions.select(reached.columns).unionByName(reached).groupBy("topic", "partition").agg(
        F.max("last_offset").alias("last_offset"), F.max("ahead").alias("ahead"))
    seen, slowest = reached.agg(F.count("*"), F.min(F.unix_micros("ahead"))).first()
    now_open = max(was_open, (slowest - LATENESS) // MICROS_PER_HOUR) if seen >= max(topic_partitions, 1) else was_open

    new = rows.where("NOT late").select(F.explode("words").alias("word"), hour.alias("hour")).groupBy("word", "hour").agg(F.count("*").alias("n"))
    counts = saved(store.counts.unionByName(new).groupBy("word", "hour").agg(F.sum("n").alias("n")), "burst-counts")
    parts = saved(hot_runs(counts, store.runs, earliest, was_open), "burst-hours")
    bursts = joined_runs(parts).withColumn("ended", F.col("hour") < now_open - 1)
    after = Store(
        reached.select("*", F.lit(earliest).cast("long").alias("earliest"), F.lit(now_open).cast("long").alias("closed")),
        counts.where(F.col("hour") >= now_open - HOURS_BEFORE),
        joined_runs(parts.where(F.col("hour") < now_open)).where(F.col("hour") == now_open - 1))
    return after, bursts


def burst_sink(spark: SparkSession, path: str, store_path: str, topic_partitions: int) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that keeps the bursts at ``path``, for messages from :func:`preprocess` with their record identity."""

    def add(batch: DataFrame, number: int) -> None:
        before = Store.read(spark, f"{store_path}/{(number - 1) % 2}") if number else Store.empty(spark)
        after, bursts = add_messages(before, batch, topic_partitions)
        # A row without a word tells that the micro-batch was worked out, even where no burst is left.
        done = spark.range(0, 1, 1, 1).select(*[F.lit(None).cast(bursts.schema[c].dataType).alias(c) for c in bursts.columns])
        bursts.unionByName(done).write.mode("overwrite").parquet(f"{path}/batch={number}")
        # Two folders take turns, so that the one read from stays whole until the next micro-batch.
        after.write(f"{store_path}/{number % 2}")

    return add


def start_word_bursts(
    records: DataFrame, stop_words: Iterable[str], path: str, checkpoint: str, topic_partitions: int, available_now: bool = False,
) -> StreamingQuery:
    """Record the bursts of a stream of topic records at ``path``; what is stored for them lies in ``checkpoint``.

    Records must come in offset order within each topic partition; one that was
    read before does not count again.  No hour is closed before
    all ``topic_partitions`` have had records.
    """
    rows = preprocess(records, stop_words, keep=RECORD_ID)
    sink = burst_sink(records.sparkSession, path, f"{checkpoint}/word-counts", topic_partitions)
    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint}/stream")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_word_bursts(spark: SparkSession, path: str) -> DataFrame:
    """One row per word and burst: its first hour, its length in hours, all its messages, and those of its largest hour."""
    rows = spark.read.parquet(path)
    latest = rows.agg(F.max("batch")).first()[0]
    rows = rows.where((F.col("ended") | (F.col("batch") == latest)) & F.col("word").isNotNull())
    return rows.select("word", F.timestamp_seconds(F.col("start") * 3600).alias("burst_start"), "hours", "messages", "peak")
