"""Small summaries of frequent words, one per hour, from which any set of hours is answered.

A summary holds up to ``SUMMARY_WORDS`` counters.  When messages bring more
different words, the count of the first word left out is taken off all
counters and added to ``missed`` (the merging rule of Misra and Gries).  A
word's true count in an hour then differs from counter plus ``missed`` by no
more than ``missed``, which is at most the hour's words divided by the number of
counters, however often late messages were added.  Errors of several hours add
up to the same share of all their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.operators.preprocess import preprocess
from murmur.operators.trends import utc_day
from murmur.session import saved
from murmur.sources.keyed_table import merge_into, read_table, table_exists

# Counters of an hour: estimates are off by at most a 2,000th of the words of the hours asked for.
SUMMARY_WORDS = 2_000
COLUMNS = ["hour", "missed", "words", "batch"]


def hourly_word_counts(messages: DataFrame, text_col: str = "CleanedTweets", time_col: str = "Time") -> DataFrame:
    """``hour``, ``word`` and ``n``: every occurrence of a word in the messages of an hour (UTC)."""
    words = F.filter(F.split(text_col, " "), lambda w: w != "")
    hour = F.window(time_col, "1 hour")["start"].alias("hour")
    return messages.select(hour, F.explode(words).alias("word")).groupBy("hour", "word").agg(F.count(F.lit(1)).alias("n"))


def summarised(counts: DataFrame, size: int = SUMMARY_WORDS) -> DataFrame:
    """One row per hour of :func:`hourly_word_counts`: ``missed``, and ``words`` with their counters.

    Only the largest counts of each task are shuffled by hour, since the rank is bounded.
    """
    largest = Window.partitionBy("hour").orderBy(F.desc("n"), "word")
    top = counts.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= size + 1)
    hours = top.groupBy("hour").agg(
        F.coalesce(F.max(F.when(F.col("place") > size, F.col("n"))), F.lit(0)).cast("long").alias("missed"),
        F.collect_list(F.when(F.col("place") <= size, F.struct("word", "n"))).alias("words"))
    left = F.transform("words", lambda w: F.struct(w["word"].alias("word"), (w["n"] - F.col("missed")).alias("n")))
    return hours.select("hour", "missed", left.alias("words"))


def add_messages(spark: SparkSession, path: str, messages: DataFrame, batch: int, size: int = SUMMARY_WORDS) -> None:
    """Add preprocessed messages to the stored summaries of their hours, late ones included.

    ``batch`` numbers the calls for a table upwards.  An hour that already has
    a batch is left alone when the batch is repeated after a failure.
    """
    counts = hourly_word_counts(messages)
    if table_exists(spark, path):
        counts = saved(counts, "hourly-words")
        stored = read_table(spark, path, COLUMNS)
        counts = counts.join(stored.where(F.col("batch") >= batch), "hour", "left_anti")
        before = stored.join(counts.select("hour").distinct(), "hour", "left_semi")
        both = before.select("hour", F.inline("words")).unionByName(counts).groupBy("hour", "word").agg(F.sum("n").alias("n"))
        missed = before.select("hour", F.col("missed").alias("before"))
        new = summarised(both, size).join(missed, "hour", "left").withColumn("missed", F.col("missed") + F.coalesce("before", F.lit(0)))
    else:
        new = summarised(counts, size)
    new = saved(new.select("hour", "missed", "words", F.lit(batch).cast("long").alias("batch")), "word-summaries")
    merge_into(spark, path, new, keys=["hour"], partitions={"day": utc_day("hour")})


def summary_sink(spark: SparkSession, path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that adds each micro-batch to the summaries at ``path``."""
    return lambda batch, number: add_messages(spark, path, batch, number)


def start_word_summaries(records: DataFrame, stop_words: Iterable[str], path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the summaries at ``path`` up to date with a stream of topic records; a table belongs to one checkpoint."""
    rows = preprocess(records, stop_words).select("CleanedTweets", "Time")
    writer = rows.writeStream.foreachBatch(summary_sink(records.sparkSession, path)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def frequent_words(summaries: DataFrame, periods: Column, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words of each period, with their estimated counts, from the summaries alone.

    ``periods`` gives the names of the periods that a summary's ``hour`` belongs to, as an array.
    """
    hours = summaries.select(F.explode(periods).alias("period"), "missed", "words")
    counters = hours.select("period", "missed", F.inline("words"))
    counts = counters.groupBy("period", "word").agg(F.sum(F.col("n") + F.col("missed")).alias("est"))
    place = F.row_number().over(Window.partitionBy("period").orderBy(F.desc("est"), "word"))
    return counts.withColumn("rank", place).where(F.col("rank") <= n).select("period", "rank", "word", "est")


def days_and_evenings(hour: str = "hour") -> Column:
    """Periods of an hour: its day (UTC), and ``evenings`` from 18:00 on."""
    of_day = F.pmod(F.floor(F.unix_seconds(hour) / 3600), F.lit(24))
    return F.array_compact(F.array(utc_day(hour).cast("string"), F.when(of_day >= 18, "evenings")))
