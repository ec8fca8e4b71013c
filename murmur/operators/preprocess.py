"""Preprocessing: decoded records to the three columns scoring consumes.

``CleanedTweets`` is the cleaned text without stop words (not lemmatized),
``Tweets`` the decoded text and ``Time`` either the processing time of the
batch or an event-time column the caller names.  Every step is a projection,
so preprocessing is one narrow stage that keeps the input's partitioning,
runs the same on a stream, and keeps the row count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import text as T

PROCESSING_TIME = None


def stamp_time(df: DataFrame, event_time: str | None = PROCESSING_TIME) -> DataFrame:
    """Add ``Time``: the batch's processing time, or the named event-time column.

    Spark evaluates ``current_timestamp()`` once per query (once per
    micro-batch on a stream), so every row of a batch shares one value.
    """
    t = F.current_timestamp() if event_time is None else F.col(event_time).cast("timestamp")
    return df.withColumn("Time", t)


def cleaned_without_stop_words(tweets: Column, stop_words: Iterable[str]) -> Column:
    """CleanedTweets from decoded text: clean, drop stop words, rejoin."""
    words = T.clean_words(tweets)
    return T.join_tokens(T.remove_stop_words(words, stop_words))


def preprocess(
    records: DataFrame,
    stop_words: Iterable[str],
    event_time: str | None = "timestamp",
    keep: Iterable[str] = (),
) -> DataFrame:
    """Decode, clean, tokenize and drop stop words; one row out per row in.

    Returns ``CleanedTweets, Tweets, Time`` after any ``keep`` columns.
    ``event_time=None`` stamps processing time instead of a record column.
    """
    stop_words = list(stop_words)
    keep = list(keep)
    decoded = records.select(*keep, *([event_time] if event_time else []), T.decode_utf8("value").alias("Tweets"))
    stamped = stamp_time(decoded, event_time)
    return stamped.select(
        *keep,
        cleaned_without_stop_words(F.col("Tweets"), stop_words).alias("CleanedTweets"),
        "Tweets",
        "Time",
    )
