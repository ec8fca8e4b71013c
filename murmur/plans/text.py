"""Plans applying one text step to every decoded message, or the whole cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import lemmas as L
from murmur.functions import text as T
from murmur.plans.common import preprocessed, records, scored_full, scoring_words, words, words_loaded

ID = ["topic", "partition", "offset"]


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records(spark, tables_dir).select(*ID, T.decode_utf8("value").alias("Tweets"))


def _step(fn):
    def plan(spark: SparkSession, tables_dir: str) -> DataFrame:
        return _decoded(spark, tables_dir).select(*ID, fn(F.col("Tweets")).alias("text"))

    plan.__doc__ = f"Decoded text of each record after :func:`murmur.functions.text.{fn.__name__}`."
    plan.__name__ = fn.__name__
    return plan


fold_to_ascii = _step(T.fold_to_ascii)
lowercase = _step(T.lowercase)
strip_mentions = _step(T.strip_mentions)
strip_urls = _step(T.strip_urls)
letters_only = _step(T.letters_only)
drop_short_words = _step(T.drop_short_words)
squeeze_spaces = _step(T.squeeze_spaces)


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TweetsCleaned: the full cleaning, stop words still in."""
    return _decoded(spark, tables_dir).select(*ID, T.clean_text("Tweets").alias("TweetsCleaned"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TweetsTokenized: cleaned text split on single spaces."""
    return _decoded(spark, tables_dir).select(*ID, T.tokenize(T.clean_text("Tweets")).alias("TweetsTokenized"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """StopWordsRemovedTweets: tokens without stop words, order and repeats kept."""
    stop = words(spark, tables_dir).stop_words
    toks = T.tokenize(T.clean_text("Tweets"))
    return _decoded(spark, tables_dir).select(*ID, T.remove_stop_words(toks, stop).alias("StopWordsRemovedTweets"))


def join_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CleanedTweets: the tokens without stop words joined by single spaces."""
    stop = words(spark, tables_dir).stop_words
    toks = T.remove_stop_words(T.tokenize(T.clean_text("Tweets")), stop)
    return _decoded(spark, tables_dir).select(*ID, T.join_tokens(toks).alias("CleanedTweets"))


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CleanedTweets, Tweets, Time for every record row, Time the record timestamp."""
    return preprocessed(spark, tables_dir, keep=[])


def split_fused_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens: cleaned text re-tokenized with fused informal words split."""
    return preprocessed(spark, tables_dir).select(*ID, T.split_fused_words(F.col("CleanedTweets")).alias("Tokens"))


def lemmatize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemmas: the noun lemma of each token."""
    if not words_loaded(spark, tables_dir):
        return scored_full(spark, tables_dir, keep_lemmas=True).select(*ID, "Lemmas")
    toks = preprocessed(spark, tables_dir).select(*ID, T.split_fused_words(F.col("CleanedTweets")).alias("Tokens"))
    return toks.select(*ID, L.lemmatize("Tokens", scoring_words(spark, tables_dir)).alias("Lemmas"))
