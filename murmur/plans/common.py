"""Table loading shared by the query plans.

A plan takes a session and the folder holding the tables (``<name>.parquet``)
and returns a DataFrame.  The word tables are small; they are read once per
folder and session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.operators.preprocess import preprocess
from murmur.operators.records import RECORD_ID
from murmur.operators.scoring import score_with_joins, token_words, with_scores
from murmur.sources.feed import read_feed_table, spread
from murmur.sources.words import MAX_WORDS, WordTables, WordTableTooLarge

_WORDS: dict[tuple[int, str], WordTables] = {}
# Largest word table that the plans load; above it they score with joins.
WORD_LIMIT = MAX_WORDS
SCORING_TABLES = ("nouns", "noun_exceptions", "lexicon", "modifiers")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def words(spark: SparkSession, tables_dir: str) -> WordTables:
    """The folder's word tables, loaded once per session; the token vocabulary is built with them.

    When a scoring table is too large to load, only the stop words are
    loaded and :func:`words_loaded` is false: scoring then uses joins.
    """
    key = (id(spark), tables_dir, WORD_LIMIT)
    if key not in _WORDS:
        frames = {n: table(spark, tables_dir, n) for n in ("stop_words", *SCORING_TABLES)}
        try:
            loaded = WordTables.from_frames(**frames, limit=WORD_LIMIT)
            if loaded.inlined:
                token_words(spark, loaded)
        except WordTableTooLarge:
            loaded = WordTables.from_frames(stop_words=frames["stop_words"], limit=MAX_WORDS)
            _JOIN_SCORING.add(key)
        _WORDS[key] = loaded
    return _WORDS[key]


_JOIN_SCORING: set = set()


def words_loaded(spark: SparkSession, tables_dir: str) -> bool:
    """Whether the scoring tables are small enough for tasks to hold."""
    words(spark, tables_dir)
    return (id(spark), tables_dir, WORD_LIMIT) not in _JOIN_SCORING


def scoring_words(spark: SparkSession, tables_dir: str) -> WordTables:
    """All word tables, for plans that have no join form; refused when they are too large."""
    if not words_loaded(spark, tables_dir):
        raise WordTableTooLarge("this plan needs word tables small enough for tasks to hold")
    return words(spark, tables_dir)


def feed_path(tables_dir: str) -> str:
    return f"{tables_dir}/feed_records.parquet"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record, copies included, spread over the cluster's cores."""
    return spread(read_feed_table(spark, feed_path(tables_dir)))


def once_per_record(rows: DataFrame) -> DataFrame:
    """Keep one row per record identity of rows derived per record.

    Copies of a record are identical, so per-row results (labels, words,
    flags) are computed before de-duplicating: the shuffle then carries only
    the narrow results, not the message bodies, and filters that run first
    shrink it further.  ``rows`` must hold the record identity; since copies
    agree in every derived column, a distinct over all columns keeps exactly
    one row per record, and grouping on all columns lets Spark use hash
    aggregation (keeping the first value of string columns would force a
    sort-based aggregate).
    """
    missing = [c for c in RECORD_ID if c not in rows.columns]
    if missing:
        raise ValueError(f"rows lack the record identity columns {missing}")
    return rows.distinct()


def preprocessed(spark: SparkSession, tables_dir: str, recs: DataFrame | None = None, keep=RECORD_ID) -> DataFrame:
    recs = records(spark, tables_dir) if recs is None else recs
    return preprocess(recs, words(spark, tables_dir).stop_words, keep=list(keep))


def _scored_with_joins(spark: SparkSession, tables_dir: str, recs: DataFrame | None, keep, extra=()) -> DataFrame:
    keep = list(keep)
    pre = preprocessed(spark, tables_dir, recs, [*RECORD_ID, *[k for k in keep if k not in RECORD_ID]])
    tables = {n: table(spark, tables_dir, n) for n in SCORING_TABLES}
    out = score_with_joins(pre, list(RECORD_ID), **tables)
    return out.select(*keep, "CleanedTweets", "Tweets", "Time", *extra, "Compound", "PolarityScore")


def scored(spark: SparkSession, tables_dir: str, recs: DataFrame | None = None, keep=RECORD_ID) -> DataFrame:
    """topic, partition, offset, CleanedTweets, Tweets, Time, PolarityScore for each record row."""
    return scored_full(spark, tables_dir, recs, keep).drop("Compound")


def scored_full(spark: SparkSession, tables_dir: str, recs: DataFrame | None = None, keep=RECORD_ID,
                keep_lemmas: bool = False, keep_scores: bool = False) -> DataFrame:
    """As :func:`scored`, with ``Compound`` (and optionally ``Lemmas`` and ``scores``).

    With scoring tables too large to load, the same columns come from the
    join form.
    """
    if not words_loaded(spark, tables_dir):
        extra = [name for name, wanted in (("scores", keep_scores), ("Lemmas", keep_lemmas)) if wanted]
        return _scored_with_joins(spark, tables_dir, recs, keep, extra)
    return with_scores(
        preprocessed(spark, tables_dir, recs, keep), scoring_words(spark, tables_dir),
        keep_lemmas=keep_lemmas, keep_scores=keep_scores,
    )
