"""Plans that score messages and summarise the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import lemmas as L
from murmur.functions import text as T
from murmur.operators import audience as A
from murmur.operators import opinions as O
from murmur.operators import phrases as P
from murmur.operators import records as R
from murmur.operators import scoring as S
from murmur.operators import themes as TH
from murmur.operators import trends as TR
from murmur.operators import turning_points as TP
from murmur.operators import vocabulary as VO
from murmur.plans.common import (
    once_per_record,
    preprocessed,
    records,
    scored,
    scored_full,
    scoring_words,
    table,
)
from murmur.session import saved, work_path

ID = ["topic", "partition", "offset"]


def valence_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """neg, neu, pos and compound of each record's lemmas."""
    df = scored_full(spark, tables_dir, keep_scores=True)
    return df.select(*ID, "scores.neg", "scores.neu", "scores.pos", "scores.compound")


def compound_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compound score of each record, rounded to four places."""
    return scored_full(spark, tables_dir).select(*ID, "Compound")


def polarity_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive or Negative per record; null for a null message."""
    return scored(spark, tables_dir).select(*ID, "PolarityScore")


def score_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preprocessed rows with their label appended."""
    return scored(spark, tables_dir)


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` scored rows in (partition, offset) order: the records are taken first, then scored."""
    first = records(spark, tables_dir).orderBy("partition", "offset").limit(n)
    return scored(spark, tables_dir, first)


def sentiment_counts_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels per five-minute window, from raw topic records; copies count each time."""
    return TR.label_counts(scored(spark, tables_dir, keep=[]), "5 minutes")


def label_counts(spark: SparkSession, tables_dir: str, window: str = "60 minutes") -> DataFrame:
    """Labels per tumbling window of the chosen length (one hour here)."""
    return TR.label_counts(scored(spark, tables_dir, keep=[]), window)


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, count) pairs of the five-minute counts, window left out."""
    return TR.chart_series(sentiment_counts_end_to_end(spark, tables_dir))


def sliding_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels per ten-minute window advancing every five minutes."""
    return TR.label_counts(scored(spark, tables_dir, keep=[]), "10 minutes", "5 minutes")


def deduped_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute label counts with each topic record counted once."""
    labels = once_per_record(scored(spark, tables_dir).select(*ID, "Time", "PolarityScore"))
    return TR.label_counts(labels, "5 minutes")


def positive_share_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per five minutes: both label counts and the positive share."""
    return TR.positive_share_by_window(scored(spark, tables_dir, keep=[]))


def compound_stats_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: scored messages and mean, lowest and highest compound."""
    return TR.compound_stats_by_window(scored_full(spark, tables_dir, keep=[]))


def approx_compound_quantiles_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: approximate median and 90th percentile of the compound."""
    return TR.approx_compound_quantiles_by_window(scored_full(spark, tables_dir, keep=[]))


def approx_distinct_authors_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: approximate distinct authors and exact keyed rows."""
    return TR.approx_distinct_authors_by_window(records(spark, tables_dir))


def sampled_label_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily positive share from a seeded one-percent sample of records."""
    return TR.sampled_label_share(scored(spark, tables_dir), 0.01)


def retweet_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: labels of retweets and of other messages, each record once."""
    rows = scored(spark, tables_dir).select(*ID, "Time", "PolarityScore", TR.is_retweet(F.col("Tweets")).alias("is_retweet"))
    return TR.retweet_label_counts(once_per_record(rows))


def _authors_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return once_per_record(scored(spark, tables_dir, keep=[*ID, "key"]).select(*ID, "key", "PolarityScore"))


def author_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author handle: positive, negative and unlabelled distinct records.

    Grouping is on the raw key bytes, so handles compare byte for byte; the
    handle is decoded for display afterwards.
    """
    counts = A.author_label_counts(_authors_scored(spark, tables_dir), "key")
    return counts.select(T.decode_utf8("key").alias("author"), "positive", "negative", "unlabelled", "messages")


def label_trend_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute label counts per topic partition beside the share over all partitions, to find those that diverge."""
    rows = once_per_record(scored(spark, tables_dir).select(*ID, "Time", "PolarityScore"))
    return TR.label_trend_by_partition(rows)


def top_negative_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten authors with the most negatively labelled distinct records."""
    return A.top_negative_authors(author_label_counts(spark, tables_dir))


def hourly_author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour and author: distinct records and their labels, to follow bursts of one handle."""
    rows = once_per_record(scored(spark, tables_dir, keep=[*ID, "key"]).select(*ID, "key", "Time", "PolarityScore"))
    return A.author_activity(rows, "1 hour")


def top_author_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: records, the most active author and its share, to watch one bot dominate the feed."""
    return A.top_author_share(once_per_record(records(spark, tables_dir).select(*ID, "key", "timestamp")), "1 hour")


def mention_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mentioned handle: positive and negative distinct records mentioning it."""
    rows = scored(spark, tables_dir).select(
        *ID, "PolarityScore", F.array_distinct(T.mentions(F.col("Tweets"))).alias("handles")
    )
    return A.handle_label_counts(once_per_record(rows.where(F.size("handles") > 0)))


def token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned word: occurrences and messages, over distinct records."""
    # No filter on the cleaned text here: Spark would push it below the
    # cleaning and clean every message twice; empty texts add no words anyway.
    rows = preprocessed(spark, tables_dir).select(*ID, "CleanedTweets")
    return VO.token_frequencies(once_per_record(rows))


def approx_top_words(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most frequent cleaned words over all record rows.

    Counts are exact (a partial aggregation per word), which is within any
    stated count error; the ranking is a top-k.
    """
    return VO.top_words(VO.word_counts(preprocessed(spark, tables_dir, keep=[])), n)


def vocabulary_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct token the scorer sees: its lemma and occurrences."""
    toks = preprocessed(spark, tables_dir).select(T.split_fused_words(F.col("CleanedTweets")).alias("Tokens"))
    w = scoring_words(spark, tables_dir)
    return VO.vocabulary_lemmas(toks, lambda c: L.lemma_of(c, w))


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lemma occurrences and of messages the lexicon can score."""
    recs = records(spark, tables_dir).where(F.col("value").isNotNull())
    df = S.add_lemmas(preprocessed(spark, tables_dir, recs), scoring_words(spark, tables_dir))
    counted = VO.lemma_match_counts(df, scoring_words(spark, tables_dir).lexicon)
    return VO.coverage_summary(once_per_record(counted.select(*ID, "n", "m")))


def top_lexicon_words_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: the twenty lexicon words occurring most often."""
    w = scoring_words(spark, tables_dir)
    df = scored_full(spark, tables_dir, keep_lemmas=True)
    matched = df.select(*ID, "PolarityScore", VO.lexicon_lemmas("Lemmas", w.lexicon).alias("Lemmas"))
    return VO.top_lexicon_words_by_label(once_per_record(matched), table(spark, tables_dir, "lexicon"))


def explain_negative_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: the hour with the largest surplus of negative messages and the ten words that set it apart.

    The word counts are written to the shared folder, since they are read
    twice and would otherwise be scored twice.
    """
    rows = once_per_record(scored(spark, tables_dir).select(*ID, "Time", "PolarityScore", "CleanedTweets"))
    path = work_path(spark, "hourly-word-counts")
    VO.hourly_word_counts(rows).write.parquet(path)
    return VO.words_of_negative_hours(spark.read.parquet(path))


def sentiment_by_theme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: the themes people write about, learned from their words, and how positive messages about each are."""
    rows = scored(spark, tables_dir, keep=[*ID, "key"]).select(*ID, T.decode_utf8("key").alias("author"), "Time", "PolarityScore", "CleanedTweets")
    # Read twice: to learn the themes, and to count by them.
    rows = saved(once_per_record(rows), "labelled-words")
    return TH.sentiment_by_theme(rows, TH.learn_themes(rows))


def empty_after_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose text cleans to nothing, and the step where it vanished."""
    recs = records(spark, tables_dir).where(F.col("value").isNotNull())
    pre = preprocessed(spark, tables_dir, recs, keep=[*ID, "value"]).where(F.col("CleanedTweets") == "")
    stage = (
        F.when(F.length("value") == 0, "empty_value")
        .when(T.clean_text(F.col("Tweets")) == "", "cleaning")
        .otherwise("stop_words")
    )
    return once_per_record(pre.select(*ID, stage.alias("stage"), "Tweets"))


def stop_word_label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose label changes when stop words are kept.

    Both scorings are computed per row and reduced to one narrow row per
    record.  The comparison is an aggregate of these rows: Spark would move a
    filter on the labels themselves below the scoring, and score twice.
    """
    w = scoring_words(spark, tables_dir)
    recs = records(spark, tables_dir).where(F.col("value").isNotNull())
    base = S.with_scores(preprocessed(spark, tables_dir, recs), w).select(
        *ID, "Tweets", F.col("PolarityScore").alias("_label"), F.col("Compound").alias("_compound")
    )
    kept = S.with_scores(base.withColumn("_kept_text", T.clean_text(F.col("Tweets"))), w, text_col="_kept_text")
    both = kept.select(
        *ID,
        F.col("_label").alias("PolarityScore"),
        F.col("PolarityScore").alias("label_kept"),
        F.col("_compound").alias("compound"),
        F.col("Compound").alias("compound_kept"),
    )
    changed = F.count(F.when(F.col("PolarityScore") != F.col("label_kept"), 1))
    return both.groupBy(*both.columns).agg(changed.alias("_changed")).where("_changed > 0").drop("_changed")


def score_offset_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: score the records of the first half of each partition's offsets."""
    recs = records(spark, tables_dir)
    return scored(spark, tables_dir, R.offset_range_filter(recs, R.first_half_ranges(recs))).select(
        *ID, "CleanedTweets", "Tweets", "Time", "PolarityScore"
    )


def custom_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows labelled by a user scorer (here a plain lexicon sum) in a pandas UDF."""
    w = scoring_words(spark, tables_dir)
    pre = preprocessed(spark, tables_dir, keep=[])
    return S.custom_scorer(pre, S.lexicon_sum_scorer(w.lexicon))


def score_with_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and label of each distinct record when phrases of the lexicon, such as "not bad", count as one opinion."""
    rows = records(spark, tables_dir).select(*ID, T.decode_utf8("value").alias("Tweets"))
    scored_rows = P.score_with_phrases(rows, scoring_words(spark, tables_dir))
    return once_per_record(scored_rows.select(*ID, "phrases", F.col("Compound").alias("compound"), "PolarityScore"))


def sentiment_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the hourly positive share turned, overall and for each noun."""
    rows = scored_full(spark, tables_dir, keep_lemmas=True)
    return TP.turning_points(TP.subject_hours(rows, scoring_words(spark, tables_dir).nouns, ID))


def opinions_by_noun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per noun: how often people praise it and complain about it, by the sentiment words nearest to it."""
    w = scoring_words(spark, tables_dir)
    return O.opinions_by_noun(S.add_lemmas(preprocessed(spark, tables_dir), w), w, ID)
