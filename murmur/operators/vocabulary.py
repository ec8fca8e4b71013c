"""Vocabulary statistics: word frequencies, lemmas, lexicon coverage, top words.

Word-level counts explode token arrays into one row per token and aggregate.
The aggregates are partial, so common words cost one row per task in the
shuffle.  The only global ordering is a top-k (``orderBy().limit()`` or a
per-label window over already-aggregated counts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.lookup import listed
from murmur.operators.trends import utc_day

LABEL = "PolarityScore"


def _words(text_col: str):
    return F.filter(F.split(F.col(text_col), " "), lambda w: w != "")


def token_frequencies(messages: DataFrame, text_col: str = "CleanedTweets") -> DataFrame:
    """Per word: all occurrences, and the number of messages containing it.

    Each message contributes one (word, 1, 0) item per occurrence and one
    (word, 0, 1) item per distinct word, so a single partial aggregation
    yields both counts.
    """
    words = _words(text_col)
    items = F.concat(
        F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(1).alias("occ"), F.lit(0).alias("msg"))),
        F.transform(F.array_distinct(words), lambda w: F.struct(w.alias("word"), F.lit(0).alias("occ"), F.lit(1).alias("msg"))),
    )
    exploded = messages.select(F.inline(items))
    return exploded.groupBy("word").agg(
        F.sum("occ").cast("bigint").alias("occurrences"), F.sum("msg").cast("bigint").alias("messages")
    )


def word_counts(messages: DataFrame, text_col: str = "CleanedTweets") -> DataFrame:
    """Per word: every occurrence counted."""
    return messages.select(F.explode(_words(text_col)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def top_words(counts: DataFrame, n: int = 50, count_col: str = "occurrences") -> DataFrame:
    """The ``n`` most frequent words, ranked by count then word."""
    top = counts.orderBy(F.col(count_col).desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col(count_col).desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", F.col(count_col).alias("est"))


def vocabulary_lemmas(tokens: DataFrame, lemma_fn, tokens_col: str = "Tokens") -> DataFrame:
    """Per distinct token: its lemma, whether lemmatizing changed it, and its occurrences.

    Tokens are counted first; the lemma is then computed once per distinct
    token, not once per occurrence.
    """
    # Spark checks the array of a plain explode where the texts are read, which cleans each text once more.
    words = tokens.select(F.explode_outer(tokens_col).alias("word")).where("word IS NOT NULL")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    with_lemma = counts.withColumn("lemma", lemma_fn("word"))
    return with_lemma.select("word", "lemma", (F.col("lemma") != F.col("word")).alias("changed"), "occurrences")


def lexicon_lemmas(lemmas_col: str, lexicon_words) -> Column:
    """The lemmas of an array column that are lexicon words, in order."""
    return listed(lemmas_col, lexicon_words)


def lemma_match_counts(lemmatized: DataFrame, lexicon_words, lemmas_col: str = "Lemmas") -> DataFrame:
    """Per row: ``n`` lemmas and ``m`` lemmas that are lexicon words, both null where the lemmas are null.

    Such rows stay, since Spark would move a filter on them below the
    lemmatizer and lemmatize every text once more.
    """
    matched = F.array_size(listed(lemmas_col, lexicon_words))
    return lemmatized.withColumn("n", F.array_size(lemmas_col)).withColumn("m", matched)


def lexicon_coverage(lemmatized: DataFrame, lexicon_words, lemmas_col: str = "Lemmas") -> DataFrame:
    """One row: messages, tokens, tokens matching the lexicon, messages with a match, empty messages."""
    return coverage_summary(lemma_match_counts(lemmatized, lexicon_words, lemmas_col))


def coverage_summary(per_message: DataFrame) -> DataFrame:
    """Totals of :func:`lemma_match_counts` rows; those with null counts are left out."""
    out = per_message.agg(
        F.count("n").alias("messages"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("matched_tokens"),
        F.count(F.when(F.col("m") > 0, 1)).alias("matched_messages"),
        F.count(F.when(F.col("n") == 0, 1)).alias("empty_messages"),
    )
    return out.withColumn("token_share", F.try_divide("matched_tokens", "tokens"))


def top_lexicon_words_by_label(scored: DataFrame, lexicon: DataFrame, n: int = 20, lemmas_col: str = "Lemmas") -> DataFrame:
    """Per label: the ``n`` lexicon words occurring most often in messages with that label.

    The lexicon is joined after the counts are aggregated, to the (label,
    lemma) counts, which are far fewer than tokens; Spark picks the join
    strategy from the sizes it measures at run time.
    """
    # Spark checks the array of a plain explode before it scores, which scores each message once more.
    # The null word of a message without lemmas joins no lexicon word.
    occ = (
        scored.select(LABEL, F.explode_outer(lemmas_col).alias("word"))
        .groupBy(LABEL, "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    matched = occ.join(lexicon.select("word", "valence"), "word", "inner")
    w = Window.partitionBy(LABEL).orderBy(F.col("occurrences").desc(), F.col("word").asc())
    ranked = matched.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(LABEL, "rank", "word", "occurrences", "valence")


def hourly_word_counts(scored: DataFrame, text_col: str = "CleanedTweets") -> DataFrame:
    """Per day, hour (UTC) and word: the labelled messages, and the negative ones, that count for it.

    Words are those of negative messages, each once per message.  The rows
    whose ``word`` is null count all messages of the hour, so that one pass
    over the messages gives both.
    """
    negative = F.col(LABEL) == "Negative"
    words = F.when(negative, F.array_distinct(_words(text_col))).otherwise(F.array().cast("array<string>"))
    items = scored.select(
        utc_day("Time").alias("day"), F.window("Time", "1 hour")["start"].alias("hour"), LABEL,
        F.explode(F.concat(F.array(F.lit(None).cast("string")), words)).alias("word"))
    return items.groupBy("day", "hour", "word").agg(
        F.count(LABEL).alias("messages"), F.count(F.when(negative, 1)).alias("negative"))


def words_of_negative_hours(counts: DataFrame, n: int = 10) -> DataFrame:
    """Per day: the hour with the largest surplus of negative messages, and the ``n`` words that set it apart.

    ``counts`` comes from :func:`hourly_word_counts`.  A surplus is what exceeds
    the share of the whole day.  Within a day it is compared times the day's
    total, in whole numbers, so equal surpluses tie exactly.
    """

    def surplus(part: str, day_total: str, whole: str, day_part: str) -> Column:
        a, b, c, d = (F.col(x).cast("decimal(18,0)") for x in (part, day_total, whole, day_part))
        return a * b - c * d

    day = Window.partitionBy("day")
    hours = counts.where("word IS NULL AND messages > 0").select(
        "day", F.col("hour").alias("hour_start"), "messages", "negative",
        F.sum("messages").over(day).alias("day_messages"), F.sum("negative").over(day).alias("day_negative"))
    worst = day.orderBy(surplus("negative", "day_messages", "messages", "day_negative").desc(), "hour_start")
    hours = hours.withColumn("place", F.row_number().over(worst)).where("place = 1").drop("place", "day_messages")

    words = counts.where("word IS NOT NULL").select("day", "hour", "word", F.col("negative").alias("n")).join(hours, "day")
    words = words.groupBy("day", "hour_start", "messages", "negative", "day_negative", "word").agg(
        F.coalesce(F.sum(F.when(F.col("hour") == F.col("hour_start"), F.col("n"))), F.lit(0)).alias("word_in_hour"),
        F.sum("n").alias("word_in_day"))
    words = words.withColumn("surplus", surplus("word_in_hour", "day_negative", "negative", "word_in_day")).where("surplus > 0")
    ranked = words.withColumn("rank", F.row_number().over(day.orderBy(F.desc("surplus"), "word"))).where(F.col("rank") <= n)
    return ranked.select("day", "rank", "hour_start", "messages", "negative", "word", "word_in_hour", "word_in_day")
