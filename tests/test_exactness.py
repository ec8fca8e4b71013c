"""Cases where a near miss would go unnoticed; messages are made up for the test."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from murmur.functions import lookup
from murmur.functions import text as T
from murmur.operators.records import offset_range_filter
from murmur.operators.scoring import lexicon_sum_scorer
from murmur.operators.trends import label_trend_by_partition
from murmur.operators.vocabulary import lexicon_coverage
from murmur.plans import sentiment, text
from murmur.plans.common import records

ID = ["topic", "partition", "offset"]


def test_end_trim_stops_at_other_characters(spark):
    rows = spark.createDataFrame([("a \u0085",), (" a  ",), ("\x01 a b \n",)], "t string")
    assert [r[0] for r in rows.select(T.squeeze_spaces("t")).collect()] == ["a \u0085", "a  ", "a b"]


def test_sums_of_valences_are_exact():
    score = lexicon_sum_scorer({"a": Decimal("0.1"), "b": Decimal("0.2"), "c": Decimal("-0.3")}, at_zero="Neutral")
    assert [score(t) for t in ("a b c", "a", "c", "", "unknown")] == ["Neutral", "Positive", "Negative", "Neutral", "Neutral"]


def test_coverage_of_messages_without_words(spark):
    row = lexicon_coverage(spark.createDataFrame([([],)], "Lemmas array<string>"), {"good"}).first()
    assert row.tokens == 0 and row.token_share is None


def test_offset_ranges_of_many_partitions(spark):
    recs = spark.range(20_000).selectExpr("'t' AS topic", "int(id % 5000) AS partition", "id div 5000 AS offset", "id AS value")
    ranges = spark.range(5000).selectExpr("'t' AS topic", "int(id) AS partition", "1L AS start_offset", "3L AS end_offset")
    found = offset_range_filter(recs, ranges)
    assert found.columns == recs.columns
    assert found.agg(F.count("*"), F.min("offset"), F.max("offset")).first()[:] == (10_000, 1, 2)


def test_compounds_agree_with_their_own_labels(spark, small_tables):
    rows = sentiment.stop_word_label_changes(spark, small_tables).collect()
    assert rows
    for r in rows:
        assert (r.compound >= 0) == (r.PolarityScore == "Positive") != (r.label_kept == "Positive") == (r.compound_kept >= 0)


def test_partition_trend_counts(spark):
    t = "timestamp'2025-03-03 00:0{}:00'".format
    rows = spark.sql(f"""SELECT * FROM VALUES ('t', 0, {t(1)}, 'Positive'), ('t', 0, {t(2)}, 'Negative'), ('t', 1, {t(3)}, 'Positive'),
        ('t', 1, {t(6)}, 'Negative'), ('t', 2, {t(6)}, NULL) AS r(topic, partition, Time, PolarityScore)""")
    found = {(r.partition, r.window_start.minute): r[3:] for r in label_trend_by_partition(rows).collect()}
    assert found == {(0, 0): (1, 1, 0.5, 2 / 3), (1, 0): (1, 0, 1.0, 2 / 3), (1, 5): (0, 1, 0.0, 0.0)}


def test_top_author_ignores_replayed_copies(spark, small_tables):
    found = sentiment.top_author_share_by_hour(spark, small_tables).agg(F.sum("records")).first()[0]
    assert found == records(spark, small_tables).select(*ID).distinct().count()


@pytest.mark.parametrize("plan", [
    sentiment.valence_scores, sentiment.sentiment_counts_end_to_end, sentiment.vocabulary_lemmas, sentiment.lexicon_coverage,
    sentiment.top_lexicon_words_by_label, sentiment.stop_word_label_changes, sentiment.custom_scorer, text.lemmatize,
    ])
def test_results_do_not_depend_on_the_size_of_word_tables(spark, small_tables, monkeypatch, plan):
    def rows():
        return sorted(map(str, plan(spark, small_tables).collect()))

    inlined = rows()
    monkeypatch.setattr(lookup, "MAX_INLINE_WORDS", 100)
    assert rows() == inlined
