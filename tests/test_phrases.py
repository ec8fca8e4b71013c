"""Phrases of the lexicon in messages, against a plain search for every phrase.  All messages are made up for the tests."""

import re
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmur.operators.phrases import phrase_pattern, score_with_phrases
from murmur.operators.preprocess import preprocess
from murmur.operators.scoring import with_scores
from murmur.functions import lookup
from tests.words import LEXICON, make_words

WORD = st.sampled_from(["not", "bad", "badly", "all", "too", "nota"])


def _longest(text: list[str], phrases: list[list[str]]) -> list[str]:
    found, at = [], 0
    while at < len(text):
        n = max((len(p) for p in phrases if text[at:at + len(p)] == p), default=0)
        if n:
            found.append(" ".join(text[at:at + n]))
        at += n or 1
    return found


@given(st.lists(WORD, max_size=12), st.lists(st.lists(WORD, min_size=2, max_size=4), min_size=1, max_size=6))
def test_pattern_finds_what_a_plain_search_finds(text, phrases):
    found = re.findall(phrase_pattern(" ".join(p) for p in phrases), " ".join(text))
    assert found == _longest(text, phrases)


PHRASES = {"not bad": Decimal(1), "not bad but terrible": Decimal(-1), "too b4": Decimal(3), "love is": Decimal(3)}


def _scored(spark, texts, words):
    rows = spark.createDataFrame([(t,) for t in texts], "Tweets string")
    return {r.Tweets: (r.phrases, r.Compound, r.PolarityScore) for r in score_with_phrases(rows, words).collect()}


def test_phrases_count_as_one_opinion(spark, monkeypatch):
    words = make_words(lexicon=LEXICON | PHRASES)
    texts = ["Not BAD, really", "not very bad", "never not bad", "not bad but terrible; not bad", "absolutely not bad cats", "too b4 love is", "", None]
    found = _scored(spark, texts, words)

    def compound(total):
        return round(total / (total * total + 15) ** 0.5, 4)

    assert found["Not BAD, really"] == (["not bad"], compound(1), "Positive")
    assert found["not very bad"] == ([], compound(-2), "Negative")
    assert found["never not bad"] == (["not bad"], compound(-0.74), "Negative")
    assert found["not bad but terrible; not bad"] == (["not bad but terrible", "not bad"], 0, "Positive")
    assert found["absolutely not bad cats"] == (["not bad"], compound(1.293), "Positive")
    assert found["too b4 love is"] == ([], compound(3.2), "Positive")
    assert found[""] == ([], 0, "Positive") and found[None] == (None, None, None)
    monkeypatch.setattr(lookup, "MAX_INLINE_WORDS", 2)
    assert _scored(spark, texts, make_words(lexicon=LEXICON | PHRASES)) == found


def test_without_phrases_scores_stay_as_they_are(spark, small_tables):
    records = spark.read.parquet(f"{small_tables}/feed_records.parquet")
    words = make_words()
    rows = score_with_phrases(with_scores(preprocess(records, words.stop_words), words).withColumnRenamed("Compound", "usual"), words)
    assert rows.where(~F.col("usual").eqNullSafe(F.col("Compound"))).count() == 0
