"""Vocabulary summaries checked against brute-force counts over per-record outputs."""

import collections
import datetime as dt
import os

import pytest

from murmur.plans import sentiment, text
from murmur.plans.common import scored_full


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def per_record(spark, tables):
    rows = scored_full(spark, tables, keep=["topic", "partition", "offset", "value"], keep_lemmas=True).collect()
    return rows


def test_vocabulary_lemmas(spark, tables):
    tokens = collections.Counter()
    for r in text.split_fused_words(spark, tables).collect():
        if r.Tokens:
            tokens.update(r.Tokens)
    got = {r.word: (r.lemma, r.changed, r.occurrences) for r in sentiment.vocabulary_lemmas(spark, tables).collect()}
    assert {w: c for w, (_, _, c) in got.items()} == dict(tokens)
    assert all(changed == (lemma != w) for w, (lemma, changed, _) in got.items())


def test_lexicon_coverage_and_top_words(spark, tables, per_record):
    lexicon = {r.word: r.valence for r in spark.read.parquet(f"{tables}/lexicon.parquet").collect()}
    seen = {}
    for r in per_record:
        if r.value is not None:
            seen[(r.topic, r.partition, r.offset)] = r
    tokens = sum(len(r.Lemmas) for r in seen.values())
    matched = sum(1 for r in seen.values() for t in r.Lemmas if t in lexicon)
    got = sentiment.lexicon_coverage(spark, tables).first()
    assert (got.messages, got.tokens, got.matched_tokens) == (len(seen), tokens, matched)
    assert got.matched_messages == sum(1 for r in seen.values() if any(t in lexicon for t in r.Lemmas))
    assert got.empty_messages == sum(1 for r in seen.values() if not r.Lemmas)

    counts = collections.defaultdict(collections.Counter)
    for r in seen.values():
        counts[r.PolarityScore].update(t for t in r.Lemmas if t in lexicon)
    want = set()
    for label, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        want |= {(label, i + 1, w, n, lexicon[w]) for i, (w, n) in enumerate(ranked)}
    got_rows = {tuple(r) for r in sentiment.top_lexicon_words_by_label(spark, tables).collect()}
    assert got_rows == want


def test_preview_is_first_five_by_partition_and_offset(spark, tables, per_record):
    want = sorted(per_record, key=lambda r: (r.partition, r.offset))[:5]
    got = sentiment.preview(spark, tables).collect()
    assert [(r.partition, r.offset, r.PolarityScore) for r in got] == [
        (r.partition, r.offset, r.PolarityScore) for r in want
    ]


def test_hourly_author_activity_adds_up_to_author_totals(spark, tables):
    hourly = collections.defaultdict(lambda: [0, 0, 0])
    for r in sentiment.hourly_author_activity(spark, tables).collect():
        acc = hourly[r.author]
        acc[0] += r.records
        acc[1] += r.positive
        acc[2] += r.negative
    totals = {r.author: [r.messages, r.positive, r.negative] for r in sentiment.author_label_counts(spark, tables).collect()}
    assert dict(hourly) == totals


def test_words_of_negative_hours(spark, tables, per_record):
    rows = {(r.topic, r.partition, r.offset): r for r in per_record if r.PolarityScore is not None}.values()
    days = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in rows:
        hour = r.Time.replace(minute=0, second=0, microsecond=0)
        days[hour.date()][hour].append((r.PolarityScore == "Negative", set(r.CleanedTweets.split())))
    want = set()
    for day, hours in days.items():
        everything = [m for messages in hours.values() for m in messages]
        negative = sum(bad for bad, _ in everything)
        hour = min(hours, key=lambda h: (len(hours[h]) * negative - sum(bad for bad, _ in hours[h]) * len(everything), h))
        bad_then = [words for bad, words in hours[hour] if bad]
        then = collections.Counter(w for words in bad_then for w in words)
        all_day = collections.Counter(w for bad, words in everything if bad for w in words)
        surplus = {w: n * negative - len(bad_then) * all_day[w] for w, n in then.items()}
        ranked = sorted((w for w in surplus if surplus[w] > 0), key=lambda w: (-surplus[w], w))[:10]
        want |= {(day, i, hour, len(hours[hour]), len(bad_then), w, then[w], all_day[w]) for i, w in enumerate(ranked, 1)}
    assert len(want) > 10
    assert {tuple(r) for r in sentiment.explain_negative_hours(spark, tables).collect()} == want


def test_empty_after_cleaning(spark, tables, per_record):
    want = {(r.topic, r.partition, r.offset, r.value == b"") for r in per_record if r.value is not None and r.CleanedTweets == ""}
    got = [(r.topic, r.partition, r.offset, r.stage == "empty_value") for r in sentiment.empty_after_cleaning(spark, tables).collect()]
    assert want and sorted(got) == sorted(want)


def test_chart_series_keeps_one_pair_for_each_label_and_window(spark, tables, per_record):
    counts = collections.Counter(
        (r.PolarityScore, (r.Time - dt.datetime(2025, 1, 1)) // dt.timedelta(minutes=5)) for r in per_record if r.PolarityScore)
    want = collections.Counter((label, n) for (label, _), n in counts.items())
    assert collections.Counter(map(tuple, sentiment.chart_series(spark, tables).collect())) == want
