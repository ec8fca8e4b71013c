"""Bursts of words in a stream against a plain search.  All messages are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from murmur.sources.feed import FEED_SCHEMA
from murmur.streaming.word_bursts import Store, read_word_bursts, start_word_bursts

T0 = dt.datetime(2024, 1, 1)
HOUR = dt.timedelta(hours=1)


def made_up_records():
    """Two topic partitions over four days; some records are late, some come twice, some have no text."""
    draw, records = random.Random(5), []
    for partition in range(2):
        for offset in range(900):
            time = T0 + offset * dt.timedelta(days=4) / 900
            time -= draw.choice([0] * 12 + [1, 3, 3.5, 30]) * HOUR
            hour = (time - T0) // HOUR
            words = [f"word{'abcdefghij'[draw.randrange(10)]}"]
            words += ["storm"] * 2 * (hour in (40, 41, 42, 60, 90, 95)) + ["early"] * (hour < 9) + ["slow"] * (draw.random() < hour / 120)
            text = None if offset % 50 == 7 else " ".join(words).encode()
            records.append((None, text, "t", partition, offset, time, 0))
    return records


def bursts_by_search(records):
    n, ahead, hours = defaultdict(int), {}, set()
    for _, text, _, partition, _, time, _ in sorted(set(records), key=lambda r: r[3:5]):
        ahead[partition] = max(time, ahead.get(partition, time))
        if ahead[partition] - time > 3 * HOUR:
            continue
        hour = (time - T0) // HOUR
        hours.add(hour)
        for word in set((text or b"").decode().split()):
            n[word, hour] += 1
    hot = {(w, h) for (w, h), k in list(n.items()) if k >= 5 and h >= min(hours) + 24 and 8 * k > sum(n.get((w, h - i), 0) for i in range(1, 25))}
    found = set()
    for word, start in hot:
        if (word, start - 1) not in hot:
            length = next(i for i in range(1, 1000) if (word, start + i) not in hot)
            counts = [n[word, start + i] for i in range(length)]
            found.add((word, T0 + start * HOUR, length, sum(counts), max(counts)))
    return found


@pytest.mark.parametrize("order", ["at once", "by offset", "one partition first"])
def test_bursts_do_not_depend_on_micro_batches(spark, tmp_path, order):
    records = made_up_records()
    expected = bursts_by_search(records)
    assert {b[0] for b in expected} >= {"storm"} and len(expected) > 3 and any(b[2] > 1 for b in expected)
    source, path, checkpoint = (str(tmp_path / name) for name in ("topic", "bursts", "checkpoint"))
    if order == "at once":
        parts = [records + records[100:150]]
    elif order == "by offset":
        parts = [[r for r in records if low - 30 <= r[4] < low + 300] for low in (0, 300, 600)]
    else:
        parts = [records[:900], records[900:1300], records[1250:]]
    for part in parts:
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(FEED_SCHEMA).parquet(source)
        start_word_bursts(stream, ["the"], path, checkpoint, topic_partitions=2, available_now=True).awaitTermination()
    found = [tuple(r) for r in read_word_bursts(spark, path).collect()]
    assert len(found) == len(expected) and set(found) == expected
    # Words that have not occurred for a day are no longer stored.
    last = Store.read(spark, f"{checkpoint}/word-counts/{(len(parts) - 1) % 2}")
    assert last.counts.where("word = 'early'").isEmpty() and last.counts.where("word = 'slow'").count() <= 24 + 5


def test_an_empty_topic_has_no_bursts(spark, tmp_path):
    source, path, checkpoint = (str(tmp_path / name) for name in ("topic", "bursts", "checkpoint"))
    spark.createDataFrame([(None, None, "t", 0, 0, T0, 0)], FEED_SCHEMA).write.parquet(source)
    stream = spark.readStream.schema(FEED_SCHEMA).parquet(source)
    start_word_bursts(stream, [], path, checkpoint, topic_partitions=1, available_now=True).awaitTermination()
    assert read_word_bursts(spark, path).isEmpty()
