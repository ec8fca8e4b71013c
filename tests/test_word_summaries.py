"""Hourly word summaries against exact counts.  All messages are made up for the tests."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from murmur.streaming.word_summaries import add_messages, days_and_evenings, frequent_words

T0 = dt.datetime(2024, 1, 1, 16)


def test_estimates_stay_within_the_stated_error(spark, tmp_path):
    draw = random.Random(3)
    path, size, exact = str(tmp_path / "summaries"), 40, Counter()
    totals = Counter()
    for batch in range(3):
        rows = [(" ".join(f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(12)), T0 + dt.timedelta(minutes=draw.randrange(600)))
                for _ in range(400)]
        for text, time in rows:
            for period in [str(time.date())] + ["evenings"] * (time.hour >= 18):
                exact.update((period, w) for w in text.split(" "))
                totals[period] += 12
        messages = spark.createDataFrame([*rows, ("", T0), (None, T0)], "CleanedTweets string, Time timestamp")
        for _ in range(1 + batch % 2):  # The second batch is repeated, as after a failure.
            add_messages(spark, path, messages, batch, size)
    stored = spark.read.parquet(path)
    assert stored.agg(F.max(F.size("words"))).first()[0] == size and stored.count() == 10
    found = frequent_words(stored, days_and_evenings(), 20).collect()
    assert Counter(r.period for r in found) == {p: 20 for p in totals}
    for period, total in totals.items():
        rows = sorted((r for r in found if r.period == period), key=lambda r: r.rank)
        assert [(r.est, r.word) for r in rows] == sorted(((r.est, r.word) for r in rows), key=lambda x: (-x[0], x[1]))
        assert all(exact[period, r.word] and abs(r.est - exact[period, r.word]) <= total / size for r in rows)
        counts = sorted((n for (p, _), n in exact.items() if p == period), reverse=True)
        must = {w for (p, w), n in exact.items() if p == period and n > counts[19] + 2 * total / size}
        assert must and must <= {r.word for r in rows}
