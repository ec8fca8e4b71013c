"""Approximate summaries checked against brute-force answers on the same rows."""

import collections
import os

import duckdb
import pytest

from murmur.plans import sentiment, text


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_authors_within_stated_error(spark, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = {
        r[0]: (r[1], r[2])
        for r in con.execute(
            f"""SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")), count(DISTINCT key), count(*)
                FROM read_parquet('{tables}/feed_records.parquet') WHERE key IS NOT NULL GROUP BY 1"""
        ).fetchall()
    }
    got = {r.window_start: (r.authors, r.rows) for r in sentiment.approx_distinct_authors_by_window(spark, tables).collect()}
    assert got.keys() == exact.keys()
    within5 = 0
    for w, (n, rows) in exact.items():
        est, got_rows = got[w]
        assert got_rows == rows
        assert abs(est - n) <= 0.10 * n
        within5 += abs(est - n) <= 0.05 * n
    assert within5 >= 0.95 * len(exact)


def test_quantiles_within_rank_error(spark, tables):
    values = collections.defaultdict(list)
    from murmur.plans.common import scored_full

    for r in scored_full(spark, tables, keep=[]).select("Time", "Compound").collect():
        if r.Compound is not None:
            values[r.Time.replace(minute=0, second=0, microsecond=0)].append(r.Compound)
    got = sentiment.approx_compound_quantiles_by_window(spark, tables).collect()
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[r.window_start])
        n = len(xs)
        assert r.messages == n
        assert r.p50 <= r.p90
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in xs
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_words_within_count_error(spark, tables):
    counts = collections.Counter()
    for r in text.preprocess(spark, tables).collect():
        if r.CleanedTweets:
            counts.update(r.CleanedTweets.split(" "))
    total = sum(counts.values())
    got = sentiment.approx_top_words(spark, tables).collect()
    assert [r.rank for r in got] == list(range(1, min(50, len(counts)) + 1))
    for r in got:
        assert counts[r.word] <= r.est <= counts[r.word] + 0.001 * total
    fiftieth = sorted(counts.values(), reverse=True)[min(50, len(counts)) - 1]
    must = {w for w, c in counts.items() if c > fiftieth + 0.001 * total}
    assert must <= {r.word for r in got}
    assert [r.est for r in got] == sorted((r.est for r in got), reverse=True)
