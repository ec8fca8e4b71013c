import datetime as dt

from murmur.operators import trends as TR

T0 = dt.datetime(2024, 1, 1)


def _at(label, minutes, seconds=0.0):
    return (label, T0 + dt.timedelta(minutes=minutes, seconds=seconds))


def test_window_end_is_exclusive_and_nulls_skipped(spark):
    rows = [_at("Positive", 0), _at("Positive", 4, 59.999), _at("Negative", 2), _at("Positive", 5), _at(None, 1)]
    df = spark.createDataFrame(rows, "PolarityScore string, Time timestamp")
    got = sorted((r.PolarityScore, r.window.start.minute, r["count"]) for r in TR.label_counts(df).collect())
    assert got == [("Negative", 0, 1), ("Positive", 0, 2), ("Positive", 5, 1)]


def test_sliding_counts_twice(spark):
    rows = [_at("Positive", m) for m in range(0, 60, 3)]
    df = spark.createDataFrame(rows, "PolarityScore string, Time timestamp")
    total = sum(r["count"] for r in TR.label_counts(df, "10 minutes", "5 minutes").collect())
    assert total == 2 * len(rows)


def test_positive_share(spark):
    rows = [_at("Positive", 0), _at("Negative", 1), _at("Negative", 2), _at(None, 3), _at(None, 7)]
    df = spark.createDataFrame(rows, "PolarityScore string, Time timestamp")
    got = [(r.positive, r.negative, r.positive_share) for r in TR.positive_share_by_window(df).collect()]
    assert got == [(1, 2, 1 / 3)]


def test_sample_is_stable_and_close(spark):
    df = spark.range(200_000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset")
    a = TR.sample_rows(df, 0.01, 7, ["topic", "partition", "offset"])
    b = TR.sample_rows(df.repartition(5), 0.01, 7, ["topic", "partition", "offset"])
    assert sorted(r.offset for r in a.collect()) == sorted(r.offset for r in b.collect())
    n = a.count()
    assert abs(n - 2000) < 4 * (200_000 * 0.01 * 0.99) ** 0.5
