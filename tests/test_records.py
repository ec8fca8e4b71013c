import datetime as dt

from pyspark.sql import functions as F

from murmur.operators import records as R
from murmur.sources.feed import FEED_SCHEMA

T0 = dt.datetime(2025, 3, 3, 12, 0, 0)


def _rec(partition, offset, value, key=b"u1", minutes=0):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (key, value, "posts.raw", partition, offset, ts, 0)


# Made-up records for the test: a replayed copy, a producer retry, a null, an
# empty value, Latin-1 bytes and a late record.
ROWS = [
    _rec(0, 10, b"good day", minutes=0),
    _rec(0, 10, b"good day", minutes=0),
    _rec(0, 11, b"good day", minutes=1),
    _rec(0, 12, None, key=None, minutes=2),
    _rec(0, 13, b"", minutes=3),
    _rec(0, 14, "caf\xe9".encode("latin-1"), minutes=4),
    _rec(0, 15, b"late one", minutes=-30),
    _rec(1, 100, b"other partition", minutes=5),
    _rec(1, 102, b"gap before me", minutes=6),
]


def test_dedupe_keeps_one_copy(spark):
    df = spark.createDataFrame(ROWS, FEED_SCHEMA)
    got = sorted((tuple(r) for r in R.dedupe_replayed_records(df).collect()), key=repr)
    assert got == sorted(set(ROWS), key=repr)


def test_validate_flags(spark):
    df = spark.createDataFrame(ROWS, FEED_SCHEMA)
    got = {(r.partition, r.offset): (r.copies, r.null_value, r.empty_value, r.invalid_utf8)
           for r in R.validate_feed_records(df).collect()}
    assert got == {
        (0, 10): (2, False, False, False),
        (0, 12): (1, True, False, False),
        (0, 13): (1, False, True, False),
        (0, 14): (1, False, False, True),
    }


def test_offset_ranges(spark):
    df = spark.createDataFrame(ROWS, FEED_SCHEMA)
    got = {r.partition: (r.min_offset, r.max_offset, r.records, r.rows, r.missing, r.null_values)
           for r in R.feed_offset_ranges(df).collect()}
    assert got == {0: (10, 15, 6, 7, 0, 1), 1: (100, 102, 2, 2, 1, 0)}


def test_late_records_brute_force(spark):
    import random

    rnd = random.Random(11)
    rows = []
    for p in range(3):
        for o in range(200):
            rows.append(_rec(p, o, b"x", minutes=o - (rnd.random() < 0.1) * rnd.randint(0, 60)))
    df = spark.createDataFrame(rows + rows[:20], FEED_SCHEMA)
    got = {(r.partition, r.offset): r.lateness_us for r in R.late_record_report(df, block_offsets=16).collect()}
    want = {}
    for p in range(3):
        mine = sorted((r for r in rows if r[3] == p), key=lambda r: r[4])
        for i, r in enumerate(mine):
            if i == 0:
                continue
            ahead = max(x[5] for x in mine[:i])
            lateness = int((ahead - r[5]).total_seconds() * 1_000_000)
            if lateness > 300_000_000:
                want[(p, r[4])] = lateness
    assert got == want


def test_offset_range_filter_and_complement(spark):
    df = spark.createDataFrame(ROWS, FEED_SCHEMA)
    a = R.offset_range_filter(df, R.first_half_ranges(df))
    b = R.offset_range_filter(df, R.second_half_ranges(df))
    assert a.count() + b.count() == df.count()
    assert a.join(b, ["partition", "offset"]).count() == 0
    assert a.where(F.col("partition") == 0).agg(F.max("offset")).first()[0] == 11


def test_processing_time_is_one_value_per_batch(spark):
    from murmur.operators.preprocess import stamp_time

    df = spark.createDataFrame(ROWS, FEED_SCHEMA).repartition(3)
    start = dt.datetime.now()
    times = {r.Time for r in stamp_time(df).select("Time").collect()}
    end = dt.datetime.now()
    assert len(times) == 1
    (t,) = times
    assert start - dt.timedelta(seconds=1) <= t <= end + dt.timedelta(seconds=1)
    fixed = {r.Time for r in stamp_time(df, "timestamp").select("Time").collect()}
    assert fixed == {r[5] for r in ROWS}


def test_decode_keeps_every_row_and_replaces_invalid_bytes(spark):
    got = [tuple(r) for r in R.decode_records(spark.createDataFrame(ROWS, FEED_SCHEMA)).collect()]
    want = [(topic, partition, offset, *(None if b is None else b.decode("utf-8", "replace") for b in (key, value)))
            for key, value, topic, partition, offset, _, _ in ROWS]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_offset_ranges_leave_the_records_in_place(spark):
    recs = spark.createDataFrame([("t", p, o) for p in range(3) for o in range(9)], "topic string, partition int, offset long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for a table that Spark estimates to be large.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = R.offset_range_filter(recs, R.first_half_ranges(recs))
        assert found.count() == 12
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
