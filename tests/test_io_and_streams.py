import datetime as dt
import tempfile
from murmur.sources.feed import stream_feed_table

T0 = dt.datetime(2024, 1, 1)


def _scored(label, minutes, seconds=0.0, text="x"):
    return (text, text, T0 + dt.timedelta(minutes=minutes, seconds=seconds), label)


def test_stream_refuses_other_schemas(spark):
    import pytest

    from murmur.sources.feed import SchemaMismatch

    path = tempfile.mkdtemp(prefix="murmur-schema-") + "/in"
    spark.createDataFrame([("k", "v")], "key string, value string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        stream_feed_table(spark, path)


def test_kafka_options():
    from murmur.sources.feed import kafka_options, offsets_json

    opts = kafka_options("b1:9092,b2:9092", "posts.raw")
    assert opts == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "posts.raw", "startingOffsets": "earliest"}
    assert "maxOffsetsPerTrigger" not in opts
    assert offsets_json("posts.raw", {1: 5, 0: 7}) == '{"posts.raw": {"0": 7, "1": 5}}'


def test_command_line_jobs_match_batch_counts(spark, small_tables):
    from murmur.__main__ import main
    from murmur.plans import sentiment

    base = tempfile.mkdtemp(prefix="murmur-cli-")
    main(["score", "--feed-table", f"{small_tables}/feed_records.parquet", "--words", small_tables,
          "--out", f"{base}/scored", "--checkpoint", f"{base}/chk1", "--once"])
    main(["count", "--scored", f"{base}/scored", "--table", f"{base}/counts", "--checkpoint", f"{base}/chk2", "--once"])
    got = sorted(map(tuple, spark.read.parquet(f"{base}/counts").select("PolarityScore", "window", "count").collect()))
    want = sorted(map(tuple, sentiment.sentiment_counts_end_to_end(spark, small_tables).collect()))
    assert got == want
