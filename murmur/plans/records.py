"""Plans over raw topic records: decode, de-duplicate, validate, describe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.operators import records as R
from murmur.operators import preprocess as P
from murmur.plans.common import records
from murmur.session import work_path


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record identity with key and value decoded as UTF-8 text."""
    return R.decode_records(records(spark, tables_dir))


def dedupe_replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic record; replayed copies removed."""
    return R.dedupe_replayed_records(records(spark, tables_dir))


def validate_feed_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag records that are copied, null, empty or not UTF-8.

    Writes the usable records (one copy each) to ``<out_dir>/validated`` and
    the flagged ones to ``<out_dir>/quarantine``; returns the quarantine.
    """
    out_dir = out_dir or work_path(spark, "validated-feed")
    validated, quarantine = R.split_valid_records(records(spark, tables_dir))
    validated.write.mode("overwrite").parquet(f"{out_dir}/validated")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def feed_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offsets, records, copies, gaps and time range."""
    return R.feed_offset_ranges(records(spark, tables_dir))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stamped more than five minutes before a record ahead of them."""
    return R.late_record_report(records(spark, tables_dir))


def stamp_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with its Time, in event-time mode (the record timestamp)."""
    recs = records(spark, tables_dir).select("topic", "partition", "offset", "timestamp")
    return P.stamp_time(recs, "timestamp").select("topic", "partition", "offset", "Time")


def stamp_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with its Time, in the default mode: the batch's processing time."""
    recs = records(spark, tables_dir).select("topic", "partition", "offset")
    return P.stamp_time(recs).select("topic", "partition", "offset", "Time")


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what some of these plans return; the tests compare the plans with them.

DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM feed_records"

OFFSET_RANGES_SQL = """
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS records, sum(n) AS "rows",
       max("offset") - min("offset") + 1 - count(*) AS missing,
       min(ts) AS min_ts, max(ts) AS max_ts, sum(nv) AS null_values
FROM (SELECT topic, partition, "offset", count(*) AS n, min("timestamp") AS ts,
             max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nv
      FROM feed_records GROUP BY topic, partition, "offset")
GROUP BY topic, partition
"""

LATE_RECORDS_SQL = """
SELECT topic, partition, "offset", "timestamp", ahead_max,
       epoch_us(ahead_max) - epoch_us("timestamp") AS lateness_us
FROM (SELECT topic, partition, "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead_max
      FROM (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM feed_records))
WHERE epoch_us(ahead_max) - epoch_us("timestamp") > 300000000
"""

EVENT_TIME_SQL = 'SELECT topic, partition, "offset", "timestamp" AS "Time" FROM feed_records'
