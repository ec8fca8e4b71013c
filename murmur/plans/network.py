"""Plans over the network of authors and the handles they mention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import text as T
from murmur.operators.influence import influence, mention_network
from murmur.operators.records import RECORD_ID
from murmur.plans.common import once_per_record, records


def mention_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per handle: its influence, where a mention by an influential author counts for more, and who mentions it."""
    recs = records(spark, tables_dir).where("value IS NOT NULL AND key IS NOT NULL")
    recs = recs.where(F.is_valid_utf8(F.col("key").cast("string")))
    messages = recs.select(
        *RECORD_ID, T.lower_ascii(F.col("key").cast("string")).alias("author"),
        F.array_distinct(T.mentions(T.decode_utf8("value"))).alias("handles"))
    return influence(mention_network(once_per_record(messages.where(F.size("handles") > 0))))
