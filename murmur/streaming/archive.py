"""A compact archive, by day, of the many small CSV files of the scoring stream.

The archive is a stream over the CSV folder that stops once it has caught up.
Its checkpoint is the ledger of files taken: a file is read in one micro-batch
and no other.  Each micro-batch writes a folder of its own under every day that
it has rows of, so nothing archived before is read or written again, and a
micro-batch that is repeated after a failure replaces its own rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.trends import utc_day
from murmur.sources.scored_csv import SCORED_COLUMNS, stream_scored_csv

# Rows, about, of one archive file.  A task sorts the rows of a file by day, so they must fit into its memory.
ROWS_PER_FILE = 1_000_000


def archive_scored_csv(
    spark: SparkSession, csv_path: str, archive_path: str, checkpoint_path: str, max_files_per_batch: int | None = None,
) -> None:
    """Archive the CSV files that came in since the last run with this checkpoint.

    Every row is kept as it is, repeated ones included, and goes to the day
    (UTC) of its ``Time``, however late it comes.  A day gets one file for each
    micro-batch with rows of it, or more where they exceed ``ROWS_PER_FILE``.
    A run takes all new files in one micro-batch unless ``max_files_per_batch``
    bounds it.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"day": utc_day("Time"), "batch": F.lit(batch_id)})
        rows.persist()
        try:
            sizes = rows.groupBy("day").count().withColumnRenamed("day", "_day")
            sizes = sizes.select("_day", F.ceil(F.col("count") / ROWS_PER_FILE).alias("files"))
            parts = F.pmod(F.xxhash64("Tweets", "Time"), F.col("files"))
            dealt = rows.join(F.broadcast(sizes), F.col("day").eqNullSafe(F.col("_day"))).repartition("day", parts)
            dealt.select(*SCORED_COLUMNS, "day", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "day", "batch").parquet(archive_path, compression="zstd")
        finally:
            rows.unpersist()

    stream = stream_scored_csv(spark, csv_path, max_files_per_batch)
    query = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    query.awaitTermination()


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The scored rows of the archive and their ``day``; a filter on it reads the folders of those days alone."""
    return spark.read.parquet(archive_path).select(*SCORED_COLUMNS, F.col("day").cast("date").alias("day"))
