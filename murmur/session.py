"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for window alignment, AQE for partition
# coalescing and skew handling at run time, and runtime Bloom filters so the
# large side of a join with a small filtered side is pruned before shuffling.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}

# Spark hands Python tasks up to 10,000 rows at a time.  Of whole documents that
# is tens of MB, which the task, its Python process and their buffers each hold.
DOCUMENTS_AT_ONCE = 1_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def configure(spark: SparkSession) -> SparkSession:
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
    return spark


def hand_on_fewer_documents(spark: SparkSession) -> None:
    """Let the session's Python tasks take ``DOCUMENTS_AT_ONCE`` rows at a time, unless it is set to fewer."""
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= DOCUMENTS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, DOCUMENTS_AT_ONCE)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "murmur") -> SparkSession:
    """A local session for tests and measurements."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in REQUIRED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, written intermediate tables and job outputs that
    must survive the loss of an executor go under it.  When a local session
    names none, a fresh local folder is created and set; on a cluster, where
    executors would each write to a disk of their own, that is an error.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = tempfile.mkdtemp(prefix="murmur-checkpoints-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`shared_dir` for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table under :func:`shared_dir` and read again.

    Later steps start from files that every executor can read, so a lost
    executor costs no more than its own tasks, and nothing is worked out twice.
    """
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
