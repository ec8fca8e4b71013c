"""Label counts and score statistics over time windows.

Rows without a label are dropped by counting the label (``count`` skips
nulls) and keeping groups with a positive count, not by filtering before the
aggregate: a filter on a computed label would be pushed below the scoring
projection and make Spark compute the scores twice.

All windows are aligned to the epoch in UTC and closed on the left:
``[start, end)``.  Every aggregate here is decomposable (count, sum, min,
max, HyperLogLog sketches, quantile summaries), so Spark aggregates partially
inside each task before the shuffle and only one small row per (group, task)
crosses the network, however skewed the labels or windows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL = "PolarityScore"
TIME = "Time"


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def label_counts(
    scored: DataFrame,
    window: str = "5 minutes",
    slide: str | None = None,
    label_col: str = LABEL,
    time_col: str = TIME,
) -> DataFrame:
    """Rows per (label, window); rows with a null label are not counted.

    ``slide`` shorter than ``window`` gives overlapping (sliding) windows, in
    which each row counts once per window containing it.
    """
    w = F.window(time_col, window, slide) if slide else F.window(time_col, window)
    return (
        scored.groupBy(F.col(label_col).alias(label_col), w.alias("window"))
        .agg(F.count(label_col).alias("count"))
        .where(F.col("count") > 0)
    )


def chart_series(counts: DataFrame, label_col: str = LABEL) -> DataFrame:
    """The (label, count) pairs a bar chart of window counts draws; windows are not summed."""
    return counts.select(label_col, "count")


def positive_share_by_window(scored: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Per window: positive and negative counts and the positive share."""
    out = scored.groupBy(F.window(TIME, window)["start"].alias("window_start")).agg(
        F.count(F.when(F.col(LABEL) == "Positive", 1)).alias("positive"),
        F.count(F.when(F.col(LABEL) == "Negative", 1)).alias("negative"),
    )
    out = out.where(F.col("positive") + F.col("negative") > 0)
    return out.withColumn("positive_share", F.col("positive") / (F.col("positive") + F.col("negative")))


def compound_stats_by_window(scored: DataFrame, window: str = "1 hour", compound_col: str = "Compound") -> DataFrame:
    """Per window: number of scored rows and mean, lowest and highest compound score."""
    return (
        scored.groupBy(F.window(TIME, window)["start"].alias("window_start"))
        .agg(
            F.count(compound_col).alias("messages"),
            F.avg(compound_col).alias("mean_compound"),
            F.min(compound_col).alias("min_compound"),
            F.max(compound_col).alias("max_compound"),
        )
        .where(F.col("messages") > 0)
    )


def approx_compound_quantiles_by_window(
    scored: DataFrame, window: str = "1 hour", compound_col: str = "Compound", accuracy: int = 10_000
) -> DataFrame:
    """Per window: row count and approximate median and 90th percentile of the compound.

    ``percentile_approx`` keeps a bounded quantile summary per group and task;
    its rank error is at most ``messages / accuracy`` and it returns values
    that occur in the data.
    """
    q = F.percentile_approx(compound_col, [0.5, 0.9], accuracy)
    out = (
        scored.groupBy(F.window(TIME, window)["start"].alias("window_start"))
        .agg(F.count(compound_col).alias("messages"), q.alias("q"))
        .where(F.col("messages") > 0)
    )
    return out.select("window_start", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_authors_by_window(
    records: DataFrame, window: str = "1 hour", relative_sd: float = 0.01
) -> DataFrame:
    """Per window: HyperLogLog++ estimate of distinct author keys, and the exact row count.

    Each group keeps a sketch of fixed size (about ``(1.04 / relative_sd)^2``
    registers), so the cost does not grow with the number of authors.
    """
    keyed = records.where(F.col("key").isNotNull())
    return keyed.groupBy(F.window("timestamp", window)["start"].alias("window_start")).agg(
        F.approx_count_distinct("key", relative_sd).alias("authors"),
        F.count(F.lit(1)).alias("rows"),
    )


def sample_rows(df: DataFrame, fraction: float, seed: int, id_cols: list[str]) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its identity.

    The draw depends only on the row's identity columns and the seed, not on
    partitioning or ordering, so a rerun samples the same rows.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), *id_cols), F.lit(1 << 53)) / F.lit(float(1 << 53)))
    return df.where(u < fraction)


def sampled_label_share(
    scored: DataFrame, fraction: float = 0.01, seed: int = 7, id_cols: tuple[str, ...] = ("topic", "partition", "offset")
) -> DataFrame:
    """Daily positive share estimated from a seeded sample of labelled rows.

    With n sampled rows the standard error of the share is at most
    ``sqrt(0.25 / n)``, so the estimate lies within ``4 * sqrt(0.25 / n)`` of
    the exact share except with negligible probability.
    """
    sample = sample_rows(scored, fraction, seed, list(id_cols))
    out = sample.groupBy(utc_day(TIME).alias("day")).agg(
        F.count(LABEL).alias("sampled"),
        F.avg((F.col(LABEL) == "Positive").cast("double")).alias("share"),
    )
    return out.where(F.col("sampled") > 0)


def is_retweet(text: Column) -> Column:
    """True when the text starts with 'RT @' exactly (case-sensitive, no leading spaces)."""
    return F.coalesce(text.startswith("RT @"), F.lit(False))


def retweet_label_counts(rows: DataFrame) -> DataFrame:
    """Per UTC day, retweet flag (column ``is_retweet``) and label: number of rows."""
    out = rows.groupBy(utc_day(TIME).alias("day"), "is_retweet", F.col(LABEL)).agg(F.count(LABEL).alias("count"))
    return out.where(F.col("count") > 0)


def label_trend_by_partition(rows: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Per topic partition and window: both labels' counts, the positive share, and that of the whole topic."""
    start = F.window("Time", window)["start"].alias("window_start")
    counts = rows.groupBy("topic", "partition", start).agg(
        F.count(F.when(F.col("PolarityScore") == "Positive", 1)).alias("positive"),
        F.count(F.when(F.col("PolarityScore") == "Negative", 1)).alias("negative"),
    ).where(F.col("positive") + F.col("negative") > 0)
    # Few rows meet here: one per topic partition and window.
    everywhere = Window.partitionBy("topic", "window_start")
    positive, negative = F.sum("positive").over(everywhere), F.sum("negative").over(everywhere)
    return counts.select(
        "*", (F.col("positive") / (F.col("positive") + F.col("negative"))).alias("positive_share"),
        (positive / (positive + negative)).alias("overall_share"))
