"""When the mood turned: the best division of an hourly positive share into stretches.

Messages are first counted per subject and hour, so what is divided is a short
series, however many messages there are.  Series of different subjects are
divided side by side.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.lookup import listed

ALL_MESSAGES = "all messages"
# Costs that differ by less are equal.
TOLERANCE = 1e-9


def subject_hours(scored: DataFrame, nouns: Iterable[str], row_id: list[str]) -> DataFrame:
    """Per subject and hour (as hours since 1970): labelled messages, and the positive ones.

    ``scored`` has ``Lemmas``, ``PolarityScore`` and ``Time``; copies, which share ``row_id``, count once.
    A message counts for each noun among its lemmas, and for ``ALL_MESSAGES``.
    """
    subjects = F.concat(F.array(F.lit(ALL_MESSAGES)), F.coalesce(F.array_distinct(listed("Lemmas", nouns)), F.array()))
    hour = F.floor(F.unix_seconds("Time") / 3600).alias("hour")
    once = scored.select(*row_id, hour, "PolarityScore", subjects.alias("subjects")).distinct()
    # Spark checks the array of a plain explode before it scores, which scores each message once more; no array is empty here.
    counts = once.select("hour", "PolarityScore", F.explode_outer("subjects").alias("subject")).groupBy("subject", "hour").agg(
        F.count("PolarityScore").alias("messages"), F.count(F.when(F.col("PolarityScore") == "Positive", 1)).alias("positive"))
    return counts.where("messages > 0")


def stretch_starts(messages: np.ndarray, positive: np.ndarray) -> list[int]:
    """Where the stretches of the cheapest division begin.

    A stretch costs 1 plus the squared distance of each message's hourly share
    from the share of the whole stretch.  Between equal costs, fewer stretches
    win, then the earlier start of the last one, then of the one before it.
    """
    hours = len(messages)
    cost, count, start = np.zeros(hours + 1), np.zeros(hours + 1, dtype=int), np.zeros(hours + 1, dtype=int)
    for end in range(1, hours + 1):
        # The last stretch grows backwards from ``end``; each hour adds its distance from those after it.
        n, p = messages[:end][::-1], positive[:end][::-1]
        all_n, all_p = n.cumsum(), p.cumsum()
        added = np.zeros(end)
        added[1:] = n[1:] * (all_n[:-1] / all_n[1:]) * (p[1:] / n[1:] - all_p[:-1] / all_n[:-1]) ** 2
        total = cost[:end] + added.cumsum()[::-1] + 1
        cheapest = np.flatnonzero(total < total.min() + TOLERANCE)
        start[end] = cheapest[count[cheapest].argmin()]
        cost[end], count[end] = total[start[end]], count[start[end]] + 1
    starts, end = [], hours
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def _divided(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("hour")
    hours, messages, positive = (series[c].to_numpy() for c in ("hour", "messages", "positive"))
    starts = stretch_starts(messages, positive)
    return pd.DataFrame({
        "subject": series["subject"].iloc[0], "first": hours[starts], "last": hours[[*(s - 1 for s in starts[1:]), -1]],
        "messages": np.add.reduceat(messages, starts), "positive": np.add.reduceat(positive, starts)})


def turning_points(counts: DataFrame) -> DataFrame:
    """One row per stretch of each subject of :func:`subject_hours`; the mood turns where one begins."""
    found = counts.groupBy("subject").applyInPandas(_divided, "subject string, first long, last long, messages long, positive long")
    return found.select(
        "subject", F.timestamp_seconds(F.col("first") * 3600).alias("first_hour"), F.timestamp_seconds(F.col("last") * 3600).alias("last_hour"),
        "messages", "positive", (F.col("positive") / F.col("messages")).alias("positive_share"))
