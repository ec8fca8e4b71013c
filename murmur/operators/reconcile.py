"""Comparing stored scored rows, which have no identity, with those that should be there.

Messages are scored once and the rows kept.  Both sides are dealt into buckets
by hour and text, and each bucket is reduced to a row count and a sum of
hashes.  Only rows in buckets that differ are then counted one by one, by two
hashes in place of their texts, and only those buckets are replaced when the
rows are mended.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.session import saved
from murmur.sources.scored_csv import SCORED_COLUMNS

BUCKETS_PER_HOUR = 64


def _bucketed(rows: DataFrame) -> DataFrame:
    # Hours are counted from the epoch; rows without a time have an hour of their own.
    hour = F.coalesce(F.floor(F.unix_micros("Time") / F.lit(3_600_000_000)), F.lit(-(1 << 40)))
    return rows.withColumns({"_hour": hour, "_bucket": F.pmod(F.xxhash64("Tweets"), F.lit(BUCKETS_PER_HOUR))})


def _within(rows: DataFrame, buckets: DataFrame, how: str = "left_semi") -> DataFrame:
    return _bucketed(rows).join(buckets.select("_hour", "_bucket"), ["_hour", "_bucket"], how)


def _mark(salt: int) -> Column:
    # Nulls leave a hash unchanged, so it is told which columns are null.
    return F.xxhash64(F.lit(salt), *SCORED_COLUMNS, F.array(*[F.col(c).isNull() for c in SCORED_COLUMNS]))


def _fingerprints(rows: DataFrame, side: str) -> DataFrame:
    marks = F.sum(_mark(0).cast("decimal(38,0)"))
    return _bucketed(rows).groupBy("_hour", "_bucket").agg(F.count("*").alias(f"{side}_rows"), marks.alias(f"{side}_marks"))


@dataclass(frozen=True)
class Differences:
    """The buckets that differ (``_hour``, ``_bucket``), the numbers of each distinct row in them, and the rows that should be there.

    ``rows`` has ``expected`` and ``found`` for each distinct row, which its two hashes stand for.
    """

    buckets: DataFrame
    rows: DataFrame
    expected: DataFrame

    def by_hour(self) -> DataFrame:
        """Per hour with a difference: rows expected in it, and how many are missing and how many are too many."""
        less = F.col("expected") - F.col("found")
        hours = self.rows.groupBy("_hour").agg(
            F.sum(F.greatest(less, F.lit(0))).alias("missing"), F.sum(F.greatest(-less, F.lit(0))).alias("surplus"))
        expected = self.buckets.groupBy("_hour").agg(F.max("hour_rows").alias("expected"))
        start = F.when(F.col("_hour") > -(1 << 40), F.timestamp_micros(F.col("_hour") * 3_600_000_000))
        return hours.where("missing + surplus > 0").join(expected, "_hour").select(start.alias("hour_start"), "expected", "missing", "surplus")


def compare(messages: DataFrame, score: Callable[[DataFrame], DataFrame], stored: DataFrame) -> Differences:
    """How ``stored`` differs from ``score(messages)`` as a multiset of rows; nulls equal nulls.

    ``messages`` has ``Tweets`` and ``Time``, from which ``score`` makes the
    four scored columns row by row.
    """
    expected = saved(score(messages).select(*SCORED_COLUMNS), "expected-rows")
    wanted, given = _fingerprints(expected, "expected"), _fingerprints(stored, "found")
    both = saved(wanted.join(given, ["_hour", "_bucket"], "full").na.fill(0), "fingerprints")
    hours = both.groupBy("_hour").agg(F.sum("expected_rows").alias("hour_rows"))
    differing = both.where("expected_rows <> found_rows OR expected_marks <> found_marks")
    buckets = saved(differing.select("_hour", "_bucket").join(hours, "_hour"), "differing-buckets")

    def marked(rows: DataFrame, side: str) -> DataFrame:
        counted = [F.lit(int(side == c)).alias(c) for c in ("expected", "found")]
        return _within(rows, buckets).select("_hour", _mark(1).alias("_mark"), _mark(2).alias("_other_mark"), *counted)

    rows = marked(expected, "expected").unionByName(marked(stored, "found")).groupBy("_hour", "_mark", "_other_mark").agg(
        F.sum("expected").alias("expected"), F.sum("found").alias("found"))
    return Differences(buckets, saved(rows, "differing-rows"), expected)


def mended(stored: DataFrame, differences: Differences) -> DataFrame:
    """``stored`` with exactly the rows that should be there: buckets that agree as they are, the others as expected."""
    right = _within(stored, differences.buckets, "left_anti")
    return right.select(*SCORED_COLUMNS).unionByName(_within(differences.expected, differences.buckets).select(*SCORED_COLUMNS))
