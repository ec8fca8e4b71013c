"""Labels from several raters, weighted by how reliable each rater proves to be.

Reliabilities and labels are estimated together, in turns: a label's weight
follows from the raters who gave it, and a rater's reliability from the weights
of the labels they gave.  Records that the same raters judged alike have the
same weights, so they are counted once as a pattern; the turns run over the
patterns, whose number depends on the raters and not on the messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.lookup import lookup
from murmur.operators.annotations import LABELS, RECORD_ID

FIRST_RELIABILITY = 0.8
# A rater's reliability starts from this many right judgements out of so many.
PRIOR_RIGHT, PRIOR_JUDGED = 4, 5
TOLERANCE = 1e-9


def _label_weights(votes: Column, reliability: dict[str, float]) -> Column:
    """A struct with the weight of each label, given the ``votes`` (structs of ``annotator`` and ``label``)."""
    rated = F.transform(votes, lambda v: F.struct(v["label"].alias("label"), lookup(v["annotator"], reliability, "double").alias("p")))
    start = F.struct(*[F.lit(1.0).alias(name) for name in LABELS])

    def times(state: Column, v: Column) -> Column:
        return F.struct(*[
            (state[name] * F.when(v["label"] == name, v["p"]).otherwise((1 - v["p"]) / 2)).alias(name) for name in LABELS])

    def shares(state: Column) -> Column:
        total = sum((state[name] for name in LABELS[1:]), state[LABELS[0]])
        return F.struct(*[(state[name] / total).alias(name) for name in LABELS])

    return F.aggregate(rated, start, times, shares)


def _given(weights: Column, label: Column) -> Column:
    return F.coalesce(*[F.when(label == name, weights[name]) for name in LABELS])


def vote_patterns(judgements: DataFrame) -> DataFrame:
    """Per record, its ``votes`` in order of the raters; ``judgements`` has one row per record and rater."""
    return judgements.groupBy(*RECORD_ID).agg(F.array_sort(F.collect_list(F.struct("annotator", "label"))).alias("votes"))


def rater_reliability(patterns: DataFrame, tolerance: float = TOLERANCE) -> dict[str, float]:
    """The reliability (0 to 1) of every rater; ``patterns`` has ``votes`` and ``records``, how many records they stand for.

    One number per rater is held on the driver.  The turns end when no
    reliability changes by more than ``tolerance``.
    """
    judged = patterns.select(F.explode("votes").alias("v"), "records").groupBy("v.annotator").agg(F.sum("records").alias("n"))
    numbers = {r.annotator: r.n for r in judged.collect()}
    reliability = dict.fromkeys(numbers, FIRST_RELIABILITY)
    change = 1.0 if numbers else 0.0
    while change > tolerance:
        weighed = patterns.select("records", "votes", _label_weights(F.col("votes"), reliability).alias("w"))
        right = weighed.select("records", "w", F.explode("votes").alias("v")).groupBy("v.annotator").agg(
            F.sum(F.col("records") * _given(F.col("w"), F.col("v.label"))).alias("right"))
        found = {r.annotator: (PRIOR_RIGHT + r.right) / (PRIOR_JUDGED + numbers[r.annotator]) for r in right.collect()}
        change = max(abs(found[a] - reliability[a]) for a in found)
        reliability = found
    return reliability


def weighted_labels(votes: DataFrame, reliability: dict[str, float]) -> DataFrame:
    """Per record of :func:`vote_patterns`: number of raters, the label of the largest weight, and that weight."""
    weighed = votes.withColumn("w", _label_weights(F.col("votes"), reliability))
    best = F.greatest(*[F.col("w")[name] for name in LABELS])
    return weighed.select(
        *RECORD_ID, F.size("votes").cast("long").alias("raters"),
        F.coalesce(*[F.when(F.col("w")[name] == best, F.lit(name)) for name in LABELS]).alias("label"), best.alias("confidence"))
