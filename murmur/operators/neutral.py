"""Telling neutral messages from their compound score, with cut-offs learned from human labels.

Cut-offs are multiples of 0.05, so all that matters of a score is the step of
that width it falls in.  The judged records are counted per step and label, and
the best pair of cut-offs is found from those few counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS_PER_UNIT = 20
# Compound scores have four decimal places.
SCORE_UNITS = 10_000


@dataclass(frozen=True)
class NeutralRange:
    """Scores from ``low`` to below ``high`` (in steps of 0.05) are neutral; ``agreed`` of ``judged`` records say so too."""

    low: int
    high: int
    agreed: int
    judged: int


def score_step(compound: Column) -> Column:
    """The step that a score falls in, worked out in whole ten-thousandths."""
    return F.floor(F.round(compound * SCORE_UNITS).cast("long") * STEPS_PER_UNIT / SCORE_UNITS).cast("int")


def fit_neutral_range(judged: DataFrame) -> NeutralRange:
    """The range under which most rows of ``judged`` get their ``consensus`` from their ``Compound``.

    Ties go to the narrower range, then to the lower one.  Rows without either
    are ignored; without any row, no score is neutral.
    """
    known = judged.where("consensus IS NOT NULL AND Compound IS NOT NULL")
    counts = known.groupBy(score_step(F.col("Compound")).alias("step"), "consensus").count().collect()

    def agreed(low: int, high: int) -> int:
        return sum(r["count"] for r in counts if r.consensus == (
            "Negative" if r.step < low else "Positive" if r.step >= high else "Neutral"))

    steps = range(-STEPS_PER_UNIT, STEPS_PER_UNIT + 1)
    if not counts:
        return NeutralRange(0, 0, 0, 0)
    best = max(((agreed(a, b), a - b, -a) for a in steps for b in steps if a <= b))
    low = -best[2]
    return NeutralRange(low, low - best[1], best[0], sum(r["count"] for r in counts))


def three_way_label(compound: Column, neutral: NeutralRange) -> Column:
    """'Negative', 'Neutral' or 'Positive'; null for a null score."""
    step = score_step(compound)
    return F.when(step < neutral.low, "Negative").when(step >= neutral.high, "Positive").when(step.isNotNull(), "Neutral")
