"""Lexicon sentiment scores of lemma arrays, as column expressions.

The rules follow the published VADER method (Hutto and Gilbert, ICWSM 2014)
as far as it applies to cleaned, lower-case text:

* a lemma equal to a lexicon word that is not a booster or dampener starts at
  its valence; every other lemma scores 0;
* for such a lemma and each distance d = 1, 2, 3, if the lemma d places before
  exists and is not a lexicon word, a booster there moves the valence
  ``0.293 * f`` away from zero and a dampener moves it toward zero (direction
  taken from the current valence, 0 counting as positive), with f = 1, 0.95,
  0.9 by distance; a negator there multiplies it by -0.74;
* the compound score is ``s / sqrt(s^2 + 15)`` of the sum s, rounded to four
  places; ``pos``, ``neg`` and ``neu`` are shares of the positive mass
  (v + 1), the negative mass (1 - v) and the count of zeros.

Valences are carried as whole numbers of small units (see
:attr:`ScoringConstants.unit_places`), so every step is exact integer
arithmetic: the result does not depend on the order of additions, and the
label threshold at zero is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.functions.lookup import column_ref, lookup, sql_in
from murmur.sources.words import WordTables


@dataclass(frozen=True)
class ScoringConstants:
    """Constants of the scoring rules, as published for VADER."""

    boost: Decimal = Decimal("0.293")
    distance_factors: tuple[Decimal, ...] = (Decimal("1"), Decimal("0.95"), Decimal("0.9"))
    negation: Decimal = Decimal("-0.74")
    normalization_alpha: int = 15
    compound_places: int = 4
    share_places: int = 3
    valence_places: int = 3

    @property
    def unit_places(self) -> int:
        """Decimal places that hold every intermediate valence exactly.

        Valences are carried as whole numbers of ``10**-unit_places``, so all
        adjustments are exact integer arithmetic.  Each step either adds a
        boost (at most its own places) or multiplies by the negation factor
        (adding its places).
        """
        places = self.valence_places
        neg = _places(self.negation)
        for f in self.distance_factors:
            places = max(places, _places(self.boost * f)) + neg
        return places

    @property
    def unit(self) -> int:
        return 10 ** self.unit_places


def _places(d: Decimal) -> int:
    return max(0, -d.normalize().as_tuple().exponent)


DEFAULT_CONSTANTS = ScoringConstants()

# Kind codes of modifier words.
PLAIN, BOOSTER, DAMPENER, NEGATOR = 0, 1, 2, 3


def token_kinds_sql(tokens_sql: str, words: WordTables) -> str:
    """SQL for the per-token array of struct(lemma, lex, kind).

    ``lex`` says the token is a lexicon word and ``kind`` is its modifier kind;
    each set lookup runs once per token.
    """
    kind = "CASE"
    for code, members in ((BOOSTER, words.boosters), (DAMPENER, words.dampeners), (NEGATOR, words.negators)):
        if members:
            kind += f" WHEN {sql_in('t', members)} THEN {code}"
    kind = f"{kind} ELSE {PLAIN} END" if kind != "CASE" else str(PLAIN)
    return f"transform({tokens_sql}, t -> named_struct('lemma', t, 'lex', {sql_in('t', words.lexicon)}, 'kind', {kind}))"


def token_kinds(tokens_col: str, words: WordTables) -> Column:
    """Per-token struct(lemma, lex, kind) of an array column of lemmas (or tokens, with a token vocabulary)."""
    return F.expr(token_kinds_sql(column_ref(tokens_col), words))


def _kinds_in_tasks(lemmas: Column, words: WordTables, c: ScoringConstants) -> Column:
    """As :func:`token_kinds`, with the valence ``v`` in units, for word tables held by the tasks."""

    @F.arrow_udf("array<struct<lex:boolean,kind:int,v:bigint>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = {w: code for code, members in ((NEGATOR, words.negators), (DAMPENER, words.dampeners), (BOOSTER, words.boosters)) for w in members}
        item = pa.struct([("lex", pa.bool_()), ("kind", pa.int32()), ("v", pa.int64())])

        def info(lemma: str) -> dict:
            valence = words.lexicon.get(lemma)
            return {"lex": valence is not None, "kind": kinds.get(lemma, PLAIN), "v": None if valence is None else int(valence * c.unit)}

        for batch in batches:
            yield pa.array([None if row is None else list(map(info, row)) for row in batch.to_pylist()], pa.list_(item))

    return found(lemmas)


def scores_from_kinds(
    kinds: Column,
    words: WordTables | None,
    c: ScoringConstants = DEFAULT_CONSTANTS,
    valence_of: Callable[[Column], Column] | None = None,
) -> Column:
    """struct(neg, neu, pos, compound) from an array of :func:`token_kinds` structs.

    One left-to-right ``aggregate`` does all the work.  Its accumulator
    carries the lexicon flag and kind of the three previous tokens and the
    running sums (in integer units).  Only a scored token (a lexicon word that
    is not a booster or dampener) looks up its valence and runs the inner
    ``aggregate`` over the distances 1..3; every other token just shifts the
    window and counts as a zero.  The finishing function turns the sums into
    shares and the compound score.  The input array is referenced once, so
    the expression grows linearly and Catalyst never duplicates the lookups.

    ``valence_of`` gives a scored token's valence in units from its struct; by
    default it is looked up by ``lemma`` in ``words.lexicon``.
    """
    if valence_of is None:
        lexicon = words.lexicon

        def valence_of(x: Column) -> Column:
            return (lookup(x["lemma"], lexicon, "decimal(6,3)") * F.lit(c.unit)).cast("bigint")

    neg_num = int(c.negation.scaleb(_places(c.negation)))
    neg_den = 10 ** _places(c.negation)
    deltas = [int(c.boost * f * c.unit) for f in c.distance_factors]
    n = len(deltas)
    one = F.lit(c.unit).cast("bigint")
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("struct<lex:boolean,kind:int>")
    start = F.struct(
        *[none.alias(f"p{d}") for d in range(1, n + 1)],
        zero.alias("total"), zero.alias("pos_mass"), zero.alias("neg_mass"), zero.alias("zeros"),
    )
    steps = F.array(*[F.lit(d) for d in range(1, n + 1)])

    def merge(acc: Column, x: Column) -> Column:
        def previous(d: Column) -> Column:
            out = acc[f"p{n}"]
            for k in range(n - 1, 0, -1):
                out = F.when(d == k, acc[f"p{k}"]).otherwise(out)
            return out

        def delta(d: Column) -> Column:
            out = F.lit(deltas[-1]).cast("bigint")
            for k in range(n - 1, 0, -1):
                out = F.when(d == k, F.lit(deltas[k - 1]).cast("bigint")).otherwise(out)
            return out

        def step(v: Column, d: Column) -> Column:
            prev = previous(d)
            applies = prev.isNotNull() & ~prev["lex"]
            toward = F.when(v >= 0, delta(d)).otherwise(-delta(d))
            return (
                F.when(applies & (prev["kind"] == BOOSTER), v + toward)
                .when(applies & (prev["kind"] == DAMPENER), v - toward)
                # Exact: the units leave room for the negation factor's places.
                .when(applies & (prev["kind"] == NEGATOR), ((v * neg_num) / neg_den).cast("bigint"))
                .otherwise(v)
            )

        def finish(v: Column) -> Column:
            return F.struct(
                F.struct(x["lex"].alias("lex"), x["kind"].alias("kind")).alias("p1"),
                *[acc[f"p{d - 1}"].alias(f"p{d}") for d in range(2, n + 1)],
                (acc["total"] + v).alias("total"),
                F.when(v > 0, acc["pos_mass"] + v + one).otherwise(acc["pos_mass"]).alias("pos_mass"),
                F.when(v < 0, acc["neg_mass"] + one - v).otherwise(acc["neg_mass"]).alias("neg_mass"),
                F.when(v == 0, acc["zeros"] + one).otherwise(acc["zeros"]).alias("zeros"),
            )

        def finish_zero() -> Column:
            return F.struct(
                F.struct(x["lex"].alias("lex"), x["kind"].alias("kind")).alias("p1"),
                *[acc[f"p{d - 1}"].alias(f"p{d}") for d in range(2, n + 1)],
                acc["total"].alias("total"),
                acc["pos_mass"].alias("pos_mass"),
                acc["neg_mass"].alias("neg_mass"),
                (acc["zeros"] + one).alias("zeros"),
            )

        scored = x["lex"] & ~x["kind"].isin(BOOSTER, DAMPENER)
        return F.when(scored, F.aggregate(steps, valence_of(x), step, finish)).otherwise(finish_zero())

    def scores(sums: Column) -> Column:
        mass = (sums["pos_mass"] + sums["neg_mass"] + sums["zeros"]).cast("decimal(20,0)")
        s = sums["total"].cast("double") / F.lit(float(c.unit))
        compound = F.round(s / F.sqrt(s * s + F.lit(float(c.normalization_alpha))), c.compound_places)

        def share(part: Column) -> Column:
            exact = part.cast("decimal(20,0)") / mass
            return F.when(mass == 0, F.lit(0.0)).otherwise(F.round(exact, c.share_places).cast("double"))

        return F.struct(
            share(sums["neg_mass"]).alias("neg"),
            share(sums["zeros"]).alias("neu"),
            share(sums["pos_mass"]).alias("pos"),
            (compound + F.lit(0.0)).alias("compound"),
        )

    return F.aggregate(kinds, start, merge, scores)


def valence_scores(tokens_col: str, words: WordTables, c: ScoringConstants = DEFAULT_CONSTANTS) -> Column:
    """struct(neg, neu, pos, compound) of an array column of lemmas (or tokens, with a token vocabulary)."""
    if not words.inlined:
        return scores_from_kinds(_kinds_in_tasks(F.col(column_ref(tokens_col)), words, c), None, c, lambda x: x["v"])
    return scores_from_kinds(token_kinds(tokens_col, words), words, c)


def polarity_label(compound: Column) -> Column:
    """'Positive' for a compound of zero or more, 'Negative' below zero, null for null.

    Written with a single reference to ``compound``, so that when Catalyst
    inlines it (into a pushed-down filter, say) the scoring is not repeated.
    """
    labels = F.create_map(F.lit(True), F.lit("Positive"), F.lit(False), F.lit("Negative"))
    return F.element_at(labels, compound >= 0)
