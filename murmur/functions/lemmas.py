"""Noun lemmas of tokens, as a column expression.

Every token is treated as a noun.  Its candidates are the token itself plus
either its irregular base forms (when it is a listed irregular form) or the
results of the plural suffix rules.  The shortest candidate found in the noun
list wins, ties going to the alphabetically first; a token with no candidate
in the list is kept unchanged.

The noun list and irregular forms are inlined as SQL literals
(:mod:`murmur.functions.lookup`), or held by the tasks when they are too large
for that, so lemmatizing is a projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.functions.lookup import column_ref, sql_in, sql_lookup, sql_string
from murmur.sources.words import WordTables

# Plural endings and the noun endings they come from, as a lemmatizer for
# English nouns applies them.
NOUN_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)

# One of these ends every token that a rule applies to.
SHORTEST_SUFFIXES = [s for s, _ in NOUN_SUFFIX_RULES if not any(s != other and s.endswith(other) for other, _ in NOUN_SUFFIX_RULES)]

# Lemmas that a task remembers.
REMEMBERED = 100_000
# Separator of several base forms inside one lookup value.
_SEP = "\u0001"


def lemma_sql(t: str, words: WordTables) -> str:
    """SQL for the lemma of the token held by SQL variable ``t``."""
    if not words.nouns:
        return t
    rules = ", ".join(
        f"CASE WHEN endswith({t}, {sql_string(s)}) "
        f"THEN concat(substr({t}, 1, length({t}) - {len(s)}), {sql_string(b)}) END"
        for s, b in NOUN_SUFFIX_RULES
    )
    by_rule = f"filter(array({rules}), c -> c IS NOT NULL)"
    if words.noun_exceptions:
        table = {form: _SEP.join(lemmas) for form, lemmas in words.noun_exceptions.items()}
        listed = f"split({sql_lookup(t, table, 'string')}, {sql_string(_SEP)})"
        others = f"(CASE WHEN {sql_in(t, table)} THEN {listed} ELSE {by_rule} END)"
    else:
        others = by_rule
    found = f"filter(concat(array({t}), {others}), c -> {sql_in('c', words.nouns)})"
    shortest = (
        f"aggregate({found}, CAST(NULL AS STRING), (acc, c) -> CASE WHEN acc IS NULL "
        f"OR length(c) < length(acc) OR (length(c) = length(acc) AND c < acc) THEN c ELSE acc END)"
    )
    # Other tokens have no base form to look for, and most tokens are such.
    inflected = " OR ".join([f"endswith({t}, {sql_string(s)})" for s in SHORTEST_SUFFIXES] + [sql_in(t, words.noun_exceptions)])
    return f"(CASE WHEN {inflected} THEN coalesce({shortest}, {t}) ELSE {t} END)"


def noun_lemma(token: str, words: WordTables) -> str:
    """The lemma of one token, by the same rules as :func:`lemma_sql`."""
    others = words.noun_exceptions.get(token) or [
        token[:len(token) - len(s)] + base for s, base in NOUN_SUFFIX_RULES if token.endswith(s)]
    return min((c for c in (token, *others) if c in words.nouns), key=lambda c: (len(c), c), default=token)


def _lemmas_in_tasks(tokens: Column, words: WordTables) -> Column:
    @F.arrow_udf("array<string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lemma = lru_cache(REMEMBERED)(lambda token: noun_lemma(token, words))
        for batch in batches:
            yield pa.array([None if row is None else list(map(lemma, row)) for row in batch.to_pylist()], pa.list_(pa.string()))

    return found(tokens)


def lemmatize(tokens_col: str, words: WordTables) -> Column:
    """Lemmas of an array column of tokens, one per token, in order; null stays null."""
    if not words.inlined:
        return _lemmas_in_tasks(F.col(column_ref(tokens_col)), words)
    return F.expr(f"transform({column_ref(tokens_col)}, t -> {lemma_sql('t', words)})")


def lemma_of(token_col: str, words: WordTables) -> Column:
    """Lemma of a string column without nulls."""
    if not words.inlined:
        return _lemmas_in_tasks(F.array(F.col(column_ref(token_col))), words)[0]
    return F.expr(lemma_sql(column_ref(token_col), words))


def inverse_candidates(targets: set[str], words: WordTables) -> set[str]:
    """Every token whose lemma could be one of ``targets``.

    A lemma is the token itself, one of its irregular base forms, or the
    result of a suffix rule, so the tokens that can reach a target are the
    target itself, its listed irregular forms and the rules run backwards.
    The set is at most ``len(NOUN_SUFFIX_RULES) + 1`` times the targets plus
    the irregular forms, whatever the text.
    """
    out = set(targets)
    for form, lemmas in words.noun_exceptions.items():
        if targets.intersection(lemmas):
            out.add(form)
    for w in targets:
        for suffix, base in NOUN_SUFFIX_RULES:
            if w.endswith(base):
                out.add(w[: len(w) - len(base)] + suffix)
    return out
