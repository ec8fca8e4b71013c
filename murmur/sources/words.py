"""Word lists the cleaning and scoring need: stop words, nouns, lexicon, modifiers.

They are small reference tables of fixed size (a few thousand rows), so the
scorer inlines them into its expressions as hash-set literals; larger ones are
held by each task.  Each is read with only the columns needed, and refused
above a row bound: a table that large must be scored with the join form instead
(:func:`murmur.operators.scoring.score_with_joins`).  The bound is checked
with a ``limit``, so an oversized table is refused after reading at most one
row more than the bound.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import lookup

# Largest word table that tasks hold in memory (tens of megabytes); above it the join form is used.
MAX_WORDS = 500_000


class WordTableTooLarge(ValueError):
    pass


def _bounded_collect(df: DataFrame, name: str, limit: int) -> list:
    """Collect a small table, refusing it (without reading it all) when it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise WordTableTooLarge(f"{name} has more than {limit} rows, too many for tasks to hold")
    return rows


@dataclass(frozen=True)
class WordTables:
    """The word lists as plain Python values."""

    stop_words: frozenset[str] = frozenset()
    nouns: frozenset[str] = frozenset()
    noun_exceptions: dict[str, tuple[str, ...]] = field(default_factory=dict)
    lexicon: dict[str, Decimal] = field(default_factory=dict)
    boosters: frozenset[str] = frozenset()
    dampeners: frozenset[str] = frozenset()
    negators: frozenset[str] = frozenset()

    def __hash__(self) -> int:
        return id(self)

    @property
    def inlined(self) -> bool:
        """Whether the scoring lists are small enough to be written into expressions."""
        lists = (self.nouns, self.noun_exceptions, self.lexicon, self.boosters, self.dampeners, self.negators)
        return max(map(len, lists)) <= lookup.MAX_INLINE_WORDS

    @classmethod
    def from_frames(
        cls,
        stop_words: DataFrame | None = None,
        nouns: DataFrame | None = None,
        noun_exceptions: DataFrame | None = None,
        lexicon: DataFrame | None = None,
        modifiers: DataFrame | None = None,
        limit: int = MAX_WORDS,
    ) -> WordTables:
        queries = {}
        if stop_words is not None:
            queries["stop_words"] = stop_words.select("word").where(F.col("word").isNotNull())
        if nouns is not None:
            queries["nouns"] = nouns.select("lemma").where(F.col("lemma").isNotNull())
        if noun_exceptions is not None:
            queries["noun_exceptions"] = noun_exceptions.select("form", "lemma").where(
                F.col("form").isNotNull() & F.col("lemma").isNotNull()
            )
        if lexicon is not None:
            queries["lexicon"] = lexicon.select("word", "valence").where(
                F.col("word").isNotNull() & F.col("valence").isNotNull()
            )
        if modifiers is not None:
            queries["modifiers"] = modifiers.select("word", "kind").where(F.col("word").isNotNull())
        # The small collects are independent Spark jobs; run them side by side.
        with ThreadPoolExecutor(max_workers=max(1, len(queries))) as pool:
            futures = {name: pool.submit(_bounded_collect, df, name, limit) for name, df in queries.items()}
            rows = {name: f.result() for name, f in futures.items()}
        kw: dict = {}
        if "stop_words" in rows:
            kw["stop_words"] = frozenset(r.word for r in rows["stop_words"])
        if "nouns" in rows:
            kw["nouns"] = frozenset(r.lemma for r in rows["nouns"])
        if "noun_exceptions" in rows:
            exc: dict[str, set[str]] = {}
            for r in rows["noun_exceptions"]:
                exc.setdefault(r.form, set()).add(r.lemma)
            kw["noun_exceptions"] = {k: tuple(sorted(v)) for k, v in exc.items()}
        if "lexicon" in rows:
            kw["lexicon"] = {r.word: Decimal(r.valence) for r in rows["lexicon"]}
        if "modifiers" in rows:
            kinds: dict[str, set[str]] = {"booster": set(), "dampener": set(), "negator": set()}
            for r in rows["modifiers"]:
                if r.kind in kinds:
                    kinds[r.kind].add(r.word)
            kw["boosters"] = frozenset(kinds["booster"])
            kw["dampeners"] = frozenset(kinds["dampener"])
            kw["negators"] = frozenset(kinds["negator"])
        return cls(**kw)

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, names: tuple[str, ...] | None = None) -> WordTables:
        """Read the word tables stored as ``<name>.parquet`` under a folder."""
        wanted = names or ("stop_words", "nouns", "noun_exceptions", "lexicon", "modifiers")
        frames = {n: spark.read.parquet(f"{tables_dir}/{n}.parquet") for n in wanted}
        return cls.from_frames(**frames)
