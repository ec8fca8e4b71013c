"""Inline literals for small reference tables, written as Spark SQL text.

Word tables of a few thousand entries are inlined into expressions instead of
joined, so scoring stays a projection.  They are passed as SQL text, which the
JVM parses once, rather than built literal by literal through the Python
gateway, which costs one round trip per word.

* Membership is ``x IN (...)``, which the optimizer turns into a hash set.
* Lookups use a map literal folded from JSON.  A map literal is searched
  linearly, so the entries are split into buckets by ``xxhash64`` of the key
  (the same seeded XXH64 that Spark's ``xxhash64`` computes); a lookup picks
  its bucket by index and searches only a few entries.  An ``IN`` test guards
  it, so absent keys cost one hash probe.

Expressions that hold more than ``MAX_INLINE_WORDS`` words take long to plan.
Larger tables go to the tasks with the code of an Arrow function instead, which
looks up a batch of texts at a time; results are the same.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator, Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target number of entries searched per lookup.
ENTRIES_PER_BUCKET = 32
# Largest word table inlined into expressions, a few times the size of common lexicons and noun lists.
MAX_INLINE_WORDS = 30_000
_SEED = 42


def sql_string(s: str) -> str:
    """A Spark SQL string literal holding exactly ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in(var: str, values: Iterable[str]) -> str:
    """SQL test that ``var`` equals one of ``values`` (false for none)."""
    vals = sorted(set(values))
    if not vals:
        return "false"
    return f"({var} IN ({', '.join(sql_string(v) for v in vals)}))"


def _spark_xxhash64(key: str) -> int:
    h = xxhash.xxh64_intdigest(key.encode("utf-8"), seed=_SEED)
    return h - (1 << 64) if h >= (1 << 63) else h


def _bucketed_json(table: Mapping[str, object]) -> tuple[str, int]:
    n_buckets = max(1, len(table) // ENTRIES_PER_BUCKET)
    buckets: list[dict[str, str | None]] = [{} for _ in range(n_buckets)]
    for k, v in table.items():
        buckets[_spark_xxhash64(k) % n_buckets][k] = None if v is None else str(v)
    return f"from_json({sql_string(json.dumps(buckets))}, 'array<map<string,string>>')", n_buckets


def sql_lookup(var: str, table: Mapping[str, object], value_type: str) -> str:
    """SQL for the value of ``var`` in ``table`` cast to ``value_type``; null when absent."""
    if not table:
        return f"CAST(NULL AS {value_type})"
    literal, n_buckets = _bucketed_json(table)
    found = f"element_at({literal}, CAST(pmod(xxhash64({var}), {n_buckets}) AS INT) + 1)[{var}]"
    return f"(CASE WHEN {sql_in(var, table)} THEN CAST({found} AS {value_type}) END)"


def lookup(key: Column, table: Mapping[str, object], value_type: str) -> Column:
    """Value of a key column (or lambda variable) in ``table``; null when absent.

    Unguarded: meant for keys already known to be present, such as lexicon
    words, so it skips the ``IN`` probe.  The table literal is one SQL text.
    """
    if not table:
        return F.lit(None).cast(value_type)
    literal, n_buckets = _bucketed_json(table)
    bucket = F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")
    return F.get(F.expr(literal), bucket)[key].cast(value_type)


def listed(words_col: str, values: Collection[str]) -> Column:
    """The entries of an array column of strings that are among ``values``, in order."""
    if len(values) <= MAX_INLINE_WORDS:
        return F.expr(f"filter({column_ref(words_col)}, t -> {sql_in('t', values)})")

    @F.arrow_udf("array<string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = frozenset(values)
        for batch in batches:
            yield pa.array([None if row is None else [w for w in row if w in known] for row in batch.to_pylist()], pa.list_(pa.string()))

    return found(F.col(column_ref(words_col)))


def column_ref(name: str) -> str:
    """A backquoted column reference for SQL text."""
    return "`" + name.replace("`", "``") + "`"
