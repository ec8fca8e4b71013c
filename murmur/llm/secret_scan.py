"""Finding and masking secrets: known formats, and strings that look random.

Known formats (assignments to password-like names, access keys, long
hexadecimal strings) are matched by pattern.  Any other long string of letters
and digits is put through a battery of randomness tests for the encoding it
seems to be in: are all parts of the alphabet equally frequent (chi-squared),
do high and low characters alternate as often as chance has it (runs), and
does a character say nothing about the next (serial correlation)?  For a truly
random string the battery's p-value is uniform, which tells how many of the
strings of some length are random, and so from which p-value on a chosen share
of the strings reported are.  Everything is SQL functions in one projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.storage import table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_ASSIGNED = 6
# A longer match of the same start is the only one that can pass, so the least lengths stand in the pattern.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
# Letters and digits mixed; words and plain numbers are not candidates.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Encodings in the order in which they are tried: the characters one may hold, and their order.
ENCODINGS = {
    "hex": ("^[0-9A-F]+$", DIGITS + UPPER[:6]),
    "lower-case hex": ("^[0-9a-f]+$", DIGITS + LOWER[:6]),
    "base32": ("^[A-Z2-7]+$", UPPER + DIGITS[2:8]),
    "base36": ("^[a-z0-9]+$", DIGITS + LOWER),
    "base62": ("^[A-Za-z0-9]+$", DIGITS + UPPER + LOWER),
    "base64": ("^", UPPER + LOWER + DIGITS + "+/"),
}
ALPHABET_PARTS = 8
# Share of reported random-looking strings that may be ordinary ones.
FALSE_DISCOVERIES = 0.1
P_STEPS = 20
LENGTH_BANDS = (24, 32, 48, 64, 128)
MASK = "[SECRET]"


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """All leftmost matches of ``pattern`` that do not overlap, as structs with code point positions."""
    places = F.lit(pattern)
    matches = F.regexp_extract_all(text, places, F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string,match:string>>)").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(matches, gaps, lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    pairs = F.filter(pairs, lambda p: p["match"].isNotNull())
    found = F.aggregate(pairs, start, add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), F.filter(found, keep) if keep else found).otherwise(start["spans"])


def _tail(z: Column) -> Column:
    """Probability that a standard normal variable exceeds ``z`` (logistic approximation)."""
    return _let(z, lambda z: 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z)))


def _p_value(token: Column) -> Column:
    """The chance that a random string of its encoding looks at least as irregular as ``token``."""
    plain = F.translate(token, "-_", "+/")
    alphabet = F.coalesce(*[F.when(plain.rlike(pattern), F.lit(letters)) for pattern, letters in ENCODINGS.values()])
    string = F.struct(F.length(alphabet).alias("size"), F.length(plain).cast("double").alias("n"),
                      F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c) - 1).alias("codes"))
    return _let(string, _battery)


def _battery(string: Column) -> Column:
    size, n, codes = string["size"], string["n"], string["codes"]
    k = ALPHABET_PARTS

    def first_code(part: Column) -> Column:
        return F.ceil(part * size / k)

    def unevenness(total: Column, part: Column) -> Column:
        lo, hi = first_code(part), first_code(part + 1)
        expected = n * (hi - lo) / size
        return total + F.pow(F.size(F.filter(codes, lambda c: (c >= lo) & (c < hi))) - expected, 2) / expected

    chi_squared = F.aggregate(F.sequence(F.lit(0), F.lit(k - 1)), F.lit(0.0), unevenness)
    spread = 2 / (9 * (k - 1))
    uneven = _tail((F.pow(chi_squared / (k - 1), 1 / 3) - (1 - spread)) / spread ** 0.5)

    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    runs = 1 + F.size(F.filter(pairs, lambda p: (2 * p["a"] >= size) != (2 * p["b"] >= size)))
    both = 2 * F.size(F.filter(codes, lambda c: 2 * c >= size)) * F.size(F.filter(codes, lambda c: 2 * c < size))
    # Without both high and low characters there is one run, and no chance of it.
    broken = F.when(both == 0, F.lit(0.0)).otherwise(
        _let(both, lambda both: 2 * _tail(F.abs(runs - both / n - 1) / F.sqrt(F.greatest(both * (both - n), F.lit(1.0)) / (n * n * (n - 1))))))

    mean = (size - 1) / 2
    together = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - mean) * (p["b"] - mean))
    tied = 2 * _tail(F.abs(together) / ((size * size - 1) / 12 * F.sqrt(n - 1)))
    # The least of three uniform values is this small or smaller with this chance, which is uniform again.
    return 1 - F.pow(1 - F.least(uneven, broken, tied, F.lit(1.0)), 3)


def _band(length: Column) -> Column:
    return sum(((length >= least).cast("int") for least in LENGTH_BANDS), F.lit(0))


@dataclass(frozen=True)
class RandomnessLimits:
    """For each length band, the least p-value from which a string is reported as random."""

    least_p: dict[int, float] = field(default_factory=dict)


def fit_limits(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> RandomnessLimits:
    """Set the limits from all different candidate strings in ``text`` of ``docs``.

    A string counts once, however often it occurs: copies share a p-value, and
    would pass for an excess or a lack of random strings.
    Random strings have uniform p-values, ordinary ones small ones.  In each
    band the upper half of the p-values so tells how many random strings there
    are, and the limit is the lowest at which at most ``false_discoveries`` of
    the strings above it are in excess of them.  Only a table of band and
    p-value step is collected.
    """
    tokens = docs.where(F.col("text").rlike(CANDIDATE)).select(
        F.explode(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("token")).distinct()
    step = F.least(F.floor(_p_value(F.col("token")) * P_STEPS), F.lit(P_STEPS - 1))
    counts = tokens.groupBy(_band(F.length("token")).alias("band"), step.alias("step")).count().collect()
    limits = {}
    for band in {r["band"] for r in counts}:
        steps = [sum(r["count"] for r in counts if r["band"] == band and r["step"] == s) for s in range(P_STEPS)]
        random_per_step = sum(steps[P_STEPS // 2:]) / (P_STEPS - P_STEPS // 2)
        for s in range(P_STEPS // 2 + 1):
            above = sum(steps[s:])
            if above and above - random_per_step * (P_STEPS - s) <= false_discoveries * above:
                limits[band] = s / P_STEPS
                break
    return RandomnessLimits(limits)


def secret_spans(text: Column, limits: RandomnessLimits) -> Column:
    """The secrets in ``text`` by start: structs of ``start``, ``end`` (code points, exclusive), ``kind``, ``match``.

    A null text has none.  Spans of different known formats may overlap;
    strings that only look random are left out where they touch one of those.
    """
    text = F.coalesce(text, F.lit(""))

    def long_enough(span: Column) -> Column:
        return F.length(F.regexp_extract(span["match"], ASSIGNED, 1)) >= LEAST_ASSIGNED

    def random(span: Column) -> Column:
        band = _band(F.length(span["match"]))
        least = F.coalesce(*[F.when(band == b, F.lit(p)) for b, p in limits.least_p.items()], F.lit(2.0))
        return _p_value(span["match"]) >= least

    known = F.concat(
        _spans(text, ASSIGNED, "assign", long_enough), _spans(text, ACCESS_KEY, "access"), _spans(text, HEX_STRING, "hex"))
    if not limits.least_p:
        return F.array_sort(known)
    others = _spans(text, CANDIDATE, "random", random)
    return _let(known, lambda known: F.array_sort(F.concat(known, F.filter(others, lambda r: ~F.exists(
        known, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))))))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every stretch of overlapping ``spans`` replaced by one ``MASK``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def mask(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], gap, F.lit(MASK))).alias("out"))

    def cleaned(spans: Column) -> Column:
        done = F.aggregate(spans, start, mask, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
        return F.when(F.size(spans) > 0, done).otherwise(text)

    return _let(spans, cleaned)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every stored document: counts of the known formats, and the places of all."""
    docs = table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text"), fit_limits(docs)).alias("found"))
    kinds = F.col("found.kind")
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    known = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
