"""Grouping the spelling variants of words found in a corpus.

Two words are near when one edit (a letter inserted, deleted or replaced) turns
one into the other.  Seen as binary vectors of their letters, repeats counted,
such words differ in at most two dimensions.  The dimensions are partitioned,
and a word's signatures are its vector without any two of the parts, for every
choice of two: near words agree in one of these at least.  Words meet in an
equality join on signatures and are then compared letter by letter.

Joins are sort-merge joins on purpose: the compressed files of the words look
small enough to broadcast when their rows, repeated for every signature, would
fill the driver's memory.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import saved

# Letters, with those of the Latin-1 supplement and the two signs between them.
WORD = r"[A-Za-zÀ-ÿ]+"
NOT_WORD = r"[^A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_TIMES = 5, 3
# A word is a variant of a near one that occurs at least so many times as often.
VARIANT_RATIO = 2
# Parts of the 64 dimensions; more of them make signatures more telling, and more numerous.
PARTS = 8
MASKS = [sum(1 << bit for bit in range(part, 64, PARTS)) for part in range(PARTS)]
# Words with equal vectors (of the same letters, mostly) that are compared at a time.
WORDS_AT_ONCE = 256


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES) -> DataFrame:
    """``word`` and ``n``, its occurrences in all of ``text``; A-Z are lower-cased.

    Words of fewer than ``least_letters`` letters or ``least_times`` occurrences are left out.
    """
    # The outer form, as for the other one Spark adds a filter on the array's size, which splits all texts twice.
    found = docs.select(F.explode_outer(F.split(F.translate("text", UPPER, LOWER), NOT_WORD, -1)).alias("word"))
    return found.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_times)


def _classes(words: DataFrame) -> DataFrame:
    """Words with equal ``vector`` and ``length``, in groups of bounded size."""
    # The first, second, ... occurrence of a letter are dimensions of their own; 64 bits hold them, several to a bit.
    # Where two changes fall on one bit they cancel out, so vectors differ in two bits at most all the same.
    vector = ("aggregate(transform(letters, (c, i) -> shiftleft(1L, CAST(pmod(ascii(c) + 23 * (i - array_position(letters, c) + 1), 64) AS INT))),"
              " 0L, (v, bit) -> v ^ bit)")
    words = words.withColumn("letters", F.array_sort(F.split("word", "")))
    words = words.select("word", "n", F.expr(vector).alias("vector"), F.length("word").alias("length"))
    sizes = words.groupBy("vector", "length").agg(F.ceil(F.count("*") / WORDS_AT_ONCE).alias("groups"))
    words = words.join(sizes.hint("merge"), ["vector", "length"]).withColumn("group", F.pmod(F.xxhash64("word"), "groups"))
    return words.groupBy("vector", "length", "group").agg(F.collect_list(F.struct("word", "n")).alias("words"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that one edit apart, as ``word``, ``n``, ``other`` and ``other_n``, once each."""
    classes = saved(_classes(words), "letter-vectors")
    pairs = list(combinations(range(PARTS), 2))
    signatures = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col("vector").bitwiseAND(
        F.lit(_signed(~(MASKS[i] | MASKS[j]) % (1 << 64)))).alias("kept")) for i, j in pairs])
    signed = classes.withColumn("s", F.explode(signatures)).select("*", "s.*").drop("s")
    a, b = signed.alias("a"), signed.alias("b")
    masks = F.array(*[F.lit(_signed(m)) for m in MASKS])
    differing = F.col("a.vector").bitwiseXOR(F.col("b.vector"))
    in_i, in_j = (differing.bitwiseAND(F.get(masks, F.col(f"a.{part}"))) != 0 for part in "ij")
    order = F.struct("a.vector", "a.length", "a.group") <= F.struct("b.vector", "b.length", "b.group")
    # Vectors that differ in one part or none have several signatures in common; the first of them counts.
    first = (in_i | (F.col("a.i") == 0)) & (in_j | (F.col("a.j") == 1))
    met = a.join(b.hint("merge"), ["i", "j", "kept"]).where(
        order & first & (F.bit_count(differing) <= 2) & (F.abs(F.col("a.length") - F.col("b.length")) <= 1))
    itself = (F.struct("a.vector", "a.length", "a.group") == F.struct("b.vector", "b.length", "b.group")).alias("itself")
    met = met.select("a.words", F.col("b.words").alias("others"), itself)
    met = met.select(F.explode_outer("words").alias("w"), "others", "itself").select("w", F.explode_outer("others").alias("o"), "itself")
    near = met.where((~F.col("itself") | (F.col("w.word") < F.col("o.word"))) & (F.levenshtein("w.word", "o.word", 1) == 1))
    return near.select("w.word", "w.n", F.col("o.word").alias("other"), F.col("o.n").alias("other_n"))


def _followed(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the chain of ``form`` that begins at the word.

    Each turn doubles the steps taken.  Since every form is more frequent than
    its word by ``VARIANT_RATIO``, few turns reach the end.
    """
    roots = saved(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next")).where("root <> next")
        if further.isEmpty():
            return roots
        moved = roots.join(further.hint("merge"), "root", "left")
        roots = saved(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES) -> DataFrame:
    """The words of ``text`` in ``docs``, each with the word that it seems to be a variant of.

    Returns ``word``, ``form`` (the near word that occurs most often, ties to
    the first in code point order, if it occurs ``VARIANT_RATIO`` times as often
    as the word; else null), ``root`` (the last word reached by following
    forms), ``n``, ``n_near`` (how many words are near) and ``form_n``.  Null
    texts have no words; repeated rows count each time.
    """
    words = saved(word_counts(docs, least_letters, least_times), "words")
    near = near_words(words)
    both = F.explode(F.array(
        F.struct("word", F.col("other").alias("form"), F.col("other_n").alias("form_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("form"), F.col("n").alias("form_n"))))
    most = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form")))
    best = near.select(both.alias("p")).select("p.*").groupBy("word").agg(F.count("*").alias("n_near"), most.alias("most"))
    found = words.join(best.hint("merge"), "word", "left")
    often = -F.col("most.less") >= VARIANT_RATIO * F.col("n")
    forms = saved(found.select(
        "word", F.when(often, F.col("most.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("most.less")).alias("form_n")), "forms")
    return forms.join(_followed(forms).hint("merge"), "word").select("word", "form", "root", "n", "n_near", "form_n")
