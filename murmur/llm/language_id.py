"""Language identification by known words first and letter sequences for the rest.

A word seen in training is scored by how often each language uses it.  A word
never seen falls back to the letter sequences it is made of: from left to
right the longest known sequence is taken, of ``LONGEST_GRAM`` letters or
else of progressively fewer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from murmur.llm.storage import table

UNDETERMINED = "und"
# Labelled documents per language, at most, that the model is fitted on.
TRAINING_DOCUMENTS = 5_000
LONGEST_GRAM = 5
SMOOTHING = 0.5
# The words of one text are not independent: beyond this many, more of them add no confidence.
TELLING_WORDS = 20
# Words read at a time, and words whose scores a task remembers.
WORDS_AT_ONCE = 1 << 16
REMEMBERED = 100_000

LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of words and letter sequences, a column for each of ``languages``.

    Words are held as sorted 64-bit hashes, so that tasks have room for all of them.
    """

    languages: list[str]
    words: np.ndarray
    word_scores: np.ndarray
    grams: list[str]
    gram_scores: np.ndarray


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"], batch["text"]):
            words.setdefault(lang.as_py(), Counter()).update(LETTERS.findall(text.as_py().lower()))
        for lang, found in words.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "item": list(found), "n": list(found.values())})


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter sequences of words, with a count for each language as the words have them."""
    for batch in batches:
        columns = batch.schema.names[1:]
        rows: dict[str, int] = {}
        words, grams = [], []
        for i, word in enumerate(batch["item"].to_pylist()):
            padded = f" {word} "
            found = [rows.setdefault(padded[at:at + size], len(rows))
                     for size in range(1, LONGEST_GRAM + 1) for at in range(len(padded) - size + 1)]
            words += [i] * len(found)
            grams += found
        counts = [np.zeros(len(rows), dtype=np.int64) for _ in columns]
        for total, column in zip(counts, columns):
            np.add.at(total, grams, batch[column].to_numpy()[words])
        yield pa.RecordBatch.from_pydict({"item": list(rows)} | dict(zip(columns, counts)))


def _log_frequencies(known: pa.Table, columns: list[str]) -> np.ndarray:
    smoothed = np.zeros((len(known), len(columns)), dtype=np.float32)
    for i, column in enumerate(columns):
        counts = known[column].to_numpy()
        smoothed[:, i] = np.log((counts + SMOOTHING) / (counts.sum() + SMOOTHING * max(len(counts), 1)))
    return smoothed


def _digest(word: str) -> np.uint64:
    """The same hash of a word as Spark's xxhash64 gives, without its sign."""
    return np.uint64(xxh64_intdigest(word, 42))


def fit(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows that lack either are ignored.

    Of each language, a random sample of about ``max_documents`` rows is read.
    The model holds every word and letter sequence of the sample, which
    bounds its size too.
    """
    labelled = labelled.select("text", "lang").where("lang IS NOT NULL")
    given = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(given)
    sample = labelled.sampleBy("lang", {k: min(1.0, max_documents / n) for k, n in given.items()}, seed=11)
    if not languages:
        nothing = np.zeros((0, 0), dtype=np.float32)
        return LanguageModel([], np.zeros(0, dtype=np.uint64), nothing, [], nothing)
    columns = [f"n{i}" for i in range(len(languages))]
    counts = sample.where("text IS NOT NULL").mapInArrow(_count_words, "lang string, item string, n long")
    by_word = counts.groupBy("item").agg(*[
        F.sum(F.when(F.col("lang") == k, F.col("n")).otherwise(0)).alias(c) for c, k in zip(columns, languages)]).persist()
    # Only the hashes of words are collected, in Arrow form.
    words = by_word.select(F.xxhash64("item").alias("item"), *columns).toArrow()
    # Counted from the different words, so that no task holds the letter sequences of whole texts.
    grams = by_word.mapInArrow(_count_grams, by_word.schema).groupBy("item").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    by_word.unpersist()
    hashes = words["item"].to_numpy().astype(np.uint64)
    order = hashes.argsort()
    return LanguageModel(
        languages, hashes[order], _log_frequencies(words, columns)[order], grams["item"].to_pylist(), _log_frequencies(grams, columns))


class WordScorer(dict):
    """Row numbers, in ``scores``, of the words met so far; each word is scored when it is first met."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.grams = dict(zip(model.grams, range(len(model.grams))))
        self.scores = np.zeros((REMEMBERED + WORDS_AT_ONCE, len(model.languages)), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        known, digest = self.model.words, _digest(word)
        at = known.searchsorted(digest)
        if at < len(known) and known[at] == digest:
            self.scores[row] = self.model.word_scores[at]
        else:
            self.scores[row] = self.model.gram_scores[self._longest_known(f" {word} ")].sum(axis=0)
        return row

    def _longest_known(self, padded: str) -> list[int]:
        """From left to right, the longest known letter sequences that make up a word."""
        found, at = [], 0
        while at < len(padded):
            for size in range(LONGEST_GRAM, 0, -1):
                known = self.grams.get(padded[at:at + size])
                if known is not None:
                    found.append(known)
                    break
            at += size
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        # Signs such as a raised 2 count as parts of words but are no letters.
        if not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        words = LETTERS.findall(text.lower())
        total = np.zeros(len(self.model.languages))
        for first in range(0, len(words), WORDS_AT_ONCE):
            if len(self) > REMEMBERED:
                self.clear()
            rows = list(map(self.__getitem__, words[first:first + WORDS_AT_ONCE]))
            total += self.scores[rows].sum(axis=0, dtype=np.float64)
        total *= min(len(words), TELLING_WORDS) / len(words)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``, the probability (0 to 1) of that language given the text.

    A text that is null or has no letters is ``und`` with score 0, and so is
    every text when the model knows no language.  Between equally likely
    languages the first in alphabetical order is taken.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identified(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = WordScorer(model)
        for batch in texts:
            found = [scorer.predict(t.as_py()) if model.languages else (UNDETERMINED, 0.0) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64())],
                names=["lang_pred", "score"])

    # Marked so that Spark doesn't move a filter on the result below the function and run it twice.
    return identified.asNondeterministic()(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every stored document, learned from two thirds of them.

    ``held_out`` marks the third that the model never saw, to measure it on.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = fit(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
