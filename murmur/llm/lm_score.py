"""Scoring texts with a language model over word pieces.

A word's probability is the sum over all ways to put it together from the
pieces of an existing vocabulary, worked out by a forward recursion in log
space.  The pieces' probabilities start from the vocabulary's own scores and
are fitted to the training words.  Words seen in training also have an edge of
their own through the lattice, weighted by how often they occur there.

Word counts grow with the corpus, so they stay in a table.  Each task carries
only the most frequent words, a fixed number; the rest of a text's words, none
of which is frequent, get their scores in a join.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from murmur.llm.storage import saved, table

PIECES = "piece_bpe_32k.model"
WORD_START, TEXT_END = "▁", "</s>"
# The end of a text as an entry of the word counts; no word holds a line feed.
END = b"\n"
# How the numbers of pieces are stored; vocabularies have fewer than 65,536.
NUMBER = np.dtype("<u2")
# Most frequent words that every task carries.
FREQUENT_WORDS = 100_000
# How often piece probabilities are fitted.
FITTING_ROUNDS = 3
# Words counted at a time, so that a task's counts have a bound.
WORDS_AT_ONCE = 300_000


def read_pieces(tokenizer_dir: str | None = None) -> dict[str, float]:
    """Pieces of the stored vocabulary with natural-log probabilities from its scores.

    The scores are ranks, so probabilities follow Zipf's law over them; the
    256 byte pieces and the end of a text come after all others.
    """
    model = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES))
    ranks = {}
    for i in range(model.get_piece_size()):
        piece, special = model.id_to_piece(i), model.is_byte(i) or model.is_control(i)
        if not model.is_unknown(i) and piece != "<s>":
            ranks[piece] = model.get_piece_size() if special or model.get_score(i) < -1e6 else -model.get_score(i)
    total = log(sum(1 / (r + 3) for r in ranks.values()))
    return {piece: -log(r + 3) - total for piece, r in ranks.items()}


class PieceFinder:
    """Finds the pieces that words can be put together from; a piece's number is its place in ``pieces``."""

    def __init__(self, pieces: dict[str, float]):
        self.number = {piece: i for i, piece in enumerate(pieces)}
        self.longest = max(len(p) for p in pieces if not p.startswith("<0x"))

    def found(self, word: bytes) -> tuple[bytes, bytes]:
        """The numbers of the pieces that end at each byte of a word, and how many end there.

        The bytes of a letter that is no piece itself are pieces of their own.
        """
        get = self.number.get
        if word == END:
            return np.array([get(TEXT_END)], NUMBER).tobytes(), b"\1"
        text = WORD_START + word.decode("utf-8", "replace")
        numbers, ends = [], bytearray()
        for end in range(1, len(text) + 1):
            into = [n for i in range(max(0, end - self.longest), end) if (n := get(text[i:end])) is not None]
            letter = text[end - 1]
            size = 1 if letter < "\x80" else len(letter.encode())
            if letter in self.number:
                ends.extend(bytes(size - 1))
            else:
                *first, last = [get(f"<0x{b:02X}>") for b in letter.encode()]
                numbers += first
                ends.extend(b"\1" * len(first))
                into.append(last)
            numbers += into
            ends.append(len(into))
        return np.array(numbers, NUMBER).tobytes(), bytes(ends)


def piece_lengths(pieces: dict[str, float]) -> np.ndarray:
    return np.array([1 if p == TEXT_END or p.startswith("<0x") else len(p.encode()) for p in pieces])


class Lattices:
    """All segmentations of many words at once, from what a :class:`PieceFinder` found in each of them.

    Every byte border of every word is a node, and every piece an edge between
    two of them.  Edges are sorted by how far into their word they end, so each
    step works on the edges of all words that end equally far.
    """

    def __init__(self, numbers: list[bytes], ends: list[bytes], lengths: np.ndarray):
        pieces = np.frombuffer(b"".join(numbers), NUMBER)
        into = np.frombuffer(b"".join(ends), np.uint8)
        sizes = np.array([len(e) for e in ends])
        after = np.cumsum(sizes + 1)
        self.first, self.last = after - sizes - 1, after - 1
        place = np.arange(len(into)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        depth = np.repeat(place, into)
        order = np.argsort(depth, kind="stable")
        self.pieces = pieces[order]
        self.end = np.repeat(np.repeat(self.first, sizes) + place, into)[order]
        self.start = self.end - lengths[self.pieces]
        borders = np.flatnonzero(np.diff(depth[order], prepend=0, append=-1))
        self.steps = [slice(a, b) for a, b in zip(borders[:-1], borders[1:])]

    def forward(self, scores: np.ndarray) -> np.ndarray:
        """The log probability of reaching each node, by a forward recursion in log space."""
        sums = np.zeros(self.last[-1] + 1 if len(self.last) else 0)
        for step in self.steps:
            terms, end = sums[self.start[step]] + scores[self.pieces[step]], self.end[step]
            own = np.flatnonzero(np.diff(end, prepend=-1))
            top = np.maximum.reduceat(terms, own)
            shares = np.exp(terms - np.repeat(top, np.diff(own, append=len(end))))
            sums[end[own]] = top + np.log(np.add.reduceat(shares, own))
        return sums

    def log_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """The natural-log probability of each word over all its segmentations."""
        return self.forward(scores)[self.last]

    def expected_pieces(self, scores: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece occurs in the words, each taken ``times``, on average over the segmentations."""
        sums = self.forward(scores)
        weight, expected = np.zeros(len(sums)), np.zeros(len(scores))
        weight[self.last] = times
        for step in reversed(self.steps):
            pieces, start, end = self.pieces[step], self.start[step], self.end[step]
            share = weight[end] * np.exp(sums[start] + scores[pieces] - sums[end])
            # No two edges between the same nodes end equally far, so each node occurs once.
            weight[start] += share
            expected += np.bincount(pieces, share, len(scores))
        return expected


def with_pieces(words: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Append ``numbers`` and ``ends``, what a :class:`PieceFinder` finds in each ``word``, to be found once only."""

    @F.arrow_udf("numbers binary, ends binary")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = PieceFinder(pieces)
        for batch in batches:
            numbers, ends = zip(*map(finder.found, batch.to_pylist())) if len(batch) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(numbers, pa.binary()), pa.array(ends, pa.binary())], names=["numbers", "ends"])

    return words.withColumn("_found", found("word")).select(*words.columns, "_found.*")


def _words(text: bytes | None) -> list[bytes]:
    """Lower-case (A-Z) words between white space, and the end of the text."""
    return [*(text or b"").lower().split(), END]


def word_counts(docs: DataFrame, training: str) -> DataFrame:
    """``word`` and ``n``, its number in the rows whose column ``training`` is true, for every word of ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted_so_far() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for text, learn in zip(batch["text"], batch["learn"].to_pylist()):
                if learn:
                    counts.update(_words(text.as_py()))
                else:
                    counts.update(dict.fromkeys(_words(text.as_py()), 0))
                if len(counts) > WORDS_AT_ONCE:
                    yield counted_so_far()
        yield counted_so_far()

    rows = docs.select(F.col("text").cast("binary").alias("text"), F.col(training).alias("learn"))
    return rows.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, pieces: dict[str, float], rounds: int = FITTING_ROUNDS) -> dict[str, float]:
    """Fit the pieces' probabilities to all ``words`` by expectation and maximisation.

    ``words`` has the columns of :func:`with_pieces`, and ``n``, how often each
    word counts.  Tasks add up how often they expect each piece; only the
    totals are collected.
    """
    names, lengths = list(pieces), piece_lengths(pieces)
    scores = np.array(list(pieces.values()))
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(len(scores))
            for batch in batches:
                if batch.num_rows:
                    lattices = Lattices(batch["numbers"].to_pylist(), batch["ends"].to_pylist(), lengths)
                    expected += lattices.expected_pieces(scores, batch["n"].to_numpy())
            met = np.flatnonzero(expected)
            yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(expected[met])], names=["piece", "times"])

        totals = words.select("numbers", "ends", "n").mapInArrow(expect, "piece long, times double").groupBy("piece").agg(F.sum("times").alias("times"))
        expected = np.zeros(len(scores))
        for row in totals.collect():
            expected[row["piece"]] = row["times"]
        # Every piece keeps a small share, so that any text can be put together.
        scores = np.log((expected + 0.01) / (expected.sum() + 0.01 * len(scores)))
    return dict(zip(names, scores.tolist()))


def _word_scores(pieces: dict[str, float], total: int, distinct: int) -> Column:
    """log10 probability of each word, from ``numbers``, ``ends`` and ``n``: its own edge through the lattice and those over pieces."""
    lengths, piece_scores = piece_lengths(pieces), np.array(list(pieces.values()))

    @F.arrow_udf("double")
    def scored(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for numbers, ends, n in batches:
            by_pieces = Lattices(numbers.to_pylist(), ends.to_pylist(), lengths).log_probabilities(piece_scores) if len(n) else np.zeros(0)
            with np.errstate(divide="ignore"):
                own = np.log(n.to_numpy(zero_copy_only=False).astype(float))
            yield pa.array((np.logaddexp(own, log(distinct + 1) + by_pieces) - log(total + distinct + 1)) / log(10))

    return scored("numbers", "ends", "n")


def score_texts(docs: DataFrame, training: str, pieces: dict[str, float]) -> DataFrame:
    """Log10 probabilities of all texts under models of the rows whose column ``training`` is true.

    Returns ``doc_id``, ``n_tokens`` (words and the end of the text),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (word frequencies with one added to each) and ``score`` (the lattice over
    pieces and words).  A null text counts as an empty one.  Every row gets a
    row of its own, repeated ids included.
    """
    counts = saved(with_pieces(word_counts(docs, training), pieces), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    # Pieces stand in for words not seen, so each different word counts once, however frequent.
    pieces = fit_pieces(counts.where("n > 0").withColumn("n", F.lit(1)), pieces)
    scores = saved(counts.select("word", "n", _word_scores(pieces, total, distinct).alias("score")), "word-scores")
    top = scores.where("n > 0").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    log_total = log10(total + distinct + 1)
    # Sent to each executor once; its size is bounded by FREQUENT_WORDS.
    frequent = docs.sparkSession.sparkContext.broadcast({
        word: (log10(n + 1) - log_total, score)
        for word, n, score in zip(top["word"].to_pylist(), top["n"].to_pylist(), top["score"].to_pylist())})

    @F.arrow_udf("n_tokens long, n_known long, base double, score double, rare array<struct<word:binary,times:int>>")
    def summed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores_of = frequent.value.get
        for batch in texts:
            sums, rare_words, rare_times, ends = [], [], [], [0]
            for text in batch:
                words = Counter(_words(text.as_py()))
                known, base, score = 0, 0.0, 0.0
                for word, times in words.items():
                    found = scores_of(word)
                    if found is None:
                        rare_words.append(word)
                        rare_times.append(times)
                    else:
                        known += times
                        base += times * found[0]
                        score += times * found[1]
                sums.append((words.total(), known, base, score))
                ends.append(len(rare_words))
            rare = pa.StructArray.from_arrays([pa.array(rare_words, pa.binary()), pa.array(rare_times, pa.int32())], names=["word", "times"])
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            columns = [pa.array([row[i] for row in sums], kind) for i, kind in enumerate(kinds)]
            yield pa.StructArray.from_arrays(
                [*columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)], names=["n_tokens", "n_known", "base", "score", "rare"])

    texts = docs.select("doc_id", summed(F.col("text").cast("binary")).alias("s"))
    texts = saved(texts.select("doc_id", F.monotonically_increasing_id().alias("row"), "s.*"), "text-scores")
    rare = texts.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(scores, "word").select(
        "row", F.lit(None).cast(texts.schema["doc_id"].dataType).alias("doc_id"), F.lit(0).cast("long").alias("n_tokens"),
        F.when(F.col("n") > 0, F.col("times")).otherwise(0).cast("long").alias("n_known"),
        (F.col("times") * (F.log10(F.col("n") + 1) - log_total)).alias("base"), (F.col("times") * F.col("score")).alias("score"))
    parts = texts.drop("rare").unionByName(rare)
    return parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("score").alias("score")).drop("row")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every stored document, learned from six sevenths of them.

    ``held_out`` marks the seventh that the models never saw.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = table(spark, tables_dir, "documents").withColumn("learned", ~held_out)
    return score_texts(docs, "learned", read_pieces()).withColumn("held_out", held_out)
