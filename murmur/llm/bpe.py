"""Byte-pair encoding of whole texts, and decoding.

A merge only ever builds a token of the vocabulary, so two neighbouring bytes
that stand side by side in no token can never end up in one.  Every such pair
is a certain cut: the pieces between cuts are encoded on their own and their
ids put together.  Words repeat, so each task encodes a word once and looks it
up afterwards.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from murmur.llm.storage import saved, table

VOCABULARY = "byte_bpe_50k.json"
# How the vocabulary's byte-level pre-tokenizer splits text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words that a task remembers, and the longest word (in characters) worth remembering.
REMEMBERED = 100_000
LONGEST_REMEMBERED = 60
# Texts whose results a task holds before it hands them on; Spark gives it thousands at a time.
TEXTS_AT_ONCE = 500


def read_vocabulary(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file's text; tasks receive it with their code, so executors need no such file."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class BytePairCoder(dict):
    """Encodes and decodes text with a byte-level vocabulary; its items are the ids of words seen so far."""

    def __init__(self, vocabulary: str):
        super().__init__()
        parts = json.loads(vocabulary)
        self.letters = byte_letters()
        of_letter = {letter: bytes([b]) for b, letter in self.letters.items()}
        self.specials = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ids = parts["model"]["vocab"]
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.specials.values()]))
        for token, i in ids.items():
            self.token_bytes[i] = b"".join(map(of_letter.__getitem__, token))
        for text, i in self.specials.items():
            self.token_bytes[i] = text.encode()
        self.words = regex.compile(WORD_PATTERN).findall
        self.split_specials = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")").split
        self.vocabulary = vocabulary

    # Only encoding needs these, and they take most of the memory.
    @cached_property
    def merge(self) -> Callable[[str], list]:
        """The bare model, which merges a piece as a whole, without splitting it into words."""
        return Tokenizer.from_str(self.vocabulary).model.tokenize

    @cached_property
    def in_some_token(self) -> set[tuple[int, int]]:
        """Pairs of bytes that stand side by side in a token."""
        return {pair for token in self.token_bytes for pair in zip(token, token[1:])}

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        letters = data.decode("latin-1").translate(self.letters)
        known = self.in_some_token
        cuts = [i for i, pair in enumerate(zip(data, data[1:]), 1) if pair not in known]
        coded = b"".join([
            token.id.to_bytes(4, "little")
            for start, end in zip([0, *cuts], [*cuts, len(letters)]) for token in self.merge(letters[start:end])])
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = coded
        return coded

    def encode(self, text: str) -> bytes:
        """The token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not any(special in text for special in self.specials):
            return b"".join(map(self.__getitem__, self.words(text)))
        return b"".join(
            self.specials[part].to_bytes(4, "little") if part in self.specials else
            b"".join(map(self.__getitem__, self.words(part)))
            for part in self.split_specials(text))

    def decode(self, ids: bytes) -> str:
        """The text of token ids given in the form that :meth:`encode` returns."""
        tokens = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


def in_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same values in arrays of at most ``TEXTS_AT_ONCE``."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def encode(text: Column, vocabulary: str) -> Column:
    """The token ids of ``text`` as a binary of little-endian unsigned 32-bit integers.

    They equal the ids that the vocabulary's own tokenizer gives without added
    special tokens; the text of a special token occurring in a document is
    that token.  A null text gives null, an empty one no ids.
    """

    @F.arrow_udf("binary")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = BytePairCoder(vocabulary)
        for batch in in_parts(texts):
            yield pa.array([None if (t := v.as_py()) is None else coder.encode(t) for v in batch], pa.binary())

    return encoded(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text that token ids, given as :func:`encode` returns them, stand for; null ids give null."""

    @F.arrow_udf("string")
    def decoded(given: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = BytePairCoder(vocabulary)
        for batch in in_parts(given):
            yield pa.array([None if (i := v.as_py()) is None else coder.decode(i) for v in batch], pa.string())

    return decoded(ids)


def encoded_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of the token ids and of the text decoded from them, per document.

    A null text counts as an empty one.  Other columns are not used.
    """
    # Stored before it is decoded, so that tasks hold the tables for one of the two at a time.
    coded = saved(docs.select("doc_id", encode(F.coalesce("text", F.lit("")), vocabulary).alias("ids")), "token-ids")
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents encoded and decoded again."""
    return encoded_documents(table(spark, tables_dir, "documents"), read_vocabulary())
