"""Encoding equals the tokenizer library's own, and decoding gives the text back."""

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from murmur.llm.bpe import TEXTS_AT_ONCE, VOCABULARY, BytePairCoder, encoded_documents, in_parts, read_vocabulary

CODER = BytePairCoder(read_vocabulary())
LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
ODD_TEXTS = [
    "", " ", "  \n\n x", "don't I'LL we've 's", "!'s ?'t", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endof text|>",
    "Straße ñandú 日本語 👩‍👩‍👧 ​  x", "1234567 3.14e-7", "\x00\x01\x7f", "é" * 300, "qzxjv" * 500, "a" * 5000, "\r\n\t end ",
]


def library_ids(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text(st.sampled_from("ab'st <|endoftxé!?1\n\t日"), max_size=60)))
def test_ids_equal_the_library(text):
    coded = CODER.encode(text)
    assert np.frombuffer(coded, dtype="<u4").tolist() == library_ids(text)
    assert CODER.decode(coded) == text


def test_documents_with_odd_texts(spark):
    rows = [(i, t, "x") for i, t in enumerate([*ODD_TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = {r.doc_id: tuple(r)[1:] for r in encoded_documents(docs, read_vocabulary()).collect()}
    for i, text, _ in rows:
        ids = library_ids(text or "")
        digest = sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert found[i] == (len(ids), digest, sha256((text or "").encode()).hexdigest())


def test_memory_of_words_is_bounded(monkeypatch):
    monkeypatch.setattr("murmur.llm.bpe.REMEMBERED", 3)
    coder = BytePairCoder(read_vocabulary())
    text = " ".join(f"word{i}" for i in range(50))
    assert coder.decode(coder.encode(text)) == text
    assert len(coder) <= 3


def test_tasks_hand_on_results_in_parts(spark):
    """However many texts a task is given at a time, it holds the results of few."""
    texts = [f"text {i}" for i in range(2 * TEXTS_AT_ONCE + 1)]
    parts = list(in_parts(iter([pa.array(texts), pa.array([], pa.string())])))
    assert [len(part) for part in parts] == [TEXTS_AT_ONCE, TEXTS_AT_ONCE, 1]
    assert [text for part in parts for text in part.to_pylist()] == texts
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.decoded_sha256 for r in encoded_documents(docs, read_vocabulary()).collect()}
    assert found == {i: sha256(text.encode()).hexdigest() for i, text in enumerate(texts)}
