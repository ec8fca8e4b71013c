"""Tree fingerprints: equality at the root, likeness and the place of an edit."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmur.llm.text_tree import CLAUSE, TextTree, compared

def patched(text, other, edits):
    """``text`` with the bytes of ``other`` in every edited place."""
    parts, at = [], 0
    for start, end, other_start, other_end in edits:
        parts += [text[at:start], other[other_start:other_end]]
        at = end
    return b"".join([*parts, text[at:]])


TEXTS = st.text(st.sampled_from("abc ,.\n\té"), max_size=200).map(str.encode)


@settings(max_examples=300, deadline=None)
@given(TEXTS, TEXTS)
def test_roots_and_likeness_tell_equal_texts(a, b):
    assert b"".join(CLAUSE.findall(a)) == a
    x, y = TextTree.of(a), TextTree.of(b)
    assert (x.root == y.root) == (a == b) == (x.likeness(y) == 1)
    assert 0 <= x.likeness(y) == y.likeness(x) <= 1
    assert patched(a, b, x.edits(y)) == b and (not x.edits(y)) == (a == b)
    assert sum(n for _, n in x.sections) == sum(n for _, n in x.clauses) == sum(n for _, n in x.paragraphs) == len(a)


def test_an_edit_is_located_and_leaves_the_rest_alike(spark):
    lines = [f"line {i} tells of number {i * i}, and of nothing else." for i in range(200)]
    changed = [*lines]
    for i in (20, 150):
        changed[i] = f"line {i} was edited, and tells of nothing else."
    changed.insert(90, "This line is new.")
    text, other = "\n".join(lines), "\n".join(changed)
    rows = spark.createDataFrame([(text, other, None), (None, "", "x"), ("", "x", None)], "a string, b string, c string")
    first, second, third = (r[0] for r in rows.select(compared(F.col("a"), F.col("b"), F.col("c"))).collect())
    edited = first.others[0]
    assert 0.96 < edited.likeness < 1 and first.others[1].likeness == 0
    assert [other[e.other_start:e.other_end].split("\n")[0] for e in edited.edits] == [changed[20], changed[90], changed[151]]
    assert patched(text.encode(), other.encode(), edited.edits).decode() == other
    assert second.others[0].likeness == 1 and second.others[0].edits == []
    assert third.fingerprint == second.fingerprint == third.others[1].fingerprint


@pytest.mark.parametrize("letters", ["的一是不了人我在有他这为之大来以个中上们", "0123456789abcdef", "กขคงจฉชซญฎฏฐ"])
def test_an_edit_in_a_text_without_spaces_leaves_the_rest_alike(letters):
    draw = random.Random(2)
    text = "".join(draw.choice(letters) for _ in range(3000))
    for other in (text[:1500] + "x" + text[1501:], text[:1500] + "x" + text[1500:], text[:1500] + text[1501:]):
        a, b = text.encode(), other.encode()
        edits = TextTree.of(a).edits(TextTree.of(b))
        assert TextTree.of(a).likeness(TextTree.of(b)) > 0.9
        assert len(edits) == 1 and edits[0][1] - edits[0][0] < 400 and patched(a, b, edits) == b


def test_very_long_and_repetitive_texts():
    for piece in (b"a", b"the same line\n", b"\n", b"no, no, no "):
        text = piece * 200_000
        other = text[:1_000_000 // 7] + b"changed" + text[1_000_000 // 7:]
        a, b = TextTree.of(text), TextTree.of(other)
        assert patched(text, other, a.edits(b)) == other and 0.9 < a.likeness(b) < 1
