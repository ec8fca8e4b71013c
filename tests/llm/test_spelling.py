"""Spelling variants against a comparison of every pair of words."""

import random
import re
from collections import Counter

from murmur.llm import spelling as S


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts):
    lower = str.maketrans(S.UPPER, S.LOWER)
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = {}
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        form = min(others, key=lambda o: (-counts[o], o), default=None)
        found[w] = (form if form and counts[form] >= 2 * n else None, n, len(others))
    rows = []
    for w, (form, n, n_near) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        rows.append((w, form, root, n, n_near, counts[form] if form else None))
    return sorted(rows)


def texts():
    rng = random.Random(9)
    words = ["".join(rng.choice("abcéÀ÷") for _ in range(rng.randrange(4, 8))) for _ in range(60)]
    for _ in range(300):
        w = rng.choice(words)
        i = rng.randrange(len(w))
        words.append(rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("abcÀ") + w[i:], w[:i] + "b" + w[i + 1:], w[::-1]]))
    chain = ["letters"] * 200 + ["lettars"] * 90 + ["lattars"] * 40 + ["lattarz"] * 15 + ["mattarz"] * 5
    every = chain + rng.choices(words, k=4000) + ["Letters", "BAAAA", "baaaa", "Baaaa"]
    rng.shuffle(every)
    return [rng.choice([" ", ", ", "1", "Ā"]).join(every[i:i + 50]) for i in range(0, len(every), 50)] + [None, "", "?"]


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    given = texts()
    docs = spark.createDataFrame([(t, 1, "x") for t in given], "text string, n int, word string")
    expected = plain_variants(given)
    assert {r[2] for r in expected if r[0] == "mattarz"} == {"letters"}
    for at_once in (S.WORDS_AT_ONCE, 2):
        monkeypatch.setattr(S, "WORDS_AT_ONCE", at_once)
        found = S.spelling_variants(docs)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert sorted(map(tuple, found.collect())) == expected


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert S.spelling_variants(docs).collect() == [] == S.spelling_variants(docs.limit(0)).collect()


def test_very_long_text(spark):
    docs = spark.createDataFrame([("letters " * 300_000 + "Lettars\n" * 5,)], "text string")
    assert sorted(map(tuple, S.spelling_variants(docs).collect())) == [
        ("lettars", "letters", "letters", 5, 1, 300_000), ("letters", None, "letters", 300_000, 1, None)]


def test_words_are_not_broadcast(spark):
    words = spark.createDataFrame([("letters", 9), ("lettars", 3)], "word string, n long")
    near = S.near_words(words)
    assert [r.asDict() for r in near.collect()] == [{"word": "lettars", "n": 3, "other": "letters", "other_n": 9}]
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
