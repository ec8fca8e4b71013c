"""Passages of test items against a plain search in every text."""

import random
import re

from murmur.llm import decontaminate as D


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text, items):
    """Number of words, the numbers of those in a passage, and the items found."""
    own, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        given = plain_words(item_text)
        length = min(10, len(given))
        windows = {tuple(given[i:i + length]) for i in range(len(given) - length + 1)} if given else set()
        for i in range(len(own) - length + 1):
            if tuple(own[i:i + length]) in windows:
                hit.update(range(i, i + length))
                found.add(item)
    return len(own), hit, found - {None}


def random_rows():
    rng = random.Random(4)

    def text(n):
        return "".join(rng.choice(["ab", "Cd", "é", "x1", "İ", "Zz"]) + rng.choice([" ", ", ", "\n", "'"]) for _ in range(n))

    items = [(i, text(rng.choice([5, 9, 10, 11, 25]))) for i in range(12)]
    items += [(1, text(14)), (20, items[3][1]), (None, text(12)), (21, None), (22, " ?! "), items[0]]
    docs = []
    for i in range(60):
        passage = items[i % 14][1] if i % 3 else ""
        docs.append((i, text(rng.randrange(12)) + (passage.upper() if i % 5 == 0 else passage) + text(3)))
    return docs, items


def test_passages_equal_a_plain_search(spark, monkeypatch):
    docs, items = random_rows()
    docs += [(100, None), (101, ""), (102, "..."), (None, items[4][1]), (3, items[2][1]), (3, items[2][1])]
    given = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, row int, window string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((str(i), n, tuple(sorted(hit)), tuple(sorted(found))) for i, t in docs for n, hit, found in [plain_search(t, items)])
    for at_once in (D.WINDOWS_AT_ONCE, 40):
        monkeypatch.setattr(D, "WINDOWS_AT_ONCE", at_once)
        rows = D.find_passages(given, tests).collect()
        found = [(str(r.doc_id), r.n_words, tuple(w for p in r.passages for w in range(p.start, p.end)), tuple(sorted(r["items"]))) for r in rows]
        assert sorted(found) == expected
        assert all(a.end < b.start for r in rows for a, b in zip(r.passages, r.passages[1:]))
    clean = D.without_contaminated(given, tests)
    assert clean.columns == given.columns
    assert sorted(map(str, [r.doc_id for r in clean.collect()])) == sorted(i for i, _, hit, _ in expected if not hit)


def test_passages_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Before, {item.upper()}! After"), (2, f"{item} {item}"), (3, "  clean text. "), (4, None), (5, f"{item[4:]}é {item}")]
    docs = spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, passages string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = D.without_passages(docs, items)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == {
        1: "Before, ! After", 2: "", 3: "  clean text. ", 4: None, 5: f"{item[4:]}é "}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [tuple(r)[:2] for r in D.find_passages(docs, items.limit(0)).collect()] == [(1, 2)]
    assert D.find_passages(docs.limit(0), items).collect() == []


def test_very_long_text(spark):
    item = " ".join(f"w{i}" for i in range(12))
    text = " ".join(f"v{i % 5000}" for i in range(60_000)) + " " + item
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = D.find_passages(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).first()
    assert (row.n_words, [tuple(p) for p in row.passages], row["items"]) == (60_012, [(60_000, 60_012)], [7])
