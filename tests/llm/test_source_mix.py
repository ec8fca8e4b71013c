"""Source mixing against budgets worked out by hand."""

from collections import Counter

import pytest

from murmur.llm.source_mix import mix

SIZES = {("en", "web1"): 4000, ("en", "web2"): 200, ("de", "web1"): 300, ("de", "books1"): 500, (None, None): 100}


def documents(spark):
    rows = [(i, "word " * 10, lang, source, "x", 5) for i, (lang, source) in enumerate(k for k, n in SIZES.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch string, tokens int")


def taken(rows):
    return Counter((r["lang"], r["source"]) for r in rows)


def test_shortages_go_to_siblings_before_ancestors(spark):
    docs = documents(spark)
    rows = mix(docs, token_share=3000 / 5100, most_epochs=2).collect()
    # 1,000 documents for each of the domains "web", "books" and "": the last has 200 with its repeats,
    # "books" 1,000, and the 800 left go to the other two, of which only "web" has room.
    found = taken(rows)
    assert found[(None, None)] == 200 and found[("de", "books1")] == pytest.approx(1000, abs=1)
    # Within "web", 900 for each language; German has 600, so English gets the rest, and its second source fills up first.
    assert found[("de", "web1")] == 600
    assert found[("en", "web2")] == 400
    assert found[("en", "web1")] == pytest.approx(3000 - 200 - 1000 - 600 - 400, abs=2)
    assert Counter(r.doc_id for r in rows if r.source == "books1").most_common(1)[0][1] == 2


def test_weights_seed_and_whole_epochs(spark):
    docs = documents(spark)
    rows = mix(docs, {"domain": {"web": 3, "": 0}, "source": {"web2": 0}}, token_share=0.2, seed=1).collect()
    found = taken(rows)
    assert (None, None) not in found and ("en", "web2") not in found
    assert found[("de", "books1")] == pytest.approx(255, abs=2)
    assert sorted(rows) == sorted(mix(docs, {"domain": {"web": 3, "": 0}, "source": {"web2": 0}}, token_share=0.2, seed=1).collect())
    assert len(mix(docs, most_epochs=1, token_share=1).collect()) == 5100
    assert mix(docs.where("false")).collect() == []


def test_weights_leave_a_used_up_source_whole(spark):
    """The budget, divided by the weight and multiplied again, is rounded to less than the source has."""
    size = next(n for n in range(1, 1000) if n / 0.7 * 0.7 < n)
    docs = spark.createDataFrame([(i, "word", "en", "web1") for i in range(size)], "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in mix(docs, {"source": {"web1": 0.7}}, most_epochs=1).collect()) == list(range(size))
