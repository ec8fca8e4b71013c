"""Language identification: held-out accuracy, fallback to letter sequences, odd rows."""

import os
from collections import Counter

import numpy as np

from murmur.llm import language_id
from murmur.llm.language_id import SMOOTHING, WordScorer, document_languages, fit, identify


def test_held_out_accuracy(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "lang")
    found = document_languages(spark, tables).join(docs, "doc_id").where("held_out").collect()
    assert len(found) > 250
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_unknown_words_fall_back_to_letter_sequences(spark):
    rows = [("the thing with thorough thoughts", "en"), ("sich schon schnell schlafen", "de"), (None, "en"), ("no label", None)]
    model = fit(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en"]
    texts = ["thoth", "schosch", "", None, "12 !? 5²", "THE", "sich " * 100_000]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id int, text string, score double")
    found = {r.doc_id: r.found.asDict() for r in docs.select("doc_id", identify(docs.text, model).alias("found")).collect()}
    assert [found[i]["lang_pred"] for i in range(len(texts))] == ["en", "de", "und", "und", "und", "en", "de"]
    assert found[2]["score"] == 0


def test_forgetting_unknown_words_changes_nothing(spark, monkeypatch):
    rows = [("the thing with thorough thoughts", "en"), ("sich schon schnell schlafen", "de")]
    model = fit(spark.createDataFrame(rows, "text string, lang string"))
    texts = [f"thou{chr(97 + i % 26)}{chr(97 + i // 26)} sch" for i in range(200)]
    whole = list(map(language_id.WordScorer(model).predict, texts))
    monkeypatch.setattr(language_id, "REMEMBERED", 3)
    monkeypatch.setattr(language_id, "WORDS_AT_ONCE", 2)
    assert list(map(language_id.WordScorer(model).predict, texts)) == whole


def test_no_labelled_rows(spark):
    docs = spark.createDataFrame([("text", None)], "text string, lang string")
    assert docs.select(identify(docs.text, fit(docs))["lang_pred"]).first()[0] == "und"
    assert docs.where("false").select(identify(docs.text, fit(docs))).collect() == []


def test_every_word_of_the_sample_is_known_by_its_own_frequency(spark):
    # Made-up words, more of them than one text would hold.
    rows = [(" ".join(f"{stem}{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}" for i in range(n, n + 50)), lang)
            for lang, stem in (("xx", "zu"), ("yy", "ke")) for n in range(0, 100, 25)]
    model = fit(spark.createDataFrame(rows, "text string, lang string"))
    counts = {lang: Counter(w for text, own in rows if own == lang for w in text.split()) for lang in ("xx", "yy")}
    different = len(counts["xx"] | counts["yy"])
    scorer = WordScorer(model)
    assert len(model.words) == different
    for word in counts["xx"] | counts["yy"]:
        expected = [np.log((c[word] + SMOOTHING) / (c.total() + SMOOTHING * different)) for c in counts.values()]
        assert np.allclose(scorer.scores[scorer[word]], expected, atol=1e-5)


def test_letter_sequences_count_as_often_as_their_words(spark):
    rows = [("abba abba cab", "xx"), ("bab 12 abba", "yy"), ("cab", "yy")] * 3
    model = fit(spark.createDataFrame(rows, "text string, lang string"))
    counts = {lang: Counter(
        f" {word} "[i:i + size] for text, own in rows if own == lang for word in language_id.LETTERS.findall(text)
        for size in range(1, 6) for i in range(len(word) + 3 - size)) for lang in ("xx", "yy")}
    assert sorted(model.grams) == sorted(counts["xx"] | counts["yy"])
    for gram, scores in zip(model.grams, model.gram_scores):
        expected = [np.log((c[gram] + SMOOTHING) / (c.total() + SMOOTHING * len(model.grams))) for c in counts.values()]
        assert np.allclose(scores, expected, atol=1e-5)
