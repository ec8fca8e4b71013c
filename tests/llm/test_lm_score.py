"""Text probabilities against sums over all segmentations, written out."""

from math import exp, isclose, log, log10

import numpy as np

from murmur.llm import lm_score
from murmur.llm.lm_score import END, Lattices, PieceFinder, fit_pieces, piece_lengths, read_pieces, score_texts, with_pieces

SMALL = {p: log(w) for p, w in {"▁": 0.1, "▁a": 0.2, "a": 0.1, "b": 0.1, "ab": 0.2, "▁ab": 0.1, "</s>": 0.1}.items()}
SMALL |= {f"<0x{b:02X}>": log(0.1 / 256) for b in range(256)}


def all_segmentations(word):
    if not word:
        return 1.0
    return sum(exp(SMALL[word[:i]]) * all_segmentations(word[i:]) for i in range(1, len(word) + 1) if word[:i] in SMALL)


def log_probabilities(words, pieces):
    numbers, ends = zip(*map(PieceFinder(pieces).found, words))
    return Lattices(numbers, ends, piece_lengths(pieces)).log_probabilities(np.array(list(pieces.values())))


def test_lattice_sums_over_all_segmentations():
    words = ["a", "ab", "abab", "", "aabba", "é", "a" * 5000]
    found = log_probabilities([w.encode() for w in words] + [END], SMALL)
    for word, score in zip(words[:5], found):
        assert isclose(exp(score), all_segmentations("▁" + word))
    assert isclose(found[5], SMALL["▁"] + 2 * log(0.1 / 256))
    assert found[6] < -5000 and isclose(found[7], SMALL["</s>"])


def test_expected_pieces_equal_a_sum_over_all_segmentations():
    def segmentations(word):
        return [[]] if not word else [[word[:i], *rest] for i in range(1, len(word) + 1) if word[:i] in SMALL for rest in segmentations(word[i:])]

    words, times = ["abab", "b", "aab"], np.array([5, 2, 1])
    expected = dict.fromkeys(SMALL, 0.0)
    for word, n in zip(words, times):
        weights = {tuple(s): exp(sum(SMALL[p] for p in s)) for s in segmentations("▁" + word)}
        for pieces, weight in weights.items():
            for p in pieces:
                expected[p] += n * weight / sum(weights.values())
    numbers, ends = zip(*[PieceFinder(SMALL).found(w.encode()) for w in words])
    found = Lattices(numbers, ends, piece_lengths(SMALL)).expected_pieces(np.array(list(SMALL.values())), times)
    assert np.allclose(found, list(expected.values()))


def test_fitting_raises_the_likelihood_and_keeps_a_distribution(spark):
    words = [(b"abab", 5), (b"b", 2), (END, 3), ("aé".encode(), 1)]
    fitted = fit_pieces(with_pieces(spark.createDataFrame(words, "word binary, n long"), SMALL), SMALL)
    assert isclose(sum(map(exp, fitted.values())), 1)
    total = [log_probabilities([w for w, _ in words], p) @ [n for _, n in words] for p in (SMALL, fitted)]
    assert total[1] > total[0]
    assert isclose(sum(map(exp, read_pieces().values())), 1)


def test_scores_equal_a_sum_over_all_segmentations(spark, monkeypatch):
    """With pieces as they are given, a word's probability is that of its count and its segmentations, mixed."""
    monkeypatch.setattr(lm_score, "fit_pieces", lambda words, pieces: pieces)
    docs = spark.createDataFrame([(1, "ab ab b", True), (2, "AB aab", False), (3, None, False)], "doc_id long, text string, learn boolean")
    counts, n, v = {"ab": 2, "b": 1, None: 1}, 4, 3
    chance = lambda w: (counts.get(w, 0) + (v + 1) * (all_segmentations("▁" + w) if w else exp(SMALL["</s>"]))) / (n + v + 1)
    found = {r.doc_id: r.score for r in score_texts(docs, "learn", SMALL).collect()}
    for i, words in {1: ["ab", "ab", "b", None], 2: ["ab", "aab", None], 3: [None]}.items():
        assert isclose(found[i], sum(log10(chance(w)) for w in words))


def test_pieces_are_fitted_to_all_words(spark):
    """However many rarer words there are, letters of the others count."""
    once, twice = " ".join(map(str, range(30_000))), " ".join(f"ж{i}" for i in range(3000))
    rows = [("once", once, True), ("twice", f"{twice} {twice}", True), ("seen letter", "жж", False), ("new letter", "щщ", False)]
    scores = {r.doc_id: r.score for r in score_texts(
        spark.createDataFrame(rows, "doc_id string, text string, learn boolean"), "learn", read_pieces()).collect()}
    assert scores["seen letter"] > scores["new letter"] + 2


def test_scores_equal_brute_force(spark, monkeypatch):
    texts = [("The cat sat\n on the mat", True), ("the DOG sat", True), ("a new\x1cword the", False), (None, True), ("", False), ("z" * 3000, False)]
    docs = spark.createDataFrame([(i % 5, t, learn, 0) for i, (t, learn) in enumerate(texts)], "doc_id long, text string, learn boolean, score int")
    counts = {}
    for text, learn in texts:
        if learn:
            for w in [*(text or "").lower().split(), "END"]:
                counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    results = []
    for frequent in (2, 1000):
        monkeypatch.setattr(lm_score, "FREQUENT_WORDS", frequent)
        rows = score_texts(docs, "learn", read_pieces()).collect()
        results.append(sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 8), round(r.score, 6)) for r in rows))
    assert results[0] == results[1]
    expected = []
    for i, (text, _) in enumerate(texts):
        words = [w.lower() for w in (text or "").replace("\n", " ").split(" ") if w] + ["END"]
        base = sum(log10((counts.get(w, 0) + 1) / (n + v + 1)) for w in words)
        expected.append((i % 5, len(words), sum(w in counts for w in words), n, round(base, 8)))
    assert [r[:5] for r in results[0]] == sorted(expected)
    assert all(r[5] < 0 for r in results[0])
    assert score_texts(docs.where("false"), "learn", read_pieces()).collect() == []
