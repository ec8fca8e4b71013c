"""Labels weighted by rater reliability, and learned neutral scores, against plain Python; rows are made up for the test."""

from itertools import product
from math import prod

from pyspark.sql import functions as F

from murmur.operators.neutral import fit_neutral_range, three_way_label
from murmur.operators.rater_reliability import rater_reliability, vote_patterns, weighted_labels

LABELS = ("Positive", "Negative", "Neutral")


def plain_weights(votes, p):
    raw = {k: prod(p[a] if given == k else (1 - p[a]) / 2 for a, given in votes) for k in LABELS}
    return {k: w / sum(raw.values()) for k, w in raw.items()}


def test_reliability_against_plain_python(spark):
    votes = {
        i: [(rater, LABELS[(i * step + (i % 7 == 0)) % 3]) for rater, step in (("ann", 1), ("bo", 1), ("cy", 2), ("di", 4)) if (i + step) % 5]
        for i in range(60)}
    rows = [("t", 0, i, a, label) for i, given in votes.items() for a, label in given]
    found = vote_patterns(spark.createDataFrame(rows, "topic string, partition int, offset long, annotator string, label string"))
    reliability = rater_reliability(found.groupBy("votes").agg(F.count("*").alias("records")))

    p, change = dict.fromkeys(("ann", "bo", "cy", "di"), 0.8), 1.0
    while change > 1e-9:
        new = {}
        for a in p:
            own = [plain_weights(given, p)[dict(given)[a]] for given in votes.values() if a in dict(given)]
            new[a] = (4 + sum(own)) / (5 + len(own))
        change = max(abs(new[a] - p[a]) for a in p)
        p = new
    assert all(abs(reliability[a] - p[a]) < 1e-8 for a in p)
    for r in weighted_labels(found, reliability).collect():
        weights = plain_weights(votes[r.offset], p)
        assert abs(weights[r.label] - max(weights.values())) < 1e-6 and abs(r.confidence - weights[r.label]) < 1e-6
        assert r.raters == len(votes[r.offset])


def test_reliability_without_judgements(spark):
    assert rater_reliability(spark.createDataFrame([], "votes array<struct<annotator:string,label:string>>, records long")) == {}


def test_neutral_range_against_all_pairs(spark):
    rows = [(x / 10_000, LABELS[(x // 900 + x % 4) % 3]) for x in range(-9_900, 10_000, 370)] + [(0.05, "Neutral"), (-0.05, "Neutral"), (None, "Neutral"), (0.3, None)]
    judged = spark.createDataFrame(rows, "Compound double, consensus string")
    neutral = fit_neutral_range(judged)

    def label(x, low, high):
        return "Negative" if round(x * 10_000) < low * 500 else "Positive" if round(x * 10_000) >= high * 500 else "Neutral"

    known = [r for r in rows if None not in r]
    pairs = [(a, b) for a, b in product(range(-20, 21), repeat=2) if a <= b]
    scores = {pair: sum(label(x, *pair) == c for x, c in known) for pair in pairs}
    best = min(pairs, key=lambda pair: (-scores[pair], pair[1] - pair[0], pair[0]))
    assert (neutral.low, neutral.high, neutral.agreed, neutral.judged) == (*best, scores[best], len(known))
    for r in judged.withColumn("label", three_way_label(F.col("Compound"), neutral)).collect():
        assert r.label == (None if r.Compound is None else label(r.Compound, *best))
