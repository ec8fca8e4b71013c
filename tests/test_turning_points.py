"""Turning points against every possible division.  All messages are made up for the tests."""

import datetime as dt
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from murmur.operators.turning_points import stretch_starts, subject_hours, turning_points

HOURS = st.lists(st.integers(1, 30).flatmap(lambda n: st.tuples(st.just(n), st.integers(0, n))), min_size=1, max_size=7)


def _cost(hours, starts):
    total = 0.0
    for first, end in zip(starts, [*starts[1:], len(hours)]):
        part = hours[first:end]
        share = sum(p for _, p in part) / sum(n for n, _ in part)
        total += 1 + sum(n * (p / n - share) ** 2 for n, p in part)
    return total


@given(HOURS)
def test_equals_trying_every_division(hours):
    rest = range(1, len(hours))
    divisions = [[0, *cut] for k in range(len(hours)) for cut in combinations(rest, k)]
    least = min(_cost(hours, d) for d in divisions)
    equal = [d for d in divisions if _cost(hours, d) < least + 1e-9]
    assert stretch_starts(*np.array(hours).T) == min(equal, key=lambda d: (len(d), d[::-1]))


def test_a_turn_is_found_overall_and_for_its_noun(spark):
    time = dt.datetime(2024, 1, 1, 5)
    rows = []
    for hour in range(10):
        for i in range(20):
            bad = hour >= 6 and i < 10
            rows.append((len(rows), time + dt.timedelta(hours=hour), ["cat", "cat", "xyz"] if i < 10 else [], "Negative" if bad else "Positive"))
    rows += rows[:50] + [(-1, time, None, None)]
    scored = spark.createDataFrame(rows, "id int, Time timestamp, Lemmas array<string>, PolarityScore string")
    found = turning_points(subject_hours(scored, {"cat", "dog"}, ["id"])).orderBy("subject", "first_hour").collect()
    turn = time + dt.timedelta(hours=6)
    assert [(r.subject, r.first_hour, r.messages, r.positive) for r in found] == [
        ("all messages", time, 120, 120), ("all messages", turn, 80, 40), ("cat", time, 60, 60), ("cat", turn, 40, 0)]
    assert found[0].last_hour == time + dt.timedelta(hours=5) and found[1].positive_share == 0.5
