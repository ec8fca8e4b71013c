"""Judgements joined to messages as both arrive, against plain lookups.  All rows are made up for the tests."""

import datetime as dt
import random

import pytest

from murmur.streaming.live_judgements import COLUMNS, start_judged_messages

T0 = dt.datetime(2024, 1, 1)
MESSAGE = "topic string, partition int, offset long, Time timestamp, PolarityScore string"
JUDGEMENT = "annotation_id long, topic string, partition int, offset long, annotator string, label string, annotated_at timestamp"
MICRO, WEEK = dt.timedelta(microseconds=1), dt.timedelta(days=7)


@pytest.mark.parametrize("first", ["messages", "judgements", "both"])
def test_pairs_do_not_depend_on_the_order_of_arrival(spark, tmp_path, first):
    draw = random.Random(1)
    messages = [("t", i % 2, i, T0 + dt.timedelta(hours=3 * i - draw.choice([0, 0, 60])), draw.choice(["Positive", "Negative", None])) for i in range(90)]
    apart = [dt.timedelta(0), -MICRO, WEEK, WEEK + MICRO, dt.timedelta(days=2)]
    judgements = sorted(
        ((100 + i, "t", m[1], m[2], "r", draw.choice([" positive", "NEGATIVE", "unsure", None]), m[3] + apart[i % 5]) for i, m in enumerate(messages)),
        key=lambda j: j[6])
    judgements.append((999, "t", 0, 12345, "r", "Positive", judgements[-1][6]))
    spelled = {" positive": "Positive", "NEGATIVE": "Negative"}
    by_id = {m[1:3]: m for m in messages}
    expected = {(j[0], *j[1:5], j[6], spelled.get(j[5]), by_id[j[2:4]][4]) for j in judgements
                if j[2:4] in by_id and dt.timedelta(0) <= j[6] - by_id[j[2:4]][3] <= WEEK}
    path, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    sources = {"messages": (messages, MESSAGE), "judgements": (judgements, JUDGEMENT)}
    for name, (_, schema) in sources.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / name))
    order = ["messages"] * 2 + ["judgements"] * 2 if first == "messages" else ["judgements"] * 2 + ["messages"] * 2
    steps = [[name] for name in order] if first != "both" else [["messages", "judgements"]] * 2
    done = dict.fromkeys(sources, 0)
    for step in steps:
        for name in step:
            rows, schema = sources[name]
            # The second half begins with copies of rows that were there before.
            part = rows[:50] if done[name] == 0 else rows[45:]
            done[name] += 1
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        streams = [spark.readStream.schema(schema).parquet(str(tmp_path / name)) for name, (_, schema) in sources.items()]
        start_judged_messages(*streams, path, checkpoint, available_now=True).awaitTermination()
    found = [tuple(r) for r in spark.read.parquet(path).select(*COLUMNS).collect()]
    assert len(found) == len(expected) and set(found) == expected
