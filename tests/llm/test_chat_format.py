"""Chat formatting: an exact round trip; all conversations here are made up for the test."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from murmur.llm.bpe import read_vocabulary
from murmur.llm.chat_format import RESERVED, ChatCoder, conversation_digests, escape, format_turns, unescape

CODER = ChatCoder(read_vocabulary())
TEXTS = st.lists(st.sampled_from([*RESERVED, "[", "<", "\\", "/s>", "INST]", "[\\INST]", "<\\\\/s>", "|endoftext|>", " ok ", "é\n"]), max_size=12).map("".join)


@settings(max_examples=400, deadline=None)
@given(TEXTS, TEXTS)
def test_turns_read_back(role, text):
    escaped = escape(text)
    assert not any(c in escaped for c in RESERVED) and unescape(escaped) == text
    ids, begin, end = CODER.turn(role, text)
    assert CODER.read_turn(ids) == (role, text)
    assert unescape(CODER.decode(ids[4 * begin:4 * end])) == text


def test_digests_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "hi"), (1, 2, None, None), (1, 3, "assistant", ""), (1, 4, "assistant", "é!"),
            (2, None, "user", "alone"), (2, None, "user", "alone")]
    rows += [(3, i, "assistant", f"turn {i}") for i in range(500)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, place int")
    turns = format_turns(table, read_vocabulary())
    found = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(turns, read_vocabulary()).collect()}
    for conv in (1, 2, 3):
        own = sorted((r[1:] for r in rows if r[0] == conv), key=lambda r: r[0] or 0)
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in own)
        trained = "".join(text for _, role, text in own if role == "assistant")
        assert found[conv] == (len(own), sha256(said.encode()).hexdigest(), len(trained), sha256(trained.encode()).hexdigest())
    places = turns.where("conv_id = 3").orderBy("place").collect()
    assert all(a.first_token + len(a.token_ids) // 4 == b.first_token for a, b in zip(places, places[1:]))
    assert conversation_digests(format_turns(table.where("false"), read_vocabulary()), read_vocabulary()).collect() == []
