"""Formatting conversations as token sequences with a loss mask.

Every turn is put together from parts that are encoded on their own: reserved
ids for the control strings, and the ids of role and text between them.  No
text can so produce a control token.  For readers of the formatted text, a
control string that occurs in a role or text is escaped, and unescaped on the
way back.  What a model is trained on is given by where the assistant's text
begins and ends, counted in tokens by running sums over the parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.bpe import BytePairCoder

# Around each turn: [INST]role[/INST]text</s>
CONTROLS = ("[INST]", "[/INST]", "</s>")
# Escaped as well, since the vocabulary has a token of its own for it.
RESERVED = (*CONTROLS, "<|endoftext|>")
TRAINED_ROLE = "assistant"
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in RESERVED))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in RESERVED))


def escape(text: str) -> str:
    """Put a backslash, or one more, after the first character of every control string."""
    return _PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


class ChatCoder(BytePairCoder):
    """A byte-pair coder with an id of its own for each control string."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        self.controls = {c: len(self.token_bytes) + i for i, c in enumerate(CONTROLS)}
        self.token_bytes += [c.encode() for c in CONTROLS]

    def turn(self, role: str, text: str) -> tuple[bytes, int, int]:
        """A turn's ids, and the places among them where the text begins and ends."""
        begin, said, end = (self.controls[c].to_bytes(4, "little") for c in CONTROLS)
        parts = [begin, self.encode(escape(role)), said, self.encode(escape(text)), end]
        sums = np.cumsum([len(p) // 4 for p in parts]).tolist()
        return b"".join(parts), sums[2], sums[3]

    def read_turn(self, ids: bytes) -> tuple[str, str]:
        """Role and text of a turn's ids."""
        tokens = np.frombuffer(ids, dtype="<u4")
        said = int(np.flatnonzero(tokens == self.controls["[/INST]"])[0])
        return tuple(unescape(self.decode(tokens[a:b].tobytes())) for a, b in ((1, said), (said + 1, len(tokens) - 1)))


def format_turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """The token ids of every turn, in the order of the conversation.

    Returns ``conv_id``, ``place`` (of the turn in its conversation, from 1),
    ``token_ids`` (little-endian unsigned 32-bit integers), ``first_token``
    (the turn's first token in the conversation) and ``loss_from`` and
    ``loss_to``: the tokens, counted through the conversation, that a model is
    trained on; both are null outside the assistant's turns.  A conversation
    is the ``token_ids`` of its turns put together; it is kept in one row per
    turn, so that its length has no bound.  Turns are ordered by ``turn``, and
    by role and text where that is equal; null roles and texts count as empty.
    """

    @F.arrow_udf("ids binary, text_from int, text_to int")
    def formatted(turns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        coder = ChatCoder(vocabulary)
        for roles, texts in turns:
            coded = [coder.turn(r, t) for r, t in zip(roles.to_pylist(), texts.to_pylist())]
            ids, begins, ends = zip(*coded) if coded else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(begins, pa.int32()), pa.array(ends, pa.int32())],
                names=["ids", "text_from", "text_to"])

    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("made", formatted("role", "text"))
    turns = turns.select("conv_id", "turn", "role", "text", "made.*")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    length = (F.octet_length("ids") / 4).cast("long")
    first = F.sum(length).over(upto) - length
    trained = F.col("role") == TRAINED_ROLE
    return turns.select(
        "conv_id", F.row_number().over(in_order).alias("place"), F.col("ids").alias("token_ids"), first.alias("first_token"),
        F.when(trained, first + F.col("text_from")).alias("loss_from"), F.when(trained, first + F.col("text_to")).alias("loss_to"))


def conversation_digests(turns: DataFrame, vocabulary: str) -> DataFrame:
    """What formatted ``turns`` say when they are read back: one row per conversation.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` all text under the loss mask.  Each task reads its turns in
    order and holds one at a time.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChatCoder(vocabulary)
        current, state, done = None, None, []

        def row() -> tuple:
            n, said, loss_chars, trained, formatted_chars = state
            return current[0], n, said.hexdigest(), loss_chars, trained.hexdigest(), formatted_chars

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

        def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k or kind) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            kind = batch["conv_id"].type
            for turn in batch.to_pylist():
                if current != (turn["conv_id"],):
                    if current:
                        done.append(row())
                    current, state = (turn["conv_id"],), [0, sha256(), 0, sha256(), 0]
                role, text = coder.read_turn(turn["token_ids"])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if turn["loss_from"] is not None:
                    a, b = (4 * (turn[k] - turn["first_token"]) for k in ("loss_from", "loss_to"))
                    trained = unescape(coder.decode(turn["token_ids"][a:b]))
                    state[2] += len(trained)
                    state[3].update(trained.encode())
                state[4] += len(coder.decode(turn["token_ids"]))
            if done:
                yield batch_of(done, kind)
                done = []
        if current:
            yield batch_of([row()], kind)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(
        read, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
