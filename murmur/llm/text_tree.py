"""Document fingerprints: a Merkle tree over sections, paragraphs and clauses.

The leaves are hashes of a text's clauses, up to punctuation, a line end or,
after ``CLAUSE_BYTES`` bytes, the end of a word or one of the bytes in
``BORDERS``, so that short texts, and texts without spaces, have several; a
paragraph's hash is taken over its clauses, a section's over its paragraphs
and the root over the sections.  Equal texts have equal roots, and two texts
that differ do so only in the branches that hold the edits, which are followed
down to the clauses.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

# A section ends at an empty line, or after a paragraph whose hash falls on 0 of so many,
# so that an edit moves no section borders but those beside it.
PARAGRAPHS_PER_SECTION = 8
CLAUSE_BYTES = 16
# Every eighth byte value from "0" on: where a long word, or a text without spaces, is divided whatever comes before.
BORDERS = b"".join(b"\\x%02x" % b for b in range(0x30, 0x100, 8) if b != ord(":") and b != ord("?"))
# A clause ends after so many more bytes without a border, and after so many marks, line ends or spaces.
MOST_BYTES_MORE = 64
CLAUSE = re.compile(
    rb"[^.,;:!?\n]{1,%d}(?:[^\s.,;:!?%b]|[%b](?=[\x80-\xbf])){0,%d}[%b]?(?:[.,;:!?\n]{1,%d}| {1,%d})?|[.,;:!?\n]{1,%d}"
    % (CLAUSE_BYTES, BORDERS, BORDERS, MOST_BYTES_MORE, BORDERS, *[MOST_BYTES_MORE] * 3))


def _joint(hashes: list[bytes]) -> bytes:
    return blake2b(b"".join(hashes), digest_size=16).digest()


@dataclass(frozen=True)
class TextTree:
    """The tree of one text: hashes per level, and the size in bytes of every branch and leaf."""

    root: str
    sections: list[tuple[bytes, int]]
    paragraphs: list[tuple[bytes, int]]
    clauses: list[tuple[bytes, int]]

    @classmethod
    def of(cls, text: bytes | None) -> TextTree:
        """The tree of a UTF-8 text; a null text has that of an empty one."""
        clauses, paragraphs, sections = [], [], []
        first, open_paragraphs = 0, []
        pieces = CLAUSE.findall(text or b"")
        for i, piece in enumerate(pieces):
            clauses.append((xxh3_64_digest(piece), len(piece)))
            if b"\n" not in piece and i < len(pieces) - 1:
                continue
            own = clauses[first:]
            first = len(clauses)
            digest = _joint([h for h, _ in own])
            open_paragraphs.append((digest, sum(n for _, n in own)))
            if b"\n\n" in piece or digest[0] % PARAGRAPHS_PER_SECTION == 0 or i == len(pieces) - 1:
                sections.append((_joint([h for h, _ in open_paragraphs]), sum(n for _, n in open_paragraphs)))
                paragraphs += open_paragraphs
                open_paragraphs = []
        return cls(_joint([h for h, _ in sections]).hex(), sections, paragraphs, clauses)

    def likeness(self, other: TextTree) -> float:
        """The share of both trees in common, from 0 to 1; 1 for equal texts only.

        Each leaf weighs as its text is long, and the root like one byte.
        """
        if self.root == other.root:
            return 1.0
        own, theirs = Counter(self.clauses), Counter(other.clauses)
        shared = sum(min(n, theirs[leaf]) * leaf[1] for leaf, n in own.items() if leaf in theirs)
        return 2 * shared / (2 + sum(n for _, n in self.clauses) + sum(n for _, n in other.clauses))

    def edits(self, other: TextTree) -> list[tuple[int, int, int, int]]:
        """Every place where the texts differ: start and end in this text, and in the other one, in bytes.

        Putting the other text's bytes into all these places gives the other text.
        Only branches without an equal one in the same order are looked into.
        """
        if self.root == other.root:
            return []
        places = [(0, sum(n for _, n in self.sections), 0, sum(n for _, n in other.sections))]
        for level in ("sections", "paragraphs", "clauses"):
            mine, theirs = getattr(self, level), getattr(other, level)
            my_starts, their_starts = ([0, *accumulate(n for _, n in nodes)] for nodes in (mine, theirs))
            closer = []
            for start, end, other_start, other_end in places:
                i, i_end = bisect_left(my_starts, start), bisect_left(my_starts, end)
                j, j_end = bisect_left(their_starts, other_start), bisect_left(their_starts, other_end)
                for a, b in [*_in_common(mine, theirs, i, i_end, j, j_end), (i_end, j_end)]:
                    if a > i or b > j:
                        closer.append((my_starts[i], my_starts[a], their_starts[j], their_starts[b]))
                    i, j = a + 1, b + 1
            places = closer
        return places


def _in_common(mine: list, theirs: list, i: int, i_end: int, j: int, j_end: int) -> list[tuple[int, int]]:
    """Places of equal items of ``mine[i:i_end]`` and ``theirs[j:j_end]``, ascending in both.

    Those at both ends, the longest ascending series of items that occur once on
    each side, and those that directly follow one of these.
    """
    first, last = [], []
    while i < i_end and j < j_end and mine[i] == theirs[j]:
        first.append((i, j))
        i, j = i + 1, j + 1
    while i < i_end and j < j_end and mine[i_end - 1] == theirs[j_end - 1]:
        i_end, j_end = i_end - 1, j_end - 1
        last.append((i_end, j_end))
    my_count, their_count = Counter(mine[i:i_end]), Counter(theirs[j:j_end])
    their_place = {theirs[b]: b for b in range(j, j_end) if their_count[theirs[b]] == 1}
    ends, series = [], []  # The least last place of an ascending series of each length, and that series as links.
    for a in range(i, i_end):
        b = their_place.get(mine[a])
        if b is not None and my_count[mine[a]] == 1:
            length = bisect_left(ends, b)
            ends[length:length + 1] = [b]
            series[length:length + 1] = [(a, b, series[length - 1] if length else None)]
    anchors, link = [], series[-1] if series else None
    while link:
        a, b, link = link
        anchors.append((a, b))
    anchors.reverse()
    middle = []
    for (a, b), (a_end, b_end) in zip(anchors, [*anchors[1:], (i_end, j_end)]):
        while a < a_end and b < b_end and mine[a] == theirs[b]:
            middle.append((a, b))
            a, b = a + 1, b + 1
    return first + middle + last[::-1]


def compared(text: Column, *others: Column) -> Column:
    """The fingerprint of ``text`` and how each of ``others`` compares with it.

    A struct of ``fingerprint`` (the root's hash, 32 hex digits) and ``others``:
    for each its ``fingerprint``, its ``likeness`` (0 to 1) and its ``edits``: every
    place where it differs, as ``start`` and ``end`` in ``text`` and ``other_start`` and
    ``other_end`` in the other one (bytes).  Null texts count as empty ones.
    """
    places = ("start", "end", "other_start", "other_end")
    edit = f"struct<{','.join(f'`{p}`:long' for p in places)}>"

    @F.arrow_udf(f"fingerprint string, others array<struct<fingerprint:string,likeness:double,edits:array<{edit}>>>")
    def compare(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        edits = pa.list_(pa.struct([(p, pa.int64()) for p in places]))
        item = pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64()), ("edits", edits)])
        for columns in batches:
            rows = []
            for texts in zip(*columns):
                own, *rest = (TextTree.of(t.as_py()) for t in texts)
                found = [
                    {"fingerprint": tree.root, "likeness": own.likeness(tree), "edits": [dict(zip(places, e)) for e in own.edits(tree)]}
                    for tree in rest]
                rows.append({"fingerprint": own.root, "others": found})
            yield pa.array(rows, pa.struct([("fingerprint", pa.string()), ("others", pa.list_(item))]))

    return compare(*[c.cast("binary") for c in (text, *others)])
