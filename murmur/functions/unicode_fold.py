"""Tables for folding text to ASCII the way canonical decomposition (NFD) does.

Spark has no NFD function, and the cleaning blanks every non-ASCII code point
straight after decomposing, so only two facts about each character matter:

* which ASCII character, if any, its decomposition starts with, and
* how many code points its decomposition has.

Both are derived here from Python's ``unicodedata`` at import time, so the
tables follow the Unicode version of the running interpreter.  The column
functions in :mod:`murmur.functions.text` turn them into ``regexp_replace``
and ``translate`` calls that run inside the JVM.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

_MAX_CODE_POINT = 0x10FFFF


def _decomposing_code_points():
    for cp in range(0x80, _MAX_CODE_POINT + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd != ch:
            yield cp, nfd


@lru_cache(maxsize=1)
def fold_tables() -> tuple[dict[int, str], dict[int, list[int]]]:
    """Return (base, extra).

    base maps a code point to the ASCII character its decomposition starts
    with.  extra maps a count k >= 1 to the code points whose decomposition
    has k + 1 code points, so that k spaces must follow the first one.
    """
    base: dict[int, str] = {}
    extra: dict[int, list[int]] = {}
    for cp, nfd in _decomposing_code_points():
        if ord(nfd[0]) < 0x80:
            base[cp] = nfd[0]
        if len(nfd) > 1:
            extra.setdefault(len(nfd) - 1, []).append(cp)
    return base, extra


def _ranges(code_points: list[int]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for cp in sorted(code_points):
        if out and out[-1][1] == cp - 1:
            out[-1] = (out[-1][0], cp)
        else:
            out.append((cp, cp))
    return out


def java_class(code_points: list[int], negate: bool = False) -> str:
    """A Java regex character class matching exactly the given code points."""
    parts = []
    for lo, hi in _ranges(code_points):
        if lo == hi:
            parts.append(f"\\x{{{lo:X}}}")
        else:
            parts.append(f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + ("^" if negate else "") + "".join(parts) + "]"


@lru_cache(maxsize=1)
def translate_strings() -> tuple[str, str]:
    """The (matching, replace) arguments of ``translate`` for base letters."""
    base, _ = fold_tables()
    keys = sorted(base)
    return "".join(chr(k) for k in keys), "".join(base[k] for k in keys)


@lru_cache(maxsize=1)
def single_ascii_code_points() -> list[int]:
    """Non-ASCII code points that decompose to one ASCII character, no mark."""
    base, extra = fold_tables()
    multi = {cp for cps in extra.values() for cp in cps}
    return sorted(cp for cp in base if cp not in multi)


def fold_reference(text: str) -> str:
    """Pure-Python statement of the fold, used to test the Spark version."""
    nfd = unicodedata.normalize("NFD", text)
    return "".join(ch if ord(ch) < 0x80 else " " for ch in nfd)
