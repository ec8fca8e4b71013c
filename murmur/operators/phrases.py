"""Scoring with lexicon entries of several words, such as "not bad".

Cleaned text holds words joined by single spaces, so the phrases of a lexicon
are found by one pattern: a trie over their letters, which tries the longer
of two phrases first and costs the same however many phrases there are.  A
phrase found becomes a single token; stop words are dropped around it, and the
scoring rules take it for a lexicon word like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import text as T
from murmur.operators.scoring import with_scores
from murmur.sources.words import WordTables

# Lexicon entries that cleaned text can hold as a phrase.
PHRASE = re.compile("[a-z]{3,}(?: [a-z]{3,})+")
# Stands around a phrase and between its words, so that it is one token that no word equals.
MARK = "_"


def phrase_pattern(phrases: Iterable[str]) -> str:
    """A pattern for the longest of ``phrases`` that starts at a word, as a trie over their letters."""
    trie: dict = {}
    for phrase in phrases:
        node = trie
        for letter in phrase:
            node = node.setdefault(letter, {})
        node[""] = {}

    def written(node: dict) -> str:
        straight = ""
        while len(node) == 1 and "" not in node:
            (letter, node), = node.items()
            straight += letter
        longer = [letter + written(rest) for letter, rest in sorted(node.items()) if letter]
        if not longer:
            return straight
        return f"{straight}(?:{'|'.join(longer)}){'?' if '' in node else ''}"

    return f"(?<![^ ]){written(trie)}(?![^ ])"


def _token(phrase: str) -> str:
    return MARK + phrase.replace(" ", MARK) + MARK


@lru_cache(8)
def words_with_phrases(words: WordTables) -> tuple[WordTables, tuple[str, ...]]:
    """The word tables with each phrase of the lexicon as a token, and the phrases."""
    phrases = tuple(sorted(filter(PHRASE.fullmatch, words.lexicon)))

    def known(members: frozenset[str]) -> frozenset[str]:
        return members | {_token(p) for p in phrases if p in members}

    lexicon = words.lexicon | {_token(p): words.lexicon[p] for p in phrases}
    return replace(words, lexicon=lexicon, boosters=known(words.boosters), dampeners=known(words.dampeners),
                   negators=known(words.negators)), phrases


def tokens_with_phrases(cleaned: Column, phrases: Iterable[str]) -> Column:
    """The words of cleaned text in order, each phrase as one item between marks; null stays null."""
    phrases = list(phrases)
    marked = F.regexp_replace(cleaned, phrase_pattern(phrases), f"{MARK}$0{MARK}") if phrases else cleaned
    return F.regexp_extract_all(marked, F.lit(f"{MARK}[a-z ]+{MARK}|[a-z]+"), 0)


def score_with_phrases(rows: DataFrame, words: WordTables, text_col: str = "Tweets") -> DataFrame:
    """Append ``phrases``, ``Compound`` and ``PolarityScore``, all computed from the raw text in ``text_col``.

    ``phrases`` lists the phrases found, in order.  A null text gives nulls.
    Works on streams too: it can be the scorer of the scoring stream.
    """
    by_phrase, phrases = words_with_phrases(words)
    tokens = tokens_with_phrases(T.clean_text(text_col), phrases)
    out = rows.withColumn("_tokens", tokens)
    found = F.filter("_tokens", lambda t: t.startswith(MARK))
    kept = T.remove_stop_words("_tokens", words.stop_words)
    out = out.withColumn("phrases", F.transform(found, lambda t: F.translate(t, MARK, "")))
    out = out.withColumn("_text", F.array_join(F.transform(kept, lambda t: F.translate(t, " ", MARK)), " "))
    return with_scores(out, by_phrase, "_text").drop("_tokens", "_text")
