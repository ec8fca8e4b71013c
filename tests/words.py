"""A small invented lexicon and word lists for tests."""

from decimal import Decimal

from murmur.sources.words import WordTables

# Invented valences, close to published ones but not taken from any lexicon.
LEXICON = {"good": Decimal("2"), "bad": Decimal("-2"), "terrible": Decimal("-3"), "love": Decimal("3.2")}
NOUNS = frozenset({"cat", "box", "city", "goose", "glass", "glasses", "ax", "axis", "bus", "wolf", "man"})
EXCEPTIONS = {"geese": ("goose",), "axes": ("ax", "axis")}
STOP_WORDS = frozenset({"this", "is", "not", "but", "very", "don", "Also", " whereas", "isn't"})


def make_words(**overrides) -> WordTables:
    kw = dict(
        stop_words=STOP_WORDS,
        nouns=NOUNS,
        noun_exceptions=EXCEPTIONS,
        lexicon=LEXICON,
        boosters=frozenset({"absolutely"}),
        dampeners=frozenset({"slightly"}),
        negators=frozenset({"never", "least"}),
    )
    kw.update(overrides)
    return WordTables(**kw)
