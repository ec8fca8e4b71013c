"""Column functions that clean, tokenize and rejoin message text.

Every function takes and returns a :class:`pyspark.sql.Column`, so the same
expressions serve batch DataFrames, streaming DataFrames and SQL.  They are
built from Spark's own string and array functions: no Python runs per row,
whole-stage code generation covers the string steps, and Catalyst can prune
and push filters around them freely.

The cleaning keeps a fixed order, because each step changes what the next one
sees: decompose accents, lower-case, blank non-ASCII, strip mentions, strip
links, keep letters only, drop short words, squeeze spaces.  An accent or an
``@`` inside a link therefore cuts the link and its tail survives, and
``résumé`` becomes ``sume``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.functions import unicode_fold as uf

NON_ASCII = r"[^\x00-\x7F]"
MENTION = r"@\w+ *"
LINK = r"https?://\S+"
NOT_LOWER_LETTER = "[^a-z]"
# A word is a maximal run of ASCII word characters; explicit look-arounds keep
# non-ASCII letters out of word boundaries on every Java version.
SHORT_WORD = r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{1,2}(?![A-Za-z0-9_])"
WHITESPACE_RUN = r"\s{2,}"
# Leading and trailing control characters and spaces, as Java's String.trim removes.
EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# Words the cleaned text keeps: runs of three or more lower-case letters.
CLEAN_WORD = "[a-z]{3,}"

# Informal words a word tokenizer splits after their third letter.
FUSED_WORDS = ("gonna", "gotta", "wanna", "gimme", "lemme")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text.  Valid UTF-8 decodes exactly; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def fold_to_ascii(c: Column | str) -> Column:
    """Canonical decomposition, then every non-ASCII code point becomes one space.

    ``café`` gives ``cafe `` and ``résumé`` gives ``re sume ``.  The result has as
    many code points as the decomposed input.  Rows that are already ASCII skip
    the decomposition work.
    """
    c = _col(c)
    _, extra = uf.fold_tables()
    out = c
    for k in sorted(extra):
        # The look-ahead rejects ASCII characters before the long class is tried.
        pattern = "(?=" + NON_ASCII + ")(" + uf.java_class(extra[k]) + ")"
        out = F.regexp_replace(out, pattern, "$1" + " " * k)
    matching, replace = uf.translate_strings()
    out = F.regexp_replace(F.translate(out, matching, replace), NON_ASCII, " ")
    return F.when(c.rlike(NON_ASCII), out).otherwise(c)


def _break_accents(c: Column) -> Column:
    """Cheaper fold for cleaning, where only word breaks matter, not space counts.

    Each non-ASCII character that decomposes into a letter and marks gets a
    space after it, then the letter replaces it and the rest is blanked.
    """
    keep = uf.java_class(list(range(0x00, 0x80)) + uf.single_ascii_code_points(), negate=True)
    matching, replace = uf.translate_strings()
    spaced = F.regexp_replace(c, "(" + keep + ")", "$1 ")
    out = F.regexp_replace(F.translate(spaced, matching, replace), NON_ASCII, " ")
    return F.when(c.rlike(NON_ASCII), out).otherwise(c)


def lowercase(c: Column | str) -> Column:
    return F.lower(_col(c))


def strip_mentions(c: Column | str) -> Column:
    """Replace ``@name`` and the spaces after it by one space; no left boundary."""
    return F.regexp_replace(_col(c), MENTION, " ")


def strip_urls(c: Column | str) -> Column:
    """Replace ``http://`` or ``https://`` links, up to the next whitespace, by one space."""
    return F.regexp_replace(_col(c), LINK, " ")


def letters_only(c: Column | str) -> Column:
    """Replace every code point other than ``a``-``z`` by one space."""
    return F.regexp_replace(_col(c), NOT_LOWER_LETTER, " ")


def drop_short_words(c: Column | str) -> Column:
    """Replace words of one or two word characters by one space."""
    return F.regexp_replace(_col(c), SHORT_WORD, " ")


def squeeze_spaces(c: Column | str) -> Column:
    """Collapse whitespace runs to one space, then trim control characters and spaces at both ends."""
    return F.regexp_replace(F.regexp_replace(_col(c), WHITESPACE_RUN, " "), EDGE_CONTROL, "")


def clean_words(c: Column | str) -> Column:
    """The cleaned text as an array of words (empty for text without words).

    Letters-only, short-word removal and squeezing together keep exactly the
    runs of three or more lower-case letters, so one extraction replaces them.
    """
    text = strip_urls(strip_mentions(F.lower(_break_accents(_col(c)))))
    return F.regexp_extract_all(text, F.lit(CLEAN_WORD), 0)


def clean_text(c: Column | str) -> Column:
    """Lower-case words of three or more letters joined by single spaces, or ''."""
    return F.array_join(clean_words(c), " ")


def clean_text_stepwise(c: Column | str) -> Column:
    """The same cleaning written step by step, one function per step."""
    c = _col(c)
    return squeeze_spaces(drop_short_words(letters_only(strip_urls(strip_mentions(lowercase(fold_to_ascii(c)))))))


def tokenize(c: Column | str) -> Column:
    """Split on single spaces; '' gives [''] and null gives null."""
    return F.split(_col(c), " ", -1)


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop tokens equal, ignoring case, to a stop word; order and repeats are kept."""
    words = sorted({w.lower() for w in stop_words})
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def join_tokens(tokens: Column | str) -> Column:
    return F.array_join(_col(tokens), " ")


def _fused_pattern() -> str:
    # A whole token (bounded by spaces or the ends) equal to a fused word; the
    # match is its first three letters, after which a space is inserted.
    alternatives = "|".join(f"{w[:3]}(?={w[3:]}(?![^ ]))" for w in FUSED_WORDS)
    return f"(?<![^ ])({alternatives})"


FUSED_WORD = _fused_pattern()


def split_fused_words(cleaned: Column | str) -> Column:
    """Tokens of cleaned text, with the fused informal words split after their third letter.

    '' gives an empty list and null gives null.
    """
    cleaned = _col(cleaned)
    parts = F.split(F.regexp_replace(cleaned, FUSED_WORD, "$1 "), " ", -1)
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(parts)


def mentions(text: Column | str) -> Column:
    """Handles mentioned in raw text: ``@`` plus word characters, lower-cased."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(r"@(\w+)"), 1), lambda h: F.lower(h))


def lower_ascii(text: Column | str) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(_col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
