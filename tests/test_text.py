import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmur.functions import text as T
from murmur.functions.unicode_fold import fold_reference
from tests.words import STOP_WORDS

# (input, cleaned, cleaned without stop words); the stop list is the Spark
# default English list, whose relevant members here are this/is/not/but/don.
SPARK_STOP_WORDS = ["this", "is", "not", "but", "don", "now", "i", "it"]
CLEANING_CASES = [
    ("I LOVE this phone!!! :)", "love this phone", "love phone"),
    ("RT @some_user: Great game https://t.co/Ab1 #Winning", "great game winning", "great game winning"),
    ("This is not good", "this not good", "good"),
    ("never good", "never good", "never good"),
    ("It isn't good, don't buy", "isn good don buy", "isn good buy"),
    ("good but terrible", "good but terrible", "good terrible"),
    ("Café résumé naïve Straße", "cafe sume nai stra", "cafe sume nai stra"),
    ("mail bob@example.com now", "mail bob com now", "mail bob com"),
    ("see www.example.com/page", "see www example com page", "see www example com page"),
    ("HTTP://EXAMPLE.COM/X wow", "wow", "wow"),
    ("https://example.com/café/menu", "menu", "menu"),
    ("https://example.com/@user/post", "post", "post"),
    ("@josé_garcia hello", "garcia hello", "garcia hello"),
    ("abc123def 2020 covid19", "abc def covid", "abc def covid"),
    ("Tom &amp; Jerry", "tom amp jerry", "tom amp jerry"),
    ("good good bad", "good good bad", "good good bad"),
    ('line one\nline "two", end', "line one line two end", "line one line two end"),
    ("ok no 12 😀", "", ""),
    ("", "", ""),
    (None, None, None),
]


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame([(c[0],) for c in CLEANING_CASES], "t string")


def test_clean_text_cases(spark, cases):
    out = cases.select(
        T.clean_text("t").alias("c"),
        T.clean_text_stepwise("t").alias("s"),
        T.join_tokens(T.remove_stop_words(T.tokenize(T.clean_text("t")), SPARK_STOP_WORDS)).alias("n"),
    ).collect()
    for (raw, cleaned, no_stop), row in zip(CLEANING_CASES, out):
        assert row.c == cleaned, raw
        assert row.s == cleaned, raw
        assert row.n == no_stop, raw


def test_tokenize_empty_and_null(spark):
    rows = spark.createDataFrame([("",), (None,), ("a b",)], "t string").select(T.tokenize("t").alias("x")).collect()
    assert [r.x for r in rows] == [[""], None, ["a", "b"]]


def test_stop_words_ignore_case_keep_order(spark):
    df = spark.createDataFrame([(["also", "good", "this", "good", "", "whereas"],)], "a array<string>")
    out = df.select(T.remove_stop_words("a", STOP_WORDS).alias("x")).first().x
    # 'Also' matches ignoring case; ' whereas' keeps its space, so never matches.
    assert out == ["good", "good", "", "whereas"]


def test_fold_to_ascii_matches_decomposition(spark):
    # Every decomposing BMP character, plus emoji and plain text.
    chars = [chr(cp) for cp in range(0x80, 0x3000) if unicodedata.normalize("NFD", chr(cp)) != chr(cp)]
    chars += ["한국어", "😀x", "ǖ", "Ω", "ﬁ", "plain ASCII"]
    df = spark.createDataFrame([(c,) for c in chars], "t string")
    got = [r.x for r in df.select(T.fold_to_ascii("t").alias("x")).collect()]
    assert got == [fold_reference(c) for c in chars]


def test_single_steps(spark):
    df = spark.createDataFrame([("bob@example.com  x  @a_b  y",), ("see https://t.co/x\tand HTTP://A.B",), ("a bb ccc dd",)], "t string")
    r = df.select(
        T.strip_mentions("t").alias("m"), T.strip_urls("t").alias("u"),
        T.drop_short_words("t").alias("d"), T.squeeze_spaces("t").alias("q"),
        T.letters_only(T.lowercase("t")).alias("l"),
    ).collect()
    assert r[0].m == "bob .com  x   y"
    assert r[1].u == "see  \tand HTTP://A.B"
    assert r[2].d == "    ccc  "
    assert r[0].q == "bob@example.com x @a_b y"
    assert r[1].l == "see https   t co x and http   a b"


def test_split_fused_words(spark):
    df = spark.createDataFrame([("gonna wanna go lemme",), ("",), (None,)], "t string")
    rows = df.select(T.split_fused_words("t").alias("x")).collect()
    assert rows[0].x == ["gon", "na", "wan", "na", "go", "lem", "me"]
    assert rows[1].x == []
    assert rows[2].x is None


texts = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=60)


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_cleaning_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(
        T.clean_text("t").alias("c"),
        T.clean_text(T.clean_text("t")).alias("cc"),
        T.clean_text(F.upper("t")).alias("cu"),
        T.clean_text_stepwise("t").alias("s"),
    ).collect()
    import re

    for r in rows:
        assert r.c == "" or re.fullmatch(r"[a-z]{3,}( [a-z]{3,})*", r.c)
        assert r.cc == r.c
        assert r.s == r.c


def test_squeeze_trims_control_characters_and_ascii_word_boundaries(spark):
    df = spark.createDataFrame([("\tabc  def\n",), ("é1 ab abc a_b x",), ("  \x0b x \r\n",), ("a\tb",)], "t string")
    rows = df.select(T.squeeze_spaces("t").alias("q"), T.drop_short_words("t").alias("d")).collect()
    assert [r.q for r in rows] == ["abc def", "é1 ab abc a_b x", "x", "a\tb"]
    # é is not a word character, so '1' is a one-character word.
    assert rows[1].d == "é    abc a_b  "


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["gonna", "gotta", "wanna", "gimme", "lemme", "gonnaa", "xgonna", "good", "na"]),
                         max_size=8), min_size=1, max_size=10))
def test_split_fused_words_law(spark, token_lists):
    texts = [" ".join(t) for t in token_lists]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, row in zip(texts, df.select(T.split_fused_words("t").alias("x")).collect()):
        assert "".join(row.x) == text.replace(" ", "")
        expected = []
        for tok in text.split(" ") if text else []:
            expected += [tok[:3], tok[3:]] if tok in T.FUSED_WORDS else [tok]
        assert row.x == expected
