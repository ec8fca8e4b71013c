"""Scoring operators: lemmatize, score and label preprocessed rows.

The default (inline) form inlines the fixed-size word tables as hash-set and
bucketed-map literals, so scoring is a projection: no shuffle, no state, the
same plan on batches and streams, and each label depends on its own row only.
Word tables too large to inline are held by the tasks, with the same results.

The join form (:func:`score_with_joins`) handles word tables too large for a
task's memory: tokens are exploded with their position, looked up with joins against
a per-word table, and regrouped by row, at the cost of two shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import lemmas as L
from murmur.functions import text as T
from murmur.functions import valence as V
from murmur.sources.words import WordTables


def add_lemmas(df: DataFrame, words: WordTables, text_col: str = "CleanedTweets", out_col: str = "Lemmas") -> DataFrame:
    """Append the lemmas of ``text_col``: fused words split, then each token lemmatized."""
    tokens = f"_{out_col}_tokens"
    return (
        df.withColumn(tokens, T.split_fused_words(F.col(text_col)))
        .withColumn(out_col, L.lemmatize(tokens, words))
        .drop(tokens)
    )


def token_vocabulary(spark: SparkSession, words: WordTables) -> WordTables:
    """The scoring word lists re-keyed by token instead of by lemma.

    Only tokens whose lemma is a lexicon or modifier word change a score.
    They are found by running the lemma rules backwards from those words
    (a bounded set), then lemmatized with the same Spark expression as the
    text, and kept when their lemma is such a word.  Scoring then needs one
    hash probe per token instead of a lemmatization.
    """
    targets = set(words.lexicon) | words.boosters | words.dampeners | words.negators
    cands = sorted(L.inverse_candidates(targets, words))
    if not cands:
        return WordTables()
    frame = spark.createDataFrame([(c,) for c in cands], "token string")
    rows = frame.select("token", L.lemma_of("token", words).alias("lemma")).collect()
    lemma = {r.token: r.lemma for r in rows if r.lemma in targets}
    return WordTables(
        lexicon={t: words.lexicon[m] for t, m in lemma.items() if m in words.lexicon},
        boosters=frozenset(t for t, m in lemma.items() if m in words.boosters),
        dampeners=frozenset(t for t, m in lemma.items() if m in words.dampeners),
        negators=frozenset(t for t, m in lemma.items() if m in words.negators),
    )


_VOCABULARY_CACHE: dict[int, tuple[WordTables, WordTables]] = {}


def token_words(spark: SparkSession, words: WordTables) -> WordTables:
    """:func:`token_vocabulary` of ``words``, built once per word tables object."""
    key = id(words)
    if key not in _VOCABULARY_CACHE or _VOCABULARY_CACHE[key][0] is not words:
        _VOCABULARY_CACHE[key] = (words, token_vocabulary(spark, words))
    return _VOCABULARY_CACHE[key][1]


def with_scores(
    df: DataFrame,
    words: WordTables,
    text_col: str = "CleanedTweets",
    constants: V.ScoringConstants = V.DEFAULT_CONSTANTS,
    keep_lemmas: bool = False,
    keep_scores: bool = False,
) -> DataFrame:
    """Append ``Compound`` and ``PolarityScore`` (and optionally ``Lemmas`` and ``scores``).

    ``scores`` is struct(neg, neu, pos, compound).  All of it is computed from
    ``text_col`` of the same row, in narrow projections.
    """
    tokens = "_score_tokens"
    out = df.withColumn(tokens, T.split_fused_words(F.col(text_col)))
    if words.inlined:
        by_token = token_words(df.sparkSession, words)
    else:
        out, by_token = out.withColumn(tokens, L.lemmatize(tokens, words)), words
    out = out.withColumn("scores", V.valence_scores(tokens, by_token, constants)).drop(tokens)
    if keep_lemmas:
        out = add_lemmas(out, words, text_col)
    out = out.withColumn("Compound", F.col("scores.compound")).withColumn(
        "PolarityScore", V.polarity_label(F.col("scores.compound"))
    )
    drop = ([] if keep_lemmas else ["Lemmas"]) + ([] if keep_scores else ["scores"])
    return out.drop(*drop)


def score_sentiment(df: DataFrame, words: WordTables, text_col: str = "CleanedTweets") -> DataFrame:
    """Append ``PolarityScore`` to every input row, computed from ``text_col`` alone."""
    return with_scores(df, words, text_col).drop("Compound")


def custom_scorer(
    df: DataFrame,
    scorer: Callable[[str | None], str | None],
    text_col: str = "CleanedTweets",
    out_col: str = "PolarityScore",
) -> DataFrame:
    """Label rows with a user's scorer: one text in, one label out.

    The scorer runs inside an Arrow-batched pandas UDF on every partition in
    parallel.  Each label is computed from its own row, so it cannot depend on
    partitioning, batch size or row order.
    """

    @F.pandas_udf("string")
    def apply_scorer(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else scorer(t)).astype(object)

    return df.withColumn(out_col, apply_scorer(F.col(text_col)))


def text_scorer(scorer: Callable[[str | None], str | None]) -> Callable[[DataFrame], DataFrame]:
    """A function of one text as the scorer of the scoring job."""
    return lambda rows: custom_scorer(rows, scorer)


def lexicon_sum_scorer(lexicon: dict, at_zero: str = "Positive") -> Callable[[str], str]:
    """A plain scorer: sum the valences of space-separated words, label by sign, and by ``at_zero`` at 0."""
    # Decimals, since a sum of floats can miss an exact zero.
    table = {w: Decimal(str(v)) for w, v in lexicon.items()}

    def score(text: str) -> str:
        s = sum(table.get(w, 0) for w in text.split(" ")) if text else 0
        return at_zero if s == 0 else "Positive" if s > 0 else "Negative"

    return score


# ---------------------------------------------------------------------------
# Join form, for word tables too large for tasks to hold.


def word_info_table(tokens: DataFrame, nouns: DataFrame, noun_exceptions: DataFrame, lexicon: DataFrame,
                    modifiers: DataFrame) -> DataFrame:
    """Per distinct token: its lemma, whether the lemma is a lexicon word, its kind and valence.

    ``tokens`` has one column ``token``.  Candidates come from the suffix rules
    or the irregular forms, are joined to the noun list, and the shortest wins.
    """
    distinct = tokens.select("token").distinct()
    exc = noun_exceptions.select(F.col("form").alias("token"), F.col("lemma").alias("cand"))
    with_exc = distinct.join(exc.select("token").distinct().withColumn("_exc", F.lit(True)), "token", "left")
    rules = F.array(*[
        F.when(F.col("token").endswith(s), F.concat(
            F.col("token").substr(F.lit(1), F.length("token") - F.lit(len(s))), F.lit(b)))
        for s, b in L.NOUN_SUFFIX_RULES
    ])
    by_rule = with_exc.where(F.col("_exc").isNull()).select(
        "token", F.explode(F.filter(rules, lambda c: c.isNotNull())).alias("cand"))
    cands = (
        distinct.select("token", F.col("token").alias("cand"))
        .unionByName(by_rule)
        .unionByName(exc.join(distinct, "token", "left_semi"))
    )
    noun_set = nouns.select(F.col("lemma").alias("cand")).distinct()
    found = cands.join(noun_set, "cand", "left_semi")
    best = found.groupBy("token").agg(
        F.min(F.struct(F.length("cand").alias("n"), F.col("cand").alias("c")))["c"].alias("lemma"))
    lemmas = distinct.join(best, "token", "left").select(
        "token", F.coalesce("lemma", "token").alias("lemma"))
    kinds = modifiers.select(F.col("word").alias("lemma"), F.when(F.col("kind") == "booster", V.BOOSTER)
                             .when(F.col("kind") == "dampener", V.DAMPENER)
                             .when(F.col("kind") == "negator", V.NEGATOR).otherwise(V.PLAIN).alias("kind"))
    lex = lexicon.select(F.col("word").alias("lemma"), F.col("valence"))
    return (
        lemmas.join(lex, "lemma", "left")
        .join(kinds, "lemma", "left")
        .select(
            "token",
            "lemma",
            F.col("valence").isNotNull().alias("lex"),
            F.coalesce("kind", F.lit(V.PLAIN)).alias("kind"),
            "valence",
        )
    )


def score_with_joins(df: DataFrame, row_id: list[str], nouns: DataFrame, noun_exceptions: DataFrame,
                     lexicon: DataFrame, modifiers: DataFrame, text_col: str = "CleanedTweets") -> DataFrame:
    """The same ``Lemmas``, ``scores``, ``Compound`` and ``PolarityScore`` as :func:`with_scores`, computed with joins.

    For word tables too large for tasks to hold.  ``row_id`` must identify the text:
    rows sharing it (copies) must share the text, which is scored once.
    Texts are exploded into positioned tokens, joined to the per-word table
    and regrouped by ``row_id``; the ordered array then goes through the same
    valence rules.
    """
    texts = df.select(*row_id, text_col).dropDuplicates(row_id)
    toks = texts.select(*row_id, F.posexplode_outer(T.split_fused_words(F.col(text_col))).alias("pos", "token"))
    info = word_info_table(toks.where(F.col("token").isNotNull()), nouns, noun_exceptions, lexicon, modifiers)
    joined = toks.join(info, "token", "left")
    item = F.struct(
        F.col("pos"),
        F.struct(
            F.col("lemma"),
            F.coalesce("lex", F.lit(False)).alias("lex"),
            F.coalesce("kind", F.lit(V.PLAIN)).alias("kind"),
            (F.col("valence") * F.lit(V.DEFAULT_CONSTANTS.unit)).cast("bigint").alias("v"),
        ).alias("info"),
    )
    grouped = joined.groupBy(*row_id).agg(
        F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), item))).alias("_items"))
    per_row = grouped.select(*row_id, F.transform("_items", lambda x: x["info"]).alias("_info"))
    scores = V.scores_from_kinds(F.col("_info"), None, valence_of=lambda x: x["v"])
    scored = per_row.select(*row_id, scores.alias("scores"), F.transform("_info", lambda x: x["lemma"]).alias("Lemmas"))
    has_text = F.col(text_col).isNotNull()
    out = df.join(scored, row_id, "left")
    return (
        out.withColumn("scores", F.when(has_text, F.col("scores")))
        .withColumn("Lemmas", F.when(has_text, F.col("Lemmas")))
        .withColumn("Compound", F.col("scores.compound"))
        .withColumn("PolarityScore", V.polarity_label(F.col("Compound")))
    )
