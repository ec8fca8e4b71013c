"""Turns a table of documents into tokens for training, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written before the next stage reads it.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.bpe import decode, encode, read_vocabulary
from murmur.llm.language_id import UNDETERMINED, fit, identify
from murmur.llm.secret_scan import fit_limits, masked, secret_spans
from murmur.llm.simhash import near_duplicates
from murmur.llm.source_mix import mix
from murmur.llm.storage import saved, table
from murmur.session import hand_on_fewer_documents

# A text goes when its likeliest language has a lower probability than this.
LEAST_LANGUAGE_SCORE = 0.5
# Share of the tokens that the mix keeps; what goes comes from the largest sources.
KEPT_TOKEN_SHARE = 0.95


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters or in no clear language, and name the language where ``lang`` is null.

    When no document has a language to learn from, only texts without letters go.
    """
    hand_on_fewer_documents(spark)
    model = fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", identify(F.col("text"), model))
    clear = (F.col("_found.lang_pred") != UNDETERMINED) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(clear).withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group, once.

    Documents without an id all stay, since no other can be kept in their place.
    """
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    first = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the secrets in each text by a mask; all documents stay."""
    text = masked(F.col("text"), secret_spans(F.col("text"), fit_limits(docs)))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources nearer to equal weights, without repeating documents."""
    return mix(docs, token_share=KEPT_TOKEN_SHARE, most_epochs=1).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each text, and whether they decode to the same text; null for a null text."""
    hand_on_fewer_documents(spark)
    vocabulary = read_vocabulary()
    # Stored before it is decoded, so that tasks hold the tables for one of the two at a time.
    coded = saved(docs.withColumn("token_ids", encode(F.col("text"), vocabulary)), "token-ids")
    return coded.select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        (decode(F.col("token_ids"), vocabulary) == F.col("text")).alias("round_trip"))


STAGES = [
    ("identify languages", identify_languages),
    ("keep one of near-duplicates", keep_one_of_near_duplicates),
    ("mask secrets", mask_secrets),
    ("mix sources", mix_sources),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the stored documents."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
