"""Learned alternatives to the lexicon: a polarity classifier and word valences.

Both learn from messages with a human consensus label.  The classifier is a
Spark ML pipeline over features of the cleaned text only: hashed term
frequencies with IDF weights.  Training is distributed logistic regression;
the fitted model is saved to a folder, from which the scoring job can load it
as its scorer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.lookup import listed

TEXT = "CleanedTweets"
def polarity_pipeline(num_features: int = 1 << 16, reg_param: float = 0.1, max_iter: int = 30) -> Pipeline:
    """Cleaned words -> hashed counts -> IDF -> logistic regression."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol=TEXT, outputCol="_words", pattern=" ", gaps=True, minTokenLength=1),
            HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features, binary=True),
            IDF(inputCol="_tf", outputCol="_features", minDocFreq=3),
            LogisticRegression(
                featuresCol="_features", labelCol="_y", regParam=reg_param, maxIter=max_iter, elasticNetParam=0.0
            ),
        ]
    )


def training_rows(consensus: DataFrame, messages: DataFrame) -> DataFrame:
    """Records with a Positive or Negative consensus, their cleaned text and a 0/1 target."""
    labelled = consensus.where(F.col("consensus").isin("Positive", "Negative")).select(
        "topic", "partition", "offset", "consensus"
    )
    text = messages.where(F.col(TEXT).isNotNull()).select("topic", "partition", "offset", TEXT)
    return labelled.join(text, ["topic", "partition", "offset"], "inner").withColumn(
        "_y", (F.col("consensus") == "Positive").cast("double")
    )


def fit_polarity_model(train: DataFrame, model_path: str | None = None, **params) -> PipelineModel:
    """Fit the pipeline; when ``model_path`` is given, save the model there for scoring jobs."""
    rows = train.where(F.col(TEXT).isNotNull()).cache()
    model = polarity_pipeline(**params).fit(rows)
    rows.unpersist()
    if model_path:
        model.write().save(model_path)
    return model


def load_polarity_model(model_path: str) -> PipelineModel:
    return PipelineModel.load(model_path)


def predict_polarity(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``probability`` of Positive and ``prediction`` ('Positive' when it is at least 0.5).

    Rows with null text get null outputs.  The model is applied per row, in
    the same narrow stage, so it runs on streams too.
    """
    given = f"_given_{TEXT}"
    scored = model.transform(df.withColumn(given, F.col(TEXT)).withColumn(TEXT, F.coalesce(TEXT, F.lit(""))))
    p = F.when(F.col(given).isNotNull(), vector_to_array("probability")[1])
    columns = [F.col(given).alias(TEXT) if c == TEXT else F.col(c) for c in df.columns]
    return scored.select(*columns, p.alias("probability")).select(
        *df.columns, F.when(F.col("probability") >= 0.5, "Positive").when(F.col("probability") < 0.5, "Negative").alias("prediction"),
        "probability")


def model_scorer(model: PipelineModel) -> Callable[[DataFrame], DataFrame]:
    """The model as a scorer of the scoring job: appends ``PolarityScore`` to preprocessed rows."""
    return lambda rows: predict_polarity(model, rows).withColumnRenamed("prediction", "PolarityScore").drop("probability")


def learn_word_valences(
    labelled: DataFrame,
    lexicon_words,
    min_messages: int = 20,
    prior: float = 5.0,
    scale: float = 4.0,
) -> DataFrame:
    """Proposed valences for frequent words missing from the lexicon.

    ``labelled`` has ``CleanedTweets`` and a human ``consensus`` per record.
    For each word outside the lexicon that occurs in at least
    ``min_messages`` labelled messages, the valence is the smoothed mean
    polarity of those messages (Positive +1, Negative -1, Neutral 0, with
    ``prior`` pseudo-messages at 0), scaled to the lexicon's range.
    """
    polarity = (
        F.when(F.col("consensus") == "Positive", 1).when(F.col("consensus") == "Negative", -1).otherwise(0)
    )
    per_msg = labelled.where(F.col(TEXT).isNotNull() & F.col("consensus").isNotNull()).select(
        polarity.alias("y"), F.filter(F.split(TEXT, " "), lambda w: w != "").alias("words"))
    # Each word once per message.
    unknown = per_msg.select("y", F.explode(F.array_except("words", listed("words", lexicon_words))).alias("word"))
    stats = unknown.groupBy("word").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("y") == 1, 1)).alias("positive"),
        F.count(F.when(F.col("y") == -1, 1)).alias("negative"),
        F.count(F.when(F.col("y") == 0, 1)).alias("neutral"),
        F.sum("y").alias("_sum"),
    )
    valence = F.lit(scale) * F.col("_sum") / (F.col("messages") + F.lit(prior))
    return stats.where(F.col("messages") >= min_messages).select(
        "word", "messages", "positive", "negative", "neutral", F.round(valence, 3).cast("decimal(6,3)").alias("valence")
    )
