"""Each stage's decisions on rows made for it; the password is made up for the test."""

import os
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, run


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_stages_on_odd_rows(spark, tmp_path):
    english = ["the thing they thought was there with them", "another word about the weather this morning", "nobody knows where the others went after lunch"]
    german = ["das ist nicht die sache die wir suchen", "er ging schnell nach hause und schlief ein"]
    rows = [(i, t, "en", "a1", len(t)) for i, t in enumerate(english)] + [(i, t, "de", "b1", len(t)) for i, t in enumerate(german, 10)]
    rows += [(20, english[0].upper(), None, None, None), (21, None, "en", "a1", 0), (22, "12 34 !!", "en", "a1", 8), (23, "", "en", "a1", 0),
             (24, "the others thought password=hunter22 was there", None, "a1", 46), rows[1], (None, "the word without a number", "en", "a1", 25)]
    docs = documents(spark, rows)
    columns, kept = docs.columns, []
    for name, stage in STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == columns, name
        path = str(tmp_path / name)
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append(sorted(docs.collect(), key=str))
    languages, distinct, masked, mixed = kept
    assert {r.doc_id for r in languages} == {0, 1, 2, 10, 11, 20, 24, None}
    assert {r.doc_id: r.lang for r in languages}[20] == "en"
    assert sorted(str(r.doc_id) for r in distinct) == ["0", "1", "10", "11", "2", "24", "None"]
    assert {r.doc_id: r.text for r in masked}[24] == "the others thought [SECRET] was there"
    assert len(masked) == len(distinct) and set(mixed) <= set(masked) and len(mixed) >= len(masked) - 2
    final = STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert len(final) == len(mixed) and all(r.round_trip and r.n_tokens * 4 == len(r.token_ids) for r in final)


def test_empty_table(spark, tmp_path):
    docs = documents(spark, [])
    for name, stage in STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.collect() == [], name


def test_run_keeps_clean_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    given = spark.read.parquet(os.path.join(tables, "documents.parquet")).count()
    out = run(spark, tables)
    assert 0.75 * given < out.count() <= given
    assert out.where("NOT round_trip").count() == 0
    assert corpus_pipeline.run is run


def test_one_function_of_the_vocabulary_at_a_time(spark):
    docs = spark.createDataFrame([(1, "en", "a", 2, "ab")], "doc_id long, lang string, source string, n_chars long, text string")
    coded = corpus_pipeline.encode_tokens(spark, docs, "")
    assert coded.first().round_trip
    assert coded._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


@pytest.mark.parametrize("stage", [corpus_pipeline.identify_languages, corpus_pipeline.encode_tokens])
def test_python_tasks_hold_a_thousand_documents_at_most(spark, stage):
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    stage(spark, documents(spark, [(1, "some words", "en", "a1", 10)]), "")

    @F.arrow_udf("int")
    def together(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([len(batch)] * len(batch), pa.int32())

    assert spark.range(3_000, numPartitions=1).select(F.max(together("id"))).first()[0] == 1_000
