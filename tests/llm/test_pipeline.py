from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import frame, rows


def test_stages_keep_columns_and_take_effect(spark):
    data = rows(n=60)
    data += [data[3], (None, data[30][1], "en", "s1", 1, "r", 1)]
    docs = frame(spark, data)
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, ""), "stage")
        assert docs.columns == frame(spark, []).columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] != counts[4] > 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_empty_table_passes_through(spark):
    docs = frame(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, ""), "stage")
    assert docs.count() == 0


def test_extra_columns_survive_whatever_their_names(spark):
    """Names that the stages use themselves; their values follow the row they came with."""
    names = ["key_", "times_", "rows_", "time_", "copy", "key", "row", "times", "rows", "col", "fp"]
    docs = frame(spark, rows(n=40)).drop("row")
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("u").cast("string")))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, corpus_pipeline.materialize(stage(spark, docs, ""), "stage")
        assert docs.columns == columns and docs.count()
        assert all(docs.where(F.col(f"`{n}`") != F.concat(F.lit(n), F.col("u").cast("string"))).isEmpty() for n in names)
