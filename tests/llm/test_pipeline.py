"""The stages from documents to token ids, one after another."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_works_on_what_the_last_one_kept(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, rows = docs.columns, [docs.count()]
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules", "repeated passages", "near copies", "source mix", "token ids"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, odd).checkpoint()
        assert docs.columns == columns and docs.schema.simpleString() == before.schema.simpleString()
        assert docs.join(before.select("doc_id"), "doc_id", "left_anti").isEmpty()
        rows.append(docs.count())
    assert rows[0] > rows[1] == rows[2] >= rows[3] > 0
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert ids.count() == rows[4] and ids.filter("not decodes or n_tokens <> size(ids)").isEmpty()


def test_a_run_ends_in_token_ids_of_every_source(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "source", "ids", "n_tokens", "decodes"]
    assert found.filter("not decodes").isEmpty() and found.agg(F.count_distinct("source")).head()[0] > 1
