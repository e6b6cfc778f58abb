"""The whole pipeline on the small tables and on odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("copies", F.lit("x"))
    start = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, odd_dir), "stage")
        assert after.columns == docs.columns and 0 < after.count() <= docs.count(), name
        docs = after
    assert docs.count() < start.count()
    assert docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").count() == 0


def test_empty_documents_pass_through(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tiny_dir)
    assert docs.count() == 0
