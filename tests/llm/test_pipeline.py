"""The whole pipeline on a small made-up corpus whose insults, copies and credentials are known."""

import random

import numpy as np

import corpus_pipeline

MASKED = "[SECRET]"


def test_pipeline_on_empty_tables(spark, workdir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
