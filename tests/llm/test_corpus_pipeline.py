"""The whole pipeline on a small table, and each stage's columns."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


def test_stages_keep_columns_and_odd_rows_pass(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, "").columns == docs.columns
    tokens = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert 0 < tokens.count() < docs.count() and "tokens" in tokens.columns
