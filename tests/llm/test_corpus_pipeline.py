"""The corpus pipeline's stages."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def batch_rows(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    yield before
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_python_workers_get_few_texts_at_a_time(spark, batch_rows):
    @F.pandas_udf("long")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    docs = spark.range(0, 9_000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    kept = corpus_pipeline.redact_secrets(spark, docs, "")
    assert kept.select(together("text").alias("n")).agg(F.max("n")).first()[0] <= 2_000
    assert kept.count() == 9_000
