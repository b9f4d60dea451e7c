"""Settings of the corpus pipeline."""

import pytest

import corpus_pipeline

BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize(("given", "used"), [(10_000, 1_000), (0, 1_000), (200, 200)])
def test_python_workers_take_short_batches(spark, given, used):
    before = spark.conf.get(BATCH)
    try:
        spark.conf.set(BATCH, given)
        docs = spark.createDataFrame([(1, "a made-up text", "a")], "doc_id long, text string, source string")
        corpus_pipeline.near_duplicates(spark, docs, "")
        assert int(spark.conf.get(BATCH)) == used
    finally:
        spark.conf.set(BATCH, before)
