"""Accuracy of the learned scores on documents that the models never saw."""

from pyspark.sql import functions as F

from climetric.llm import jobs


def test_languages_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = jobs.languages(spark, folder).where("held_out and lang_pred <> 'und'").join(known, "doc_id")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right >= 0.97 * total


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    counts = {(row[0], row[1]): row[2] for row in found.groupBy("toxic", "predicted").count().collect()}
    toxic, clean = counts.get((1, 1), 0), counts.get((0, 0), 0)
    assert toxic >= 0.9 * (toxic + counts.get((1, 0), 0)) > 0
    assert clean >= 0.97 * (clean + counts.get((0, 1), 0)) > 0
