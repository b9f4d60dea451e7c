"""Every operator on made-up odd rows: nulls, empty and repeated rows, clashing columns, no rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from climetric.llm import  language_id, simhash, toxicity

CLASHING = "hits string, mixture string, kept boolean, score double, probability double, row_key long, fingerprint long, removed_lines string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"


def made_up(spark, texts):
    rows = [(i, text, "en", "a", len(text or ""), "h", "m", False, 9.0, 9.0, 1, 2, "r") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    random.seed(3)
    words = [" ".join(random.choices("alpha beta gamma delta epsilon zeta theta iota kappa".split(), k=60)) for _ in range(4)]
    texts = [(1, words[0]), (1, words[0]), (2, words[1]), (3, None), (4, ""), (5, " \n\t"), (None, words[2]), (None, None), (6, words[3] * 900)]
    return made_up(spark, texts).withColumn("lang", F.when(F.col("doc_id") == 2, None).otherwise(F.col("lang"))).withColumn(
        "source", F.when(F.col("doc_id") == 2, None).otherwise(F.col("source"))
    )


def test_different_texts_without_an_id_or_with_the_same_one_stay(spark):
    random.seed(5)
    vocabulary = [f"word{i}" for i in range(500)]
    texts = [" ".join(random.choices(vocabulary, k=80)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (1, texts[2]), (7, texts[3]), (7, texts[4])]
    single = simhash.drop_near_duplicates(made_up(spark, rows))
    assert sorted((i or 0, texts.index(text)) for i, text in single.select("doc_id", "text").collect()) == [(0, 0), (0, 1), (1, 2), (7, 3), (7, 4)]


def test_pipeline_stages_over_the_tables(spark, data_dir):
    stored = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert stored.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert 0 < stored.count() < spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()


def test_a_text_without_letters_has_no_language(spark):
    model = language_id.fit(np.stack([language_id.presence(t) for t in ("one two three", "eins zwei drei")]), ["en", "de"], 2, 0.1)
    signs = spark.createDataFrame([("½ ² ① Ⅷ 12 _",), ("",), (None,)], "text string")
    found = signs.select(language_id.predicted_language(signs, model, F.col("text")).alias("p")).select("p.*").collect()
    assert [tuple(row) for row in found] == [("und", 0.0)] * 3


def test_disguised_words_count_with_every_use():
    few, many = (toxicity.features_of(" ".join([f"w{'ab'[k % 2] * (k + 1)}0rd" for k in range(n)] * 3), frozenset()) for n in (19, 21))
    assert few[8] == many[8] == 1.0
