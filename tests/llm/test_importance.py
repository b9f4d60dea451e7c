"""Resampling towards a target against a plain definition, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from climetric.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, max_words: int) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + size]) for size in range(1, max_words + 1) for i in range(len(words) - size + 1)]


def plain_ranking(texts: list[tuple], target: list, max_words: int, buckets: int) -> dict:
    def counts(rows):
        return Counter(zlib.crc32(f.encode()) % buckets for text in rows for f in features(text, max_words))

    corpus, wanted = counts(text for _, text in texts), counts(target)
    every, total = corpus.total(), wanted.total()
    found = {}
    for doc_id, text in texts:
        weight = 0
        for feature in features(text, max_words):
            b = zlib.crc32(feature.encode()) % buckets
            weight += math.floor(1000 * math.log((wanted[b] + 1) * (every + buckets) / ((corpus[b] + 1) * (total + buckets))))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found[doc_id] = [len(features(text, max_words)), weight, score, None]
    order = sorted((-found[i][2], i) for i, text in texts if len(features(text, 1)) >= 20)
    for rank, (_, doc_id) in enumerate(order[: len(order) // 10], 1):
        found[doc_id][3] = rank
    return {i: tuple(row) for i, row in found.items()}


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    random.seed(8)
    vocabulary = "Lake river STONE wind été 日本語 snow, rain;fall 12 a-b \x00 ice".split(" ")
    lines = [" ".join(random.choices(vocabulary, k=random.randint(0, 12))) for _ in range(40)]
    found = [(i, random.choice(["\n", "\r\n", "\n\n"]).join(random.choices(lines, k=random.randint(1, 9)))) for i in range(250)]
    return [*found, (250, None), (251, ""), (252, "\n\n"), (253, "word " * 19), (254, "wind " * 20), (255, "snow\n" * 5000)]


@pytest.mark.parametrize(("max_words", "group_bytes"), [(1, 16 << 20), (3, 16 << 20), (3, 500)])
def test_ranking_equals_the_plain_definition(spark, monkeypatch, texts, max_words, group_bytes):
    monkeypatch.setattr(importance, "SEGMENT_BYTES", group_bytes)
    target = ["snow and wind\nover the lake", "ice", None, "snow"]
    docs = spark.createDataFrame([(*row, 1) for row in texts], "doc_id long, text string, rank int").repartition(7)
    benchmark = spark.createDataFrame([(text,) for text in target], "text string")
    found = importance.ranked(docs, benchmark, max_words=max_words, buckets=97).collect()
    got = {row["doc_id"]: (row["n_features"], row["weight"], row["score"], row["rank"]) for row in found}
    assert len(found) == len(texts) and got == plain_ranking(texts, target, max_words, 97)


def test_drawn_documents_keep_their_columns(spark, texts):
    docs = spark.createDataFrame([(*row, "x") for row in texts], "doc_id long, text string, drawn_id string")
    benchmark = spark.createDataFrame([("snow and wind",)], "text string")
    drawn = importance.resampled(docs, benchmark, percent=20)
    ranked = importance.ranked(docs, benchmark, percent=20).where("rank is not null")
    assert drawn.columns == docs.columns
    assert {r[0] for r in drawn.select("doc_id").collect()} == {r[0] for r in ranked.select("doc_id").collect()} != set()


def test_an_empty_table_and_an_empty_target(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.ranked(docs, docs).count() == 0
    one = spark.createDataFrame([(None, "word " * 30), (None, None)], "doc_id long, text string")
    assert importance.ranked(one, docs, percent=100).where("rank = 1").count() == 1
