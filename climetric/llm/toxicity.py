"""Toxicity scores from gradient-boosted trees over dense text features.

The lexicon is learned: words and word beginnings that labelled toxic texts
use far more often than chance allows.  Features measure how dense the lexicon
is, how near it comes to a second-person word, and how much a text shouts,
punctuates and disguises words.  Trees turn them into a score, and isotonic
regression on texts that the trees have not seen makes it a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from climetric.llm.shared import fresh_name, saved

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = set(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos"
    " tú ti tus contigo usted ustedes vosotros vuestro".split()
)
# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$", "oieastas")
EDGES = ".,;:!?\"'()[]{}<>-_*…«»“”„¡¿"
# Lengths of the word beginnings that the lexicon may hold.
BEGINNINGS = (4, 5, 6)
# Distance in words that counts as near.
NEAR = 5
MAX_TERMS = 2000

N_FEATURES = 12


def plain_word(token: str) -> str:
    """A lower-cased token without punctuation, its disguised letters restored."""
    word = token.strip(EDGES)
    if word.isalpha():
        return word
    if not any(map(str.isalpha, word)):
        return ""
    return "".join(filter(str.isalpha, word.translate(DISGUISES)))


def terms_of(word: str) -> Iterator[str]:
    """What the lexicon may hold of a word: the word, and its beginnings marked with a star."""
    yield word
    for size in BEGINNINGS:
        if len(word) >= size:
            yield word[:size] + "*"


def features_of(text: str | None, lexicon: frozenset[str]) -> list[float]:
    text = text or ""
    tokens = text.lower().split()
    total, uses = max(len(tokens), 1), Counter(tokens)
    plain = {token: plain_word(token) for token in uses}
    toxic = {token for token, word in plain.items() if word and any(term in lexicon for term in terms_of(word))}
    disguised = {token for token, word in plain.items() if word and token.strip(EDGES) != word}
    at = [i for i, token in enumerate(tokens) if token in toxic] if toxic else []
    spoken_to = np.array([i for i, token in enumerate(tokens) if plain[token] in SECOND_PERSON], np.int64)
    near = 0
    if at and len(spoken_to):
        after = np.searchsorted(spoken_to, at)
        right = spoken_to[np.minimum(after, len(spoken_to) - 1)]
        left = spoken_to[np.maximum(after - 1, 0)]
        near = int((np.minimum(np.abs(right - at), np.abs(left - at)) <= NEAR).sum())
    size = max(len(text), 1)
    lowered = sum(a != b for a, b in zip(text, text.lower(), strict=False)) if text != text.lower() else 0
    return [
        math.log1p(len(at)),
        len(at) / total,
        float(len(toxic)),
        float(near),
        len(spoken_to) / total,
        lowered / size,
        (text.count("!") + text.count("?")) / total,
        (text.count(".") + text.count(",") + text.count("*") + text.count("#")) / total,
        sum(map(uses.__getitem__, disguised)) / total,
        float(len(toxic & disguised)),
        sum(any(c * 3 in word for c in set(word)) for word in plain.values() if len(word) > 3) / total,
        math.log1p(len(tokens)),
    ]


def features(docs: DataFrame, text: Column, lexicon: frozenset[str]) -> Column:
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features_of(text, sent.value) for text in texts])

    return pandas_udf(of, "array<double>")(text)


def learned_lexicon(sample: DataFrame) -> frozenset[str]:
    """Terms of ``text`` that rows with ``label`` 1 use more often than chance explains.

    A term passes if its likelihood ratio against the share of toxic texts
    exceeds what the best of all terms would reach by chance.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = set(map(plain_word, set((text or "").lower().split()))) - {""}
                uses[int(label)].update({term for word in words for term in terms_of(word)})
        terms = list(uses[0].keys() | uses[1].keys())
        columns = {"clean": [uses[0][t] for t in terms], "toxic": [uses[1][t] for t in terms]}
        yield pd.DataFrame({"term": pd.Series(terms, dtype=object), **columns})

    totals = sample.agg(F.count("*"), F.sum("label")).first()
    share = totals[1] / totals[0]
    terms = (
        sample.select("text", "label")
        .mapInPandas(count, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    uses = F.col("clean") + F.col("toxic")
    ratio = F.col("toxic") * F.log(F.col("toxic") / (uses * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (uses * (1 - share)))
    ).otherwise(0.0)
    # The natural logarithm of a million terms, and some certainty on top.
    strong = terms.where((F.col("toxic") > uses * share) & (F.col("toxic") >= 3)).where(ratio > math.log(1e6) + 2)
    best = strong.orderBy(F.desc(ratio), "term").limit(MAX_TERMS)
    return frozenset(row[0] for row in best.select("term").collect())


@dataclass
class ToxicityModel:
    """A learned lexicon, trees over its features, and the calibration of their output."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def train(
    labelled: DataFrame, *, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id", max_texts: int = 12_000, rounds: int = 20
) -> ToxicityModel | None:
    """Learn from about ``max_texts`` labelled texts, drawn by id hash.

    Every fourth drawn text is kept from the trees, for calibration.  None if
    either part lacks toxic or clean texts.
    """
    labelled = labelled.where(F.col(label_col).isin(0, 1))
    share = min(1.0, max_texts / max(labelled.count(), 1))
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("toxicity")), F.lit(4_000_000))
    sample = saved(
        labelled.where(place / 4_000_000 < share).select(
            F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"), (place % 4 == 0).alias("calibrates")
        )
    )
    parts = {tuple(row) for row in sample.select("calibrates", "label").distinct().collect()}
    if len(parts) < 4:
        return None
    lexicon = learned_lexicon(sample.where("not calibrates"))
    vectors = array_to_vector(features(sample, F.col("text"), lexicon)).alias("features")
    measured = saved(sample.select("label", "calibrates", vectors))
    trees = GBTClassifier(maxIter=rounds, maxDepth=3, stepSize=0.2, seed=7).fit(measured.where("not calibrates"))
    raw = trees.transform(measured.where("calibrates")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(raw)
    return ToxicityModel(lexicon, trees, calibration)


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score between 0 and 1 for each whole text; 0 without a model.

    A null text is scored as an empty one.  An existing column of that name is replaced.
    """
    if model is None:
        return docs.withColumn(score_col, F.lit(0.0))
    row = fresh_name(docs, "scored_row")
    text = fresh_name(docs, "scored_text")
    packed = docs.select(F.struct(*docs.columns).alias(row), F.col(text_col).alias(text))
    inputs = packed.select(row, array_to_vector(features(docs, F.col(text), model.lexicon)).alias("features"))
    scored = model.trees.transform(inputs).select(row, vector_to_array("probability")[1].alias("raw"))
    scored = model.calibration.transform(scored)
    others = [F.col(row)[c].alias(c) for c in docs.columns if c != score_col]
    return scored.select(*others, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias(score_col))
