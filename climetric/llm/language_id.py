"""Language identification with a string kernel.

Two texts are alike if they contain the same short character sequences: the
blended-spectrum presence kernel counts the n-grams of one to four characters
that both texts have, normalised by their own counts.  The Nyström method
approximates it with a bounded number of landmark texts, and kernel ridge
regression fits one scorer per language on the landmark features.  As the
presence kernel is a dot product, landmarks and weights fold into one matrix,
so a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UNKNOWN = "und"
# n-grams are hashed into this many presence bits.
BITS = 1 << 14
SIZES = (1, 2, 3, 4)
# Texts scored by one product, and characters of a long text whose n-grams are taken at once.
BATCH = 64
BLOCK = 1 << 20


def presence(text: str) -> np.ndarray:
    """Which hashed n-grams of the lower-cased text are present."""
    found = np.zeros(BITS, bool)
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    for start in range(0, len(codes), BLOCK):
        part = codes[start : start + BLOCK + max(SIZES) - 1]
        grams = np.zeros(len(part), np.uint32)
        for size in range(1, max(SIZES) + 1):
            if len(part) < size:
                break
            grams = grams[: len(part) - size + 1] * np.uint32(0x01000193) + part[size - 1 :] + np.uint32(size)
            if size in SIZES:
                found[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS.bit_length() + 1)] = True
    return found


def normalised(rows: np.ndarray) -> np.ndarray:
    """Presence rows scaled to unit length, which normalises the kernel."""
    rows = rows.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Languages in order, one column of gram weights for each, and their offsets."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """A share between 0 and 1 of each language for each text."""
        raw = normalised(np.stack([presence(text) for text in texts])) @ self.weights + self.offsets
        odds = np.exp(SHARPNESS * (raw - raw.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


# Turns differences of regression scores, which lie around 0 and 1, into shares.
SHARPNESS = 6.0


def fit(rows: np.ndarray, labels: list[str], landmarks: int, ridge: float) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on Nyström features."""
    languages = sorted(set(labels))
    x = normalised(rows)
    targets = np.array([[label == language for language in languages] for label in labels], np.float64)
    # Landmarks take turns among the languages, so that rare ones have theirs.
    turns = pd.Series(labels).groupby(labels).cumcount().to_numpy()
    z = x[np.argsort(turns, kind="stable")[:landmarks]]
    values, vectors = np.linalg.eigh((z @ z.T).astype(np.float64))
    firm = values > 1e-6 * values.max()
    whiten = vectors[:, firm] / np.sqrt(values[firm])
    features = (x @ z.T).astype(np.float64) @ whiten
    mean, share = features.mean(axis=0), targets.mean(axis=0)
    centred = features - mean
    solved = np.linalg.solve(centred.T @ centred + ridge * np.eye(centred.shape[1]), centred.T @ (targets - share))
    return LanguageModel(languages, (z.T @ (whiten @ solved)).astype(np.float32), (share - mean @ solved).astype(np.float32))


def train(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    max_texts: int = 3000,
    landmarks: int = 400,
    ridge: float = 0.1,
) -> LanguageModel | None:
    """Learn from at most about ``max_texts`` labelled texts, drawn evenly over the languages by id hash.

    Only their presence bits, two kilobytes a text, reach the driver.  Texts
    without letters teach nothing; None if no text is left.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull())
    counts = {row[0]: row[1] for row in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return None
    quota = max_texts / len(counts)
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("language")), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, quota / n))))

    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(presence(text)).tobytes() for text in texts], dtype=object)

    drawn = labelled.where((place < share[F.col(lang_col)]) & F.col(text_col).rlike(r"\p{L}"))
    bits = pandas_udf(packed, "binary")(F.col(text_col))
    rows = drawn.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), bits.alias("bits")).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["id", "lang"], kind="stable")
    matrix = np.stack([np.unpackbits(np.frombuffer(bits, np.uint8)) for bits in rows["bits"]])
    return fit(matrix, rows["lang"].tolist(), landmarks, ridge)


def predicted_language(docs: DataFrame, model: LanguageModel | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text; ``und`` and 0 without letters or model."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if sent.value is not None and t is not None and any(map(str.isalpha, t))]
            for start in range(0, len(known), BATCH):
                part = known[start : start + BATCH]
                shares = sent.value.scores([texts.iloc[i] for i in part])
                lang[part] = [sent.value.languages[i] for i in shares.argmax(axis=1)]
                score[part] = shares.max(axis=1)
            yield pd.DataFrame({"lang": lang, "score": score})

    return pandas_udf(predict, "lang string, score double")(text)
