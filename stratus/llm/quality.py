"""Text quality by votes of the most similar labelled texts.

Each text becomes a vector of its words, its neighbouring character classes
and its share of repeated words. A singular value decomposition of the
labelled texts' vectors gives a latent space. A text's score is the mean
label of its nearest labelled texts there, weighted by cosine similarity.

Null and empty texts have a zero vector; their score is the mean label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import word_hashes

#: At most this many labelled texts are used, chosen by a hash of their ids.
LABELLED_TEXTS = 2000
DIMENSIONS = 64
NEIGHBOURS = 15
SHARPNESS = 4
WORD_BITS = 12
REPEAT_LEVELS = 12
BLOCK_ROWS = 256


def _character_classes() -> np.ndarray:
    """A class for every byte: letters by case, digits, white space, each symbol, and non-ASCII."""
    classes = np.full(256, 5, dtype=np.int64)
    for number, letters in enumerate((range(97, 123), range(65, 91), range(48, 58), range(32, 33), range(32))):
        classes[list(letters)] = number
    symbols = [byte for byte in range(33, 127) if not chr(byte).isalnum()]
    classes[symbols] = np.arange(len(symbols)) + 6
    return classes


CLASSES = _character_classes()
CLASS_COUNT = int(CLASSES.max()) + 1
FEATURES = (1 << WORD_BITS) + CLASS_COUNT**2 + REPEAT_LEVELS


def _unit(values: np.ndarray) -> np.ndarray:
    return values / np.maximum(np.linalg.norm(values, axis=-1, keepdims=True), 1e-9)


def text_features(text: str) -> np.ndarray:
    """Damped counts of hashed words and of pairs of character classes, and how much the words repeat."""
    if not text:
        return np.zeros(FEATURES, dtype=np.float32)
    words = word_hashes(text)
    kinds = CLASSES[np.frombuffer(text.encode(), np.uint8)]
    repeats = np.zeros(REPEAT_LEVELS)
    if len(words):
        distinct = len(np.unique(words)) / len(words)
        repeats[min(REPEAT_LEVELS - 1, int(-2 * np.log2(distinct)))] = 1
    word_counts = np.bincount((words >> np.uint64(64 - WORD_BITS)).astype(np.int64), minlength=1 << WORD_BITS)
    pair_counts = np.bincount(kinds[:-1] * CLASS_COUNT + kinds[1:], minlength=CLASS_COUNT**2)
    return np.concatenate([_unit(np.log1p(word_counts)), _unit(np.log1p(pair_counts)), repeats]).astype(np.float32)


@dataclass
class LabelledSpace:
    """The latent space with the labelled texts' unit vectors in it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> LabelledSpace:
        """Decompose the feature matrix by subspace iteration from a fixed start."""
        rank = min(DIMENSIONS, len(features))
        weights = np.sqrt(np.log1p(len(features) / (1 + (features > 0).sum(axis=0)))).astype(np.float32)
        weighted = features * weights
        basis = np.random.default_rng(7).standard_normal((len(features), rank + 16)).astype(np.float32)
        for _ in range(5):
            basis = np.linalg.qr(weighted @ (weighted.T @ basis))[0]
        axes = np.linalg.svd(basis.T @ weighted, full_matrices=False)[2][:rank]
        projection = np.ascontiguousarray(weights[:, None] * axes.T)
        return cls(projection, _unit(features @ projection), labels.astype(np.float32))

    def score(self, texts: pd.Series) -> np.ndarray:
        vectors = _unit(np.stack([text_features(text) for text in texts]) @ self.projection)
        cosines = vectors @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** SHARPNESS
        total = votes.sum(axis=1)
        mean = (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9)
        return np.where(total > 1e-9, np.clip(mean, 0, 1), self.labels.mean())


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> LabelledSpace:
    """Learn from up to 2,000 rows of ``labels`` (``doc_id`` and ``label``) and their texts in ``docs``.

    Rows without a label are left out. Without any labelled text every score is one half.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(LABELLED_TEXTS)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text).astype(np.float16).tobytes() for text in texts], dtype=object)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "label", packed("text").alias("features")).limit(2 * LABELLED_TEXTS).collect()
    if not rows:
        return LabelledSpace(np.zeros((FEATURES, 1), np.float32), np.zeros((1, 1), np.float32), np.array([0.5], np.float32))
    rows.sort(key=lambda row: (row["doc_id"], row["label"], row["features"]))
    features = np.stack([np.frombuffer(row["features"], np.float16) for row in rows]).astype(np.float32)
    return LabelledSpace.fit(features, np.array([row["label"] for row in rows]))


def score_quality(docs: DataFrame, space: LabelledSpace, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``into``, which replaces a column of that name."""
    shared = SparkSession.active().sparkContext.broadcast(space)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = [texts.iloc[at : at + BLOCK_ROWS] for at in range(0, len(texts), BLOCK_ROWS)]
        return pd.Series(np.concatenate([shared.value.score(block) for block in blocks]) if blocks else [], dtype="float64")

    return docs.withColumn(into, score(F.coalesce(F.col(text), F.lit(""))))
