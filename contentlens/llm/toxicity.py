"""Toxicity scores from a sparse logistic regression on word n-grams.

Words, word pairs and pairs with one word between them are hashed to a fixed
number of coordinates. FTRL-proximal gives every coordinate its own learning
rate and keeps weights at zero until the evidence exceeds the L1 penalty, so
the fitted model is a short list of weights that travels with the tasks. Many
labelled documents are dealt to parts that are fitted side by side, and the
model is the mean of theirs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.llm.hashing import byte_codes, mix, word_hashes
from contentlens.llm.ids import rows_of

WORD_CODES = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))
FEATURE_BITS = 22
PART_DOCUMENTS = 12_000  # about so many labelled documents, at most, are fitted in one task


@dataclass(frozen=True)
class ToxicityModel:
    """Features with a weight, in ascending order, and the weights; feature 0 is in every text."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; null and empty texts get the bias alone."""
        found = text_features(text)
        places = np.minimum(np.searchsorted(self.features, found), max(len(self.features) - 1, 0))
        known = np.unique(places[self.features[places] == found]) if len(self.features) else places[:0]
        return float(1 / (1 + np.exp(-self.weights[known].sum())))


def text_features(text: str | None) -> np.ndarray:
    """Hashed words, word pairs and skip-grams of the whole text, repeats included, after the bias."""
    words = word_hashes(text or "", WORD_CODES)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    skips = mix(words[:-2] * np.uint64(5) + words[2:])
    hashed = np.concatenate([words, pairs, skips]) >> np.uint64(64 - FEATURE_BITS)
    return np.concatenate([np.zeros(1, np.int32), hashed.astype(np.int32)])


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 8.0, l2: float = 1.0, passes: int = 4) -> ToxicityModel:
    """FTRL-proximal over examples given as distinct feature indexes, in the given order."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(of: np.ndarray) -> np.ndarray:
        rate = (beta + np.sqrt(n[of])) / alpha + l2
        return -np.sign(z[of]) * np.maximum(np.abs(z[of]) - l1, 0) / rate

    for _ in range(passes):
        for features, label in zip(examples, labels):
            w = weights(features)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            squares = n[features]
            z[features] += gradient - (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / alpha * w
            n[features] = squares + gradient**2
    features = np.flatnonzero((z > l1) | (z < -l1)).astype(np.int32)
    return ToxicityModel(features, weights(features))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks.

    Rows without an id or a label are left out. With no labelled rows the model
    is empty and scores 0.5.
    """
    labelled = labels.select("doc_id", "toxic").where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    parts = max(1, -(-labelled.count() // PART_DOCUMENTS))

    def fit(texts: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        examples = texts.merge(marks, on="doc_id")
        if examples.empty:
            return pd.DataFrame({"feature": np.empty(0, np.int32), "weight": np.empty(0)})
        examples = examples.iloc[np.argsort(mix(examples["doc_id"].to_numpy().astype(np.uint64)), kind="stable")]
        model = fit_ftrl([np.unique(text_features(t)) for t in examples["text"]], examples["toxic"].to_numpy())
        # The row of feature -1 counts the parts.
        return pd.DataFrame({"feature": np.append(-1, model.features), "weight": np.append(1.0, model.weights)})

    texts = rows_of(docs.select("doc_id", "text"), "doc_id", labelled)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    # Added in ascending order, so that reruns agree to the last bit.
    total = F.aggregate(F.array_sort(F.collect_list("weight")), F.lit(0.0), lambda sum_, weight: sum_ + weight)
    fitted = (texts.groupBy(part).cogroup(labelled.groupBy(part)).applyInPandas(fit, "feature int, weight double")
              .groupBy("feature").agg(total.alias("weight")).toPandas().sort_values("feature"))
    features, weights = fitted["feature"].to_numpy(np.int32), fitted["weight"].to_numpy(float)
    return ToxicityModel(features[1:], weights[1:] / weights[:1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole ``text`` is toxic in ``column``."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn(column, scores("text"))
