"""Quality scores from compression with dictionaries of good and of bad text.

A text compresses better with a dictionary of its own kind. The difference of
its two compressed sizes, per byte of text, becomes a probability through a
logistic curve fitted on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 512            # texts are compressed in such pieces, so that the dictionaries count throughout
DICTIONARY_BYTES = 1 << 19   # of what the texts of a label have most in common
LEVEL = 9                    # lower levels miss matches in the dictionaries
TRAINING_DOCUMENTS = 12_000  # at most so many labelled documents are learned from, chosen by a hash of their id


@dataclass
class QualityModel:
    """Raw dictionaries of good and bad text and the curve ``1 / (1 + exp(-(slope * difference + offset)))``."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0
    _level: int = field(default=LEVEL, repr=False)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.bad, self.good):
            options = {"level": self._level, "write_content_size": False, "write_dict_id": False}
            if len(content) >= 8:  # the least that the library takes
                dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                dictionary.precompute_compress(level=self._level)
                options["dict_data"] = dictionary
            made.append(zstandard.ZstdCompressor(**options))
        return made

    def difference(self, text: str | None) -> float:
        """Bytes saved by the good dictionary against the bad one, per byte of the whole text; 0 if empty."""
        data = (text or "").encode("utf-8", "surrogatepass")
        bad, good = self._compressors
        saved = sum(len(bad.compress(piece)) - len(good.compress(piece))
                    for piece in (data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)))
        return saved / max(len(data), 1)

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is of good quality."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -35, 35))))


def build_dictionary(texts: list[str]) -> bytes:
    """What the whole ``texts`` have in common; if they are too few or too short to tell, all of them."""
    samples = [data for data in (t.encode("utf-8", "surrogatepass") for t in texts) if data]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)


def fit_curve(differences: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton's method with a slight pull to zero."""
    x = np.column_stack([100 * differences, np.ones(len(differences))])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -35, 35)))
        gradient = x.T @ (p - labels) + ridge * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(2), gradient)
        weights = weights - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return 100 * float(weights[0]), float(weights[1])


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality``) marks.

    The dictionaries are built from half of the chosen documents, the other half
    fit the curve; both use whole texts. Rows without an id or a label are left out; with no labelled rows
    every score is 0.5.
    """
    order = F.xxhash64("doc_id")
    chosen = (labels.select("doc_id", "quality").where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .orderBy(order, "doc_id", "quality").limit(TRAINING_DOCUMENTS))
    # The choice is bounded, so every task can have it.
    examples = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
                .withColumn("place", F.xxhash64("doc_id", F.lit(1))))

    def dictionary(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows.sort_values(["place", "text"])["text"].tolist()
        return pd.DataFrame({"quality": rows["quality"].iloc[:1], "content": [build_dictionary(texts)]})

    built = dict(examples.where(F.col("place") % 2 == 0).groupBy("quality")
                 .applyInPandas(dictionary, "quality int, content binary").collect())
    model = QualityModel(*(bytes(built.get(label, b"")) for label in (1, 0)))

    def differences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"difference": [model.difference(t) for t in batch["text"]], "quality": batch["quality"]})

    held = examples.where(F.col("place") % 2 != 0).select("text", "quality")
    fitted = held.mapInPandas(differences, "difference double, quality int").toPandas()
    model.slope, model.offset = fit_curve(fitted["difference"].to_numpy(float), fitted["quality"].to_numpy(float))
    return model


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that each whole ``text`` is of good quality in ``column``."""
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn(column, scores("text"))
