"""Text quality from document statistics with a kernel ridge classifier.

Random Fourier features approximate a Gaussian kernel over the statistics. The
ridge weights come from normal equations that each partition sums on its own
rows, and isotonic calibration turns the ridge score into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stellate.llm.calibration import fit_isotonic
from stellate.llm.text import WORD_BYTES, labelled_texts, utf8, written

PARTS = 16  # partitions whose sums meet on the driver
RIDGE = 1e-4  # penalty per training row
BANDWIDTH = 2.5  # width of the Gaussian kernel over standardised statistics

# Which bytes each share counts: upper case, lower case, digits, sentence marks,
# line breaks, other ASCII symbols, bytes of non-ASCII characters.
_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b".,;:?'\"",
    b"\n",
    b"!#$%&*+-/<=>@\\^_`|~()[]{}",
    bytes(range(128, 256)),
]
_CLASS_OF = np.array([[byte in members for members in _CLASSES] for byte in range(256)], dtype=float)
N_STATISTICS = len(_CLASSES) + 6


def statistics(text: bytes) -> np.ndarray:
    """Length, character shares, word length and repetition of one whole text."""
    out = np.zeros(N_STATISTICS)
    if not text:
        return out
    k = len(_CLASSES)
    out[:k] = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF / len(text)
    words = text.translate(WORD_BYTES).split()
    n = len(words)
    lines = text.split(b"\n")
    out[k] = np.log1p(n)
    out[k + 1] = len(text) / (n + 1)
    out[k + 2] = np.log1p(len(set(words))) / np.log1p(n) if n else 0  # falls when words repeat
    out[k + 3] = len(set(zip(words, words[1:]))) / (n - 1) if n > 1 else 1
    out[k + 4] = len(set(lines)) / len(lines)
    out[k + 5] = np.log1p(n / len(lines))
    return np.minimum(out, 50.0)


def statistics_column(text: str) -> Column:
    @F.arrow_udf("array<double>")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t) for t in utf8(texts)], pa.list_(pa.float64()))

    return column(text)


def _matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def summed_products(rows: DataFrame, lift: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the outer product of (1, lifted statistics, label).

    Each partition sums its own rows; at most ``PARTS`` matrices reach the driver.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                lifted = lift(_matrix(batch.column(0)))
                label = batch.column(1).to_numpy(zero_copy_only=False)
                full = np.column_stack([np.ones(len(lifted)), lifted, label])
                total = total + full.T @ full
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

    parts = rows.select("statistics", "label").coalesce(PARTS).mapInArrow(sums, "sums array<double>").collect()
    total = np.sum([p["sums"] for p in parts], axis=0)
    return total.reshape(int(len(total) ** 0.5), -1)


@dataclass
class QualityModel:
    """Standardisation, random projection, ridge weights and calibration corners."""

    mean: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    boundaries: np.ndarray
    calibrated: np.ndarray

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics."""
        standard = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.sqrt(2 / len(self.phase)) * np.cos(standard @ self.projection + self.phase)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.weights[0] + self.lift(rows) @ self.weights[1:]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(rows), self.boundaries, self.calibrated), 0, 1)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    trainable: Column,
    max_rows: int = 30_000,
    n_features: int = 256,
    seed: int = 7,
) -> QualityModel | None:
    """Learn from about ``max_rows`` labelled documents at most; None without any.

    A fifth of them, chosen by a hash of the id, only calibrates.
    """
    sample = labelled_texts(docs, labels, "quality", trainable, max_rows)
    rows = written(
        sample.select(
            statistics_column("text").alias("statistics"),
            "label",
            (F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(5)) == 0).alias("calibrates"),
        ),
        "quality-statistics",
    )
    fitted = rows.where(~F.col("calibrates"))
    if fitted.isEmpty():
        return None
    moments = summed_products(fitted, lambda x: x)
    mean = moments[0, 1:-1] / moments[0, 0]
    variance = np.diag(moments)[1:-1] / moments[0, 0] - mean**2
    random = np.random.default_rng(seed)
    model = QualityModel(
        mean=mean,
        scale=np.sqrt(np.maximum(variance, 1e-8)),
        projection=random.normal(size=(N_STATISTICS, n_features)) / BANDWIDTH,
        phase=random.uniform(0, 2 * np.pi, n_features),
        weights=np.zeros(n_features + 1),
        boundaries=np.array([0.0, 1.0]),
        calibrated=np.array([0.0, 1.0]),
    )
    products = summed_products(fitted, model.lift)
    penalty = RIDGE * products[0, 0] * np.eye(n_features + 1)
    penalty[0, 0] = 0
    model.weights = np.linalg.solve(products[:-1, :-1] + penalty, products[:-1, -1])

    @F.arrow_udf("double")
    def raw(arrays: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(arrays)))

    held = rows.where("calibrates").select(raw("statistics").alias("raw"), "label")
    if not held.isEmpty():
        corners = fit_isotonic(held)
        model.boundaries, model.calibrated = np.array(corners.boundaries), np.array(corners.predictions)
    return model


def quality_score(model: QualityModel | None) -> Callable[[str], Column]:
    """Column function from a text column to the probability of good quality.

    Null and empty texts are scored by their all-zero statistics. Without a
    model every text scores one half.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model is None or not len(texts):
            return pa.array([0.5] * len(texts), pa.float64())
        return pa.array(model.score(np.array([statistics(t) for t in utf8(texts)])))

    return score
