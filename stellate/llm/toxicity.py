"""Toxicity from dense features with calibrated gradient-boosted trees.

The features measure how densely a text uses words of a learned lexicon, how
often such a word stands near a second-person pronoun, capitals, punctuation,
and words disguised by digits or symbols. The lexicon lists word stems, so that
it covers inflected and compound forms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, functions as F

from stellate.llm.calibration import fit_isotonic
from stellate.llm.text import WORD_BYTES, labelled_texts, utf8, written

STEM_BYTES = 6  # a word's stem is its beginning
LEAST_TEXTS = 4  # toxic texts that must hold a lexicon stem
LEAST_Z = 4.0  # standard errors by which its log odds exceed zero
NEAR = 4  # words between a lexicon stem and a pronoun that count as close

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".encode().split()
)
# Characters that often stand in for a letter: 0 o, 1 i, 3 e, 4 a, 5 s, 7 t, @ a, $ s, ! i.
_DISGUISED = bytes.maketrans(b"013457@$!", b"oieastasi")
_PLAIN_WORD = bytes(WORD_BYTES[_DISGUISED[b]] for b in range(256))
_CAPITALS, _MARKS = bytes(range(65, 91)), b"!?*#$%&"


def stems(words: list[bytes]) -> list[bytes]:
    return [w[:STEM_BYTES] for w in words]


def _stem_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stem, how many texts of label 1 and of label 0 hold it."""
    for batch in batches:
        by_label = (Counter(), Counter())
        for text, label in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
            by_label[label >= 0.5].update(set(stems(text.translate(WORD_BYTES).split())))
        found = list(by_label[0] | by_label[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.binary()), *(pa.array([c[s] for s in found], pa.int64()) for c in by_label)],
            ["stem", "clean", "toxic"],
        )


def learn_lexicon(sample: DataFrame) -> dict[bytes, float]:
    """Stems whose log odds in toxic texts are high beyond chance, with these log odds."""
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy((F.col("label") >= 0.5).alias("toxic")).count().collect()}
    clean, toxic = sizes.get(False, 0) + 1.0, sizes.get(True, 0) + 1.0
    texts = sample.select("text", "label").mapInArrow(_stem_texts, "stem binary, clean long, toxic long")
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    kept = (
        texts.groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("odds", odds)
        .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("odds") >= LEAST_Z * error))
    )
    return {bytes(r["stem"]): r["odds"] for r in kept.collect()}


def features(text: bytes, lexicon: dict[bytes, float]) -> list[float]:
    """Dense features of one whole text."""
    words = text.translate(WORD_BYTES).split()
    n, size = len(words) + 1, len(text) + 1
    begun = stems(words)
    hits = list(filter(lexicon.__contains__, begun))
    near = 0
    if hits:
        places = [i for i, w in enumerate(begun) if w in lexicon]
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in places)
    disguised = sum(map(lexicon.__contains__, stems(text.translate(_PLAIN_WORD).split()))) - len(hits)
    return [
        len(hits) / n,
        float(np.log1p(len(hits))),
        sum(map(lexicon.__getitem__, hits)) / n,
        max(map(lexicon.__getitem__, hits), default=0.0),
        near / n,
        near / (len(hits) + 1),
        max(0, disguised) / n,
        1 - len(text.translate(None, _CAPITALS)) / size,
        1 - len(text.translate(None, _MARKS)) / size,
        float(np.log(n)),
    ]


def feature_column(lexicon: dict[bytes, float]) -> Callable[[str], Column]:
    @F.arrow_udf("array<double>")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([features(t, lexicon) for t in utf8(texts)], pa.list_(pa.float64()))

    return column


@dataclass
class ToxicityModel:
    """``trees`` and ``calibration`` are None when training saw fewer than two labels."""

    lexicon: dict[bytes, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float


def fit(docs: DataFrame, labels: DataFrame, trainable: Column, max_rows: int = 30_000, seed: int = 7) -> ToxicityModel:
    """Learn from about ``max_rows`` labelled documents at most.

    Separate parts of them, chosen by a hash of the id, give the lexicon (half),
    the trees (three tenths) and the calibration (two tenths), so no later step
    trusts what an earlier one has memorised.
    """
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(10))
    sample = written(
        labelled_texts(docs, labels, "toxic", trainable, max_rows).select("text", "label", part.alias("part")),
        "toxicity-sample",
    )
    lexicon = learn_lexicon(sample.where("part < 5"))
    rows = written(
        sample.where("part >= 5").select(
            array_to_vector(feature_column(lexicon)("text")).alias("features"), "label", "part"
        ),
        "toxicity-features",
    )
    shares = rows.where("part < 8").agg(F.avg("label"), F.countDistinct("label")).first()
    if shares[1] < 2:
        return ToxicityModel(lexicon, None, None, 0.5 if shares[0] is None else shares[0])
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=seed).fit(rows.where("part < 8"))
    held = trees.transform(rows.where("part >= 8")).select(vector_to_array("probability")[1].alias("raw"), "label")
    return ToxicityModel(lexicon, trees, None if held.isEmpty() else fit_isotonic(held), 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every whole text, repeated rows included.

    Null and empty texts hold no lexicon word and score accordingly. When
    training saw fewer than two labels every text gets the same score.
    """
    if model.trees is None:
        return docs.select(id_col, F.lit(float(model.constant)).alias("score"))
    rows = docs.select(F.col(id_col).alias("_id"), array_to_vector(feature_column(model.lexicon)("text")).alias("features"))
    scored = model.trees.transform(rows).select("_id", vector_to_array("probability")[1].alias("raw"))
    if model.calibration is not None:
        scored = model.calibration.transform(scored).withColumn("raw", F.col("prediction"))
    return scored.select(F.col("_id").alias(id_col), F.least(F.greatest("raw", F.lit(0.0)), F.lit(1.0)).alias("score"))
