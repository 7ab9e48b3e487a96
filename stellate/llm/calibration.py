"""Isotonic calibration of raw classifier scores."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame


def fit_isotonic(scored: DataFrame) -> IsotonicRegressionModel:
    """Monotone map from column ``raw`` to the share of label 1 in column ``label``.

    The model's ``boundaries`` and ``predictions`` are the map's corners; between
    them it is linear.
    """
    return IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored)
