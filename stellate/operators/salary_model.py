"""Salary estimate: learn salary from job, department, location and tenure.

Categorical keys are target-encoded (mean salary per job, department and
location, smoothed toward the global mean) from the training rows only;
those encodings are small per-key aggregates, joined back to the fact.  A
linear regression over the encodings and tenure is fitted with Spark ML on
the training rows.  Rows are split into training and held-out sets by a
hash of their key, so the split is repeatable and needs no shuffle.

Each fact row gets its estimate, the residual and a flag when the residual
exceeds ``outlier_sigmas`` times the held-out root-mean-square error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.operators.star import join_dimension
from stellate.session import scratch_root

CATEGORIES = ("job_key", "department_key", "location_key")
# Pseudo-count pulling small groups toward the global mean.
SMOOTHING_ROWS = 20.0


@dataclass(frozen=True)
class SalaryModelSummary:
    train_rows: int
    test_rows: int
    test_rmse: float
    baseline_rmse: float  # predicting the training mean for every held-out row


def holdout_flag(key: str, test_percent: int = 20) -> Column:
    """True for the held-out share of rows, decided by a hash of ``key``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < F.lit(test_percent)


def _encode(train: DataFrame, rows: DataFrame, column: str, global_mean: float) -> DataFrame:
    stats = train.groupBy(column).agg(F.sum("y").alias("s"), F.count(F.lit(1)).alias("c"))
    # One row per key: kept, so fitting and scoring do not aggregate again.
    enc = stats.select(
        column,
        ((F.col("s") + F.lit(SMOOTHING_ROWS * global_mean)) / (F.col("c") + F.lit(SMOOTHING_ROWS))).alias(
            f"{column}_enc"
        ),
    ).checkpoint()
    out = join_dimension(rows, enc, column, "left")
    return out.withColumn(f"{column}_enc", F.coalesce(F.col(f"{column}_enc"), F.lit(global_mean)))


def fit_salary_model(
    fact: DataFrame,
    as_of: Column,
    key: str = "employee_key",
    test_percent: int = 20,
    outlier_sigmas: float = 3.0,
) -> tuple[DataFrame, SalaryModelSummary]:
    """Fit on the training rows of ``fact``; score every row.

    ``fact`` needs ``key``, the three category keys, ``hire_date`` and
    ``salary``; ``as_of`` is the date tenure is measured to.
    """
    scratch_root(fact.sparkSession)
    rows = (
        fact.where(F.col("salary").isNotNull())
        .withColumn("y", F.col("salary").cast("double"))
        .withColumn("tenure_years", F.datediff(as_of, F.col("hire_date")) / F.lit(365.25))
        .withColumn("held_out", holdout_flag(key, test_percent))
    ).checkpoint()
    train = rows.where(~F.col("held_out"))
    global_mean = train.agg(F.avg("y")).first()[0] or 0.0
    encoded = rows
    for c in CATEGORIES:
        encoded = _encode(train, encoded, c, global_mean)
    features = [f"{c}_enc" for c in CATEGORIES] + ["tenure_years"]
    assembled = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(encoded)
    # The normal-equation solver reads the training rows once, summing X'X
    # and X'y in partial aggregates.
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.0, solver="normal").fit(
        assembled.where(~F.col("held_out"))
    )
    scored = model.transform(assembled).withColumnRenamed("prediction", "estimate")
    scored = scored.withColumn("residual", F.col("y") - F.col("estimate"))
    test = F.col("held_out")
    err = scored.agg(
        F.count(F.when(~test, F.lit(1))).alias("train"),
        F.count(F.when(test, F.lit(1))).alias("n"),
        F.sqrt(F.avg(F.when(test, F.col("residual") * F.col("residual")))).alias("rmse"),
        F.sqrt(F.avg(F.when(test, (F.col("y") - F.lit(global_mean)) ** 2))).alias("base"),
    ).first()
    rmse = float(err["rmse"] or 0.0)
    summary = SalaryModelSummary(int(err["train"]), int(err["n"]), rmse, float(err["base"] or 0.0))
    out = scored.select(
        F.col(key).alias("employee_id"),
        *CATEGORIES,
        F.round("tenure_years", 3).alias("tenure_years"),
        F.col("salary").cast("double").alias("salary"),
        F.round("estimate", 2).alias("estimate"),
        F.round("residual", 2).alias("residual"),
        (F.abs(F.col("residual")) > F.lit(outlier_sigmas * rmse)).alias("flagged"),
        "held_out",
    )
    return out, summary
