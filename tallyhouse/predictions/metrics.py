"""Model evaluation metrics for the holdout period."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallyhouse.functions.money import safe_divide
from tallyhouse.storage import TableSpec, Warehouse

log = logging.getLogger(__name__)

PREDICTIONS = "predictions"

_SCORE_BINS = 10_000


def probability_metrics(
    df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the ROC AUC and the mean squared errors of the model and a base-rate baseline.

    Probabilities are binned to four decimal places for the ROC curve, which bounds the input to its window.
    """
    label = col(label_col).cast("int")
    score_bins = df.groupBy(
        F.round(col(probability_col) * _SCORE_BINS).alias("step")
    ).agg(
        F.sum(label).cast("double").alias("positive"),
        F.sum(1 - label).cast("double").alias("negative"),
        F.sum((col(probability_col) - label) ** 2).alias("squared_error"),
    )
    negatives_below = (
        F.sum("negative").over(Window.orderBy("step")) - col("negative") / 2
    )
    positives = F.sum("positive")
    negatives = F.sum("negative")
    base_rate = safe_divide(positives, positives + negatives)
    return score_bins.withColumn("outranked", negatives_below).agg(
        (positives + negatives).cast("bigint").alias("rows"),
        base_rate.alias("true_share"),
        safe_divide(
            F.sum(col("positive") * col("outranked")), positives * negatives
        ).alias("area_under_roc"),
        safe_divide(F.sum("squared_error"), positives + negatives).alias(
            "mean_squared_error"
        ),
        (base_rate * (1 - base_rate)).alias("baseline_mean_squared_error"),
    )


def forecast_metrics(
    df: DataFrame, actual_col: str, predicted_col: str, baseline_col: str
) -> DataFrame:
    """Return one row with actual and predicted totals, and the MAE and MSE of the forecast and the baseline."""
    actual = col(actual_col).cast("double")
    error, baseline_error = (
        col(name).cast("double") - actual for name in (predicted_col, baseline_col)
    )
    return df.agg(
        count("*").alias("rows"),
        F.sum(actual_col).cast("double").alias("actual_total"),
        F.sum(predicted_col).alias("predicted_total"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        avg(F.abs(baseline_error)).alias("baseline_mean_absolute_error"),
        avg(error**2).alias("mean_squared_error"),
        avg(baseline_error**2).alias("baseline_mean_squared_error"),
    )


def metrics_spec(model_name: str) -> TableSpec:
    return TableSpec(
        PREDICTIONS,
        f"{model_name}_metrics",
        "How the model did on the period after its cutoff.",
    )


def report_metrics(warehouse: Warehouse, model_name: str, metrics: DataFrame) -> None:
    """Store and log a model's test metrics."""
    log.info(
        "%s: %s",
        model_name,
        warehouse.store(metrics_spec(model_name), metrics).first().asDict(),
    )
