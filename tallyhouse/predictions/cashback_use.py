"""Predict whether a cashback grant will be used, based on data available when it is issued."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest, least, lit, log, log1p

from tallyhouse.functions.money import or_zero
from tallyhouse.functions.orders import cashback_was_used
from tallyhouse.models.orders import read_customer_histories
from tallyhouse.operators.skew import skew_join
from tallyhouse.predictions import metrics, regression
from tallyhouse.predictions.metrics import PREDICTIONS
from tallyhouse.storage import TableSpec, Warehouse

CUTOFF = datetime.date(2024, 6, 30)

GRANT_HISTORY = TableSpec(
    PREDICTIONS, "cashback_track_records", "Each customer's grants up to the cutoff."
)
USE_MODEL = TableSpec(
    PREDICTIONS, "cashback_use_model", "The weights of the cashback use model."
)

# Smooth each customer's usage rate with a prior of this many grants, half of them used.
_PRIOR_GRANTS = 4
_MAX_VALIDITY_DAYS = 365


def _build_features(grant_count: Column, used_count: Column) -> dict[str, Column]:
    """Build features from the grant and the customer's history, never from the grant's remaining balance."""
    validity_days = datediff("cashback_expiration_date", "order_date")
    clipped_validity_days = least(
        greatest(validity_days, lit(0)), lit(_MAX_VALIDITY_DAYS)
    )
    return {
        "amount": log1p("cashback_gained"),
        "order_value": log1p(greatest("order_total", lit(0))),
        "validity": log1p(clipped_validity_days),
        "no_expiry": validity_days.isNull().cast("double"),
        "redeems_now": (or_zero("cashback_redeemed") > 0).cast("double"),
        "past_use": log(
            (used_count + _PRIOR_GRANTS / 2)
            / (grant_count - used_count + _PRIOR_GRANTS / 2)
        ),
        "past_grants": log1p(grant_count),
    }


def _get_labeled_grants(orders: DataFrame) -> DataFrame:
    return orders.filter(col("cashback_gained") > 0).withColumn(
        "used", cashback_was_used()
    )


def train_cashback_use_model(warehouse: Warehouse, orders: DataFrame) -> None:
    """Fit the model on the grants in `orders` and persist the weights and grant history needed for scoring."""
    grants = _get_labeled_grants(orders)
    label = col("used").cast("int")
    grant_history = grants.groupBy("customer_id").agg(
        count("*").alias("grants"), F.sum(label).alias("grants_used")
    )
    train_df = skew_join(
        grants,
        warehouse.store(GRANT_HISTORY, grant_history),
        ["customer_id"],
        spread_by="index_id",
    )
    # Exclude each grant from its own history (leave-one-out) to prevent target leakage.
    features = _build_features(col("grants") - 1, col("grants_used") - label)
    model = regression.fit(train_df, label, features, regression.LOGISTIC)
    warehouse.table(USE_MODEL).overwrite(model.as_table(warehouse.spark))


def score_grants(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Predict `use_probability` with the saved model for each grant in `orders`, including those of unseen customers."""
    model = regression.RegressionModel.from_table(warehouse.table(USE_MODEL).read())
    grants = skew_join(
        _get_labeled_grants(orders),
        warehouse.table(GRANT_HISTORY).read(),
        ["customer_id"],
        "index_id",
        "left",
    )
    probability = model.predict(
        _build_features(or_zero("grants"), or_zero("grants_used"))
    )
    return grants.select(
        "index_id",
        "customer_id",
        "cashback_gained",
        "used",
        probability.alias("use_probability"),
    )


def cashback_use_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Return the predicted probability of use and the actual outcome for each grant after the cutoff."""
    warehouse = Warehouse(spark, warehouse_dir)
    orders = read_customer_histories(spark, data_dir)
    train_cashback_use_model(warehouse, orders.filter(col("order_date") <= cutoff))
    scores = score_grants(warehouse, orders.filter(col("order_date") > cutoff))
    metrics.report_metrics(
        warehouse,
        "cashback_use",
        metrics.probability_metrics(scores, "used", "use_probability"),
    )
    return scores
