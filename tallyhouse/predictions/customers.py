"""Predict customer churn and value for the 90 days after a cutoff.

The models are trained on features as of 90 days before the cutoff, so their labels are known by
the cutoff. A single aggregation by customer computes the features and labels for both dates.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from tallyhouse.functions.money import safe_divide, sum_or_zero
from tallyhouse.models.orders import read_customer_histories
from tallyhouse.predictions import metrics, regression
from tallyhouse.storage import Warehouse, materialize

CUTOFF = datetime.date(2024, 9, 30)
HORIZON_DAYS = 90

_LOOKBACK_DAYS = (30, 90, 180, 365)
# Smooth each customer's commission per order toward the platform average, with a prior of this many orders.
_PRIOR_ORDERS = 3


def _build_train_test_sets(
    orders: DataFrame, cutoff: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Return features and labels for customers known 90 days before the cutoff (train) and at the cutoff (test)."""
    train_cutoff = cutoff - datetime.timedelta(days=HORIZON_DAYS)
    age_days = datediff("as_of", "order_date")
    in_history = age_days >= 0
    in_horizon = age_days.between(-HORIZON_DAYS, -1)

    def sum_commission(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("platform_commission")))

    orders_as_of = orders.withColumn(
        "as_of", explode(array(lit(train_cutoff), lit(cutoff)))
    )
    customers = orders_as_of.groupBy("customer_id", "as_of").agg(
        F.min(when(in_history, age_days)).alias("recency_days"),
        F.max(age_days).alias("tenure_days"),
        count_if(in_history).alias("orders"),
        *(
            count_if(age_days.between(0, days - 1)).alias(f"orders_{days}d")
            for days in _LOOKBACK_DAYS
        ),
        sum_commission(in_history).alias("cltv"),
        sum_commission(age_days.between(0, HORIZON_DAYS - 1)).alias("recent_cltv"),
        sum_commission(in_horizon).alias("actual_cltv"),
        count_if(in_horizon).alias("actual_orders"),
        (count_if(in_horizon) == 0).alias("churned"),
    )
    known_customers = materialize(customers.filter(col("orders") > 0))
    return known_customers.filter(col("as_of") == train_cutoff), known_customers.filter(
        col("as_of") == cutoff
    )


def _activity_features() -> dict[str, Column]:
    recency = col("recency_days")
    tenure = col("tenure_days")
    order_count = col("orders")
    return {
        "recency": log1p(recency),
        "recency_in_years": recency / 365,
        "tenure": log(tenure + 30),
        "orders": log(order_count),
        "single_order": (order_count == 1).cast("double"),
        # Time since the last order, as a multiple of the customer's typical interval between orders.
        "missed_orders": log1p(recency * order_count / (tenure - recency + 30)),
        **{
            f"orders_{days}d": log(col(f"orders_{days}d") + 0.5)
            for days in _LOOKBACK_DAYS
        },
    }


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Return each customer's probability of churn (no orders in the 90 days after the cutoff) and actual outcome."""
    train_df, test_df = _build_train_test_sets(
        read_customer_histories(spark, data_dir), cutoff
    )
    features = _activity_features()
    model = regression.fit(train_df, col("churned"), features, regression.LOGISTIC)
    probability = model.predict(features).alias("churn_probability")
    scores = test_df.select("customer_id", "recency_days", "churned", probability)
    test_metrics = metrics.probability_metrics(scores, "churned", "churn_probability")
    metrics.report_metrics(Warehouse(spark, warehouse_dir), "churn", test_metrics)
    return scores


def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Return each customer's predicted and actual commission for the 90 days after the cutoff.

    The prediction is the expected order count times the customer's commission per order. Fitting
    only the order count keeps the model robust to outlier amounts.
    """
    train_df, test_df = _build_train_test_sets(
        read_customer_histories(spark, data_dir), cutoff
    )
    features = _activity_features()
    model = regression.fit(train_df, col("actual_orders"), features, regression.POISSON)
    platform_avg_commission = test_df.agg(
        safe_divide(F.sum("cltv"), F.sum("orders"))
    ).scalar()
    commission_per_order = safe_divide(
        col("cltv") + platform_avg_commission * _PRIOR_ORDERS,
        col("orders") + _PRIOR_ORDERS,
    )
    predicted_cltv = (
        model.predict(features) * greatest(commission_per_order, lit(0.0))
    ).alias("predicted_cltv")
    forecast = test_df.select(
        "customer_id", "recent_cltv", "actual_cltv", predicted_cltv
    )
    test_metrics = metrics.forecast_metrics(
        forecast, "actual_cltv", "predicted_cltv", "recent_cltv"
    )
    metrics.report_metrics(
        Warehouse(spark, warehouse_dir), "customer_value", test_metrics
    )
    return forecast
