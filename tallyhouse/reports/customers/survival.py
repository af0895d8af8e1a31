"""Time to second order by acquisition campaign, using survival analysis to account for censoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    desc,
    get,
    product,
    sort_array,
    when,
)

from tallyhouse.functions.money import or_zero
from tallyhouse.functions.ordering import first_by
from tallyhouse.models.orders import read_customer_histories

HORIZONS_DAYS = (7, 30, 90)


def second_order_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of customers who reorder within 7, 30 and 90 days, per acquisition campaign.

    Only an order on a later day counts as a reorder. A simple ratio would be biased against recent
    campaigns, so these are Kaplan-Meier estimates, right-censored at the last order date in the data.
    A share is null if no customer was observed for that long, unless all of them had already returned.
    """
    orders = read_customer_histories(spark, data_dir)
    customers = orders.groupBy("customer_id").agg(
        first_by("campaign_name", "order_date").alias("first"),
        get(sort_array(collect_set("order_date")), 1).alias("second_day"),
    )
    observation_end = coalesce("second_day", orders.agg(F.max("order_date")).scalar())
    durations = customers.select(
        col("first.campaign_name").alias("acquisition_campaign"),
        datediff(observation_end, "first.order_date").alias("days"),
        "second_day",
    )
    event_table = durations.groupBy("acquisition_campaign", "days").agg(
        count("*").alias("customers"), count("second_day").alias("returned")
    )
    window = Window.partitionBy("acquisition_campaign")
    event_table = event_table.withColumn(
        "still_followed", F.sum("customers").over(window.orderBy(desc("days")))
    )
    survival_probability = product(1 - col("returned") / col("still_followed")).over(
        window.orderBy("days")
    )
    # Round so that floating-point error can't push a share of exactly 0.5 below the median threshold.
    event_table = event_table.withColumn(
        "share_back", F.round(1 - survival_probability, 12)
    )

    def estimate_repeat_rate(horizon_days: int) -> Column:
        is_estimable = (F.max("days") >= horizon_days) | (
            F.sum("returned") == F.sum("customers")
        )
        repeat_rate = or_zero(
            F.max(when(col("days") <= horizon_days, col("share_back")))
        )
        return when(is_estimable, repeat_rate).alias(f"back_within_{horizon_days}d")

    return event_table.groupBy("acquisition_campaign").agg(
        *(F.sum(name).alias(name) for name in ("customers", "returned")),
        *map(estimate_repeat_rate, HORIZONS_DAYS),
        F.min(when(col("share_back") >= 0.5, col("days"))).alias("median_days"),
    )
