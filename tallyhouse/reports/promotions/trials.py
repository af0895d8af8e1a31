"""Incremental campaign lift, measured against randomized holdout groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    var_samp,
    when,
)

from tallyhouse.functions.money import or_zero, safe_divide
from tallyhouse.models.orders import clean_orders, deduplicate_orders
from tallyhouse.sources.readers import read_campaign_trials, read_trial_orders

_OUTCOMES = ("orders", "commission")


def _treatment_effect(outcome: str) -> list[Column]:
    """Return aggregate expressions for the difference between treatment and control means and its standard error."""
    treatment, control = (
        when(arm, col(outcome)) for arm in (~col("held_out"), col("held_out"))
    )
    variance = sum(
        safe_divide(var_samp(arm), count(arm)) for arm in (treatment, control)
    )
    difference = avg(treatment) - avg(control)
    return [
        difference.alias(f"extra_{outcome}"),
        sqrt(variance).alias(f"extra_{outcome}_error"),
    ]


def campaign_trial_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trial campaign's incremental orders and commission per treated customer, with standard errors.

    This is an intention-to-treat analysis, which avoids self-selection bias. Orders are deduplicated,
    then pre-aggregated per customer and day so that no customer becomes a hot key in the join.
    `is_clear` flags effects on orders that exceed two standard errors.
    """
    trials = read_campaign_trials(spark, data_dir)
    daily = deduplicate_orders(
        clean_orders(read_trial_orders(spark, data_dir))
    ).groupBy("customer_id", "order_date")
    daily = daily.agg(
        count("*").alias("orders"), F.sum("platform_commission").alias("commission")
    )
    in_trial_period = col("order_date").between(col("start_date"), col("end_date"))
    outcomes = (
        or_zero(F.sum(when(in_trial_period, col(name)))).cast("double").alias(name)
        for name in _OUTCOMES
    )
    customers = (
        trials.distinct()
        .join(daily, "customer_id", "left")
        .groupBy(*trials.columns)
        .agg(*outcomes)
    )
    effects = customers.groupBy("campaign_name").agg(
        count_if(~col("held_out")).alias("offered"),
        count_if("held_out").alias("withheld"),
        *(expr for name in _OUTCOMES for expr in _treatment_effect(name)),
    )
    is_significant = F.abs("extra_orders") > 2 * col("extra_orders_error")
    return effects.withColumn("is_clear", coalesce(is_significant, lit(False)))
