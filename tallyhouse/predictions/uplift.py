"""Campaign uplift, estimated by exact matching.

Customers who used a campaign in a given month are matched with controls who ordered in that month
with similar frequency and history. Outcomes are measured over the next two months, so the promoted
order itself never counts as uplift. Matching removes the selection bias from frequent customers
using more of every campaign, but it can't control for confounders absent from the order data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    floor,
    isnotnull,
    lit,
    log2,
    month,
    row_number,
    sqrt,
    struct,
    var_samp,
    when,
    year,
)

from tallyhouse.functions.money import sum_counts, or_zero, safe_divide
from tallyhouse.functions.orders import has_campaign, has_customer_and_date
from tallyhouse.models.orders import deduplicate_orders, read_orders
from tallyhouse.storage import materialize

HISTORY_MONTHS = 6
FOLLOW_UP_MONTHS = 2

_OUTCOMES = ("orders", "commission")
_STRATUM = ["month_no", "activity", "history", "is_new"]
# Treated customers with no matching control fall back to coarser strata, and finally to all other customer-months.
_STRATIFICATION_LEVELS = [_STRATUM, _STRATUM[:2], _STRATUM[:1], []]


def _month_index(date_col: Column | str) -> Column:
    return year(date_col) * 12 + month(date_col)


def _count_bucket(count: Column) -> Column:
    """Bucket a count on a log scale, so that buckets widen as the count grows."""
    return floor(2 * log2(count + 1))


def _customer_months(usage: DataFrame, max_order_date: Column) -> DataFrame:
    """Return the stratum and outcomes of each active customer-month with a complete follow-up period."""
    monthly_totals = usage.groupBy("customer_id", "month_no").agg(
        *(F.sum(name).alias(name) for name in _OUTCOMES)
    )
    window = Window.partitionBy("customer_id").orderBy("month_no")
    history_window = window.rangeBetween(-HISTORY_MONTHS, -1)
    follow_up_window = window.rangeBetween(1, FOLLOW_UP_MONTHS)
    stratified = monthly_totals.select(
        "customer_id",
        "month_no",
        lit(True).alias("followed"),
        _count_bucket(col("orders")).alias("activity"),
        _count_bucket(or_zero(F.sum("orders").over(history_window))).alias("history"),
        (row_number().over(window) == 1).alias("is_new"),
        *(
            or_zero(F.sum(name).over(follow_up_window)).cast("double").alias(name)
            for name in _OUTCOMES
        ),
    )
    return stratified.filter(
        col("month_no") + FOLLOW_UP_MONTHS < _month_index(date_add(max_order_date, 1))
    )


def _with_control_group(
    treated_groups: DataFrame, customer_months: DataFrame, stratum_keys: list[str]
) -> DataFrame:
    """Fill missing `comparison` values with statistics of the campaign's controls in the same stratum, if any."""
    strata = customer_months.groupBy("followed", *stratum_keys).agg(
        F.count("*").alias("everyone"),
        *(F.sum(name).alias(f"all_{name}") for name in _OUTCOMES),
        *(var_samp(name).alias(f"variance_{name}") for name in _OUTCOMES),
    )
    window = Window.partitionBy("campaign_name", "followed", *stratum_keys)
    num_treated = F.sum("users").over(window)
    num_controls = col("everyone") - num_treated
    control_stats = []
    for name in _OUTCOMES:
        control_stats.append(
            safe_divide(
                col(f"all_{name}") - F.sum(name).over(window), num_controls
            ).alias(name)
        )
        control_stats.append(
            (
                col(f"variance_{name}") * (1 + safe_divide(num_treated, num_controls))
            ).alias(f"variance_{name}")
        )
    stratum_comparison = when(num_controls > 0, struct(*control_stats))
    comparison = (
        coalesce("comparison", stratum_comparison)
        if "comparison" in treated_groups.columns
        else stratum_comparison
    )
    joined = treated_groups.join(
        strata, ["followed", *stratum_keys], "left"
    ).withColumn("comparison", comparison)
    return joined.select(*dict.fromkeys([*treated_groups.columns, "comparison"]))


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's incremental orders and commission over the next two months, with standard errors.

    `users` counts customers once per month of use. `matched_users` counts those with complete follow-up,
    unless the campaign has no controls. Control totals are stratum totals minus treated totals, so no
    pairwise join is needed. `is_clear` flags effects on orders more than two standard errors from zero.
    """
    records = read_orders(spark, data_dir).filter(has_customer_and_date())
    orders = deduplicate_orders(read_orders(spark, data_dir)).filter(
        has_customer_and_date()
    )
    campaign = when(has_campaign(), col("campaign_name")).alias("campaign_name")
    usage = orders.groupBy(
        "customer_id", _month_index("order_date").alias("month_no"), campaign
    )
    usage = materialize(
        usage.agg(
            F.count("*").alias("orders"),
            F.sum("platform_commission").alias("commission"),
        )
    )
    customer_months = materialize(
        _customer_months(usage, records.agg(F.max("order_date")).scalar())
    )

    treated = (
        usage.filter(isnotnull("campaign_name"))
        .drop(*_OUTCOMES)
        .join(customer_months, ["customer_id", "month_no"], "left")
    )
    treated_groups = treated.groupBy("campaign_name", "followed", *_STRATUM).agg(
        F.count("*").alias("users"), *(F.sum(name).alias(name) for name in _OUTCOMES)
    )
    for stratum_keys in _STRATIFICATION_LEVELS:
        treated_groups = _with_control_group(
            treated_groups, customer_months, stratum_keys
        )

    num_treated = col("users")
    comparison = col("comparison")
    effects = []
    for name in _OUTCOMES:
        effects.append(
            F.sum(col(name) - num_treated * comparison[name]).alias(f"extra_{name}")
        )
        effects.append(
            sqrt(F.sum(num_treated * comparison[f"variance_{name}"])).alias(
                f"extra_{name}_error"
            )
        )
    num_matched = sum_counts(when(comparison.isNotNull(), num_treated)).alias(
        "matched_users"
    )
    campaigns = treated_groups.groupBy("campaign_name").agg(
        sum_counts(num_treated).alias("users"), num_matched, *effects
    )
    is_significant = coalesce(
        F.abs("extra_orders") > 2 * col("extra_orders_error"), lit(False)
    )
    uplift_per_user = safe_divide("extra_orders", "matched_users")
    return campaigns.withColumns(
        {"extra_orders_per_user": uplift_per_user, "is_clear": is_significant}
    )
