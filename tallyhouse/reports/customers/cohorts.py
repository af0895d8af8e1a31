"""Monthly cohort analysis and growth accounting for customers and revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    first,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    months_between,
    struct,
    when,
)

from tallyhouse.functions.money import safe_divide, sum_or_zero
from tallyhouse.functions.orders import order_month
from tallyhouse.models.orders import read_customer_histories

_NEW = "new"
_RETAINED = "retained"
_RESURRECTED = "resurrected"
_CHURNED = "churned"


def _customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    by_customer_month = read_customer_histories(spark, data_dir).groupBy(
        "customer_id", order_month().alias("month")
    )
    return by_customer_month.agg(
        sum_or_zero("order_total").alias("revenue"),
        sum_or_zero("platform_commission").alias("commission"),
    )


def _monthly_customer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's `state` per active or churn month, with revenue for it and the previous active month."""
    window = Window.partitionBy("customer_id").orderBy("month")
    month = col("month")
    prev_active_month = lag(month).over(window)
    next_month = add_months(month, 1)
    state = (
        when(prev_active_month.isNull(), _NEW)
        .when(add_months(prev_active_month, 1) == month, _RETAINED)
        .otherwise(_RESURRECTED)
    )

    def build_transition(
        event_month: Column, new_state: Column, revenue: Column, prev_revenue: Column
    ) -> Column:
        return struct(
            event_month.alias("month"),
            new_state.alias("state"),
            revenue.alias("revenue"),
            prev_revenue.alias("before"),
        )

    active = build_transition(month, state, col("revenue"), lag("revenue").over(window))
    churned = build_transition(next_month, lit(_CHURNED), lit(None), col("revenue"))
    is_retained = lead(month).over(window).eqNullSafe(next_month)
    transitions = _customer_months(spark, data_dir).select(
        array(active, when(~is_retained, churned)).alias("movements")
    )
    return transitions.select(inline("movements")).filter(isnotnull("state"))


def _drop_future_month(monthly_totals: DataFrame) -> DataFrame:
    """Drop the month after the latest orders, where everyone appears to churn because it has no data yet."""
    is_last = lead("month").over(Window.orderBy("month")).isNull()
    return (
        monthly_totals.withColumn("is_last", is_last)
        .filter(~col("is_last"))
        .drop("is_last")
    )


def first_month_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, number of customers active in a later month, and lifetime value of each acquisition cohort."""
    customers = (
        _customer_months(spark, data_dir)
        .groupBy("customer_id")
        .agg(
            F.min("month").alias("cohort_month"),
            count("*").alias("active_months"),
            F.sum("revenue").alias("revenue"),
            F.sum("commission").alias("commission"),
        )
    )
    return customers.groupBy("cohort_month").agg(
        count("*").alias("new_customers"),
        count_if(col("active_months") > 1).alias("returning_customers"),
        sum_or_zero("revenue").alias("lifetime_revenue"),
        sum_or_zero("commission").alias("lifetime_cltv"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and cumulative commission per customer, by cohort and months since the first order."""
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    customer_months = _customer_months(spark, data_dir).withColumn(
        "cohort_month", cohort_month
    )
    cohort_age = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_totals = customer_months.groupBy("cohort_month", cohort_age).agg(
        count("*").alias("active_customers"),
        sum_or_zero("revenue").alias("revenue"),
        F.sum("commission").alias("commission"),
    )
    window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(window)
    return cohort_totals.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "revenue",
        safe_divide(F.sum("commission").over(window), cohort_size).alias(
            "cltv_per_customer"
        ),
    )


def customer_growth_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, resurrected and churned customers per month, with the quick ratio (gained / churned)."""
    states = (_NEW, _RETAINED, _RESURRECTED, _CHURNED)
    monthly_totals = (
        _monthly_customer_states(spark, data_dir)
        .groupBy("month")
        .agg(
            count_if(col("state") != _CHURNED).alias("active_customers"),
            *(
                count_if(col("state") == state).alias(f"{state}_customers")
                for state in states
            ),
        )
    )
    num_gained = col("new_customers") + col("resurrected_customers")
    return _drop_future_month(monthly_totals).withColumn(
        "quick_ratio", safe_divide(num_gained, "churned_customers")
    )


def revenue_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with its change split into new, resurrected, expansion, contraction and churned."""

    def sum_for_state(state: str, amount: Column) -> Column:
        return sum_or_zero(when(col("state") == state, amount))

    revenue = col("revenue")
    prev_revenue = col("before")
    monthly_totals = (
        _monthly_customer_states(spark, data_dir)
        .groupBy("month")
        .agg(
            sum_or_zero(revenue).alias("revenue"),
            sum_for_state(_NEW, revenue).alias("new_revenue"),
            sum_for_state(_RESURRECTED, revenue).alias("resurrected_revenue"),
            sum_for_state(_RETAINED, greatest(revenue - prev_revenue, lit(0))).alias(
                "expansion"
            ),
            sum_for_state(_RETAINED, greatest(prev_revenue - revenue, lit(0))).alias(
                "contraction"
            ),
            sum_for_state(_CHURNED, prev_revenue).alias("churned_revenue"),
        )
    )
    return _drop_future_month(monthly_totals)
