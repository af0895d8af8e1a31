"""Customer activity reports: rolling active customers, reorder intervals and month-end snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    get,
    inline,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.money import TOTAL_TYPE, sum_counts, safe_divide
from tallyhouse.functions.ordering import last_by, position
from tallyhouse.functions.orders import cashback_status, order_month
from tallyhouse.models.orders import read_customer_histories
from tallyhouse.operators.periods import forward_fill, collect_distinct_periods

_ACTIVE_WITHIN = {"active_1d": 1, "active_7d": 7, "active_30d": 30}
_NEW_WITHIN_DAYS = 30


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of 1-, 7- and 30-day active customers and 30-day new customers for each day with orders.

    Each activity interval emits +1 on the order date and -1 when it ends. A running sum of
    these deltas gives the counts without exploding each order into 30 windows.
    """
    by_customer = read_customer_histories(spark, data_dir).groupBy("customer_id")
    active_days = by_customer.agg(sort_array(collect_set("order_date")).alias("days"))
    active_days = active_days.select("days", posexplode("days").alias("place", "day"))
    day = col("day")
    next_order_date = get("days", col("place") + 1)

    def get_interval_end(window_days: int) -> Column:
        return least(date_add(day, window_days), next_order_date)

    is_first = col("place") == 0
    end_dates = {
        name: get_interval_end(window_days)
        for name, window_days in _ACTIVE_WITHIN.items()
    }
    end_dates["new_30d"] = when(is_first, date_add(day, _NEW_WITHIN_DAYS))
    intervals = active_days.select(
        day, *(end_date.alias(name) for name, end_date in end_dates.items())
    )
    intervals = intervals.unpivot("day", list(end_dates), "count_name", "until").filter(
        isnotnull("until")
    )
    boundary_events = (
        struct(col("day").alias("order_date"), lit(1).alias("step")),
        struct(col("until").alias("order_date"), lit(-1).alias("step")),
    )
    deltas = intervals.select("count_name", inline(array(*boundary_events))).groupBy(
        "order_date"
    )
    deltas = deltas.agg(
        *(
            sum_counts(when(col("count_name") == name, col("step"))).alias(name)
            for name in end_dates
        )
    )
    # The unpartitioned window is safe because there is at most one row per calendar day.
    counts = deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("order_date")) for name in end_dates}
    )
    return counts.filter(col("active_1d") > 0).withColumn(
        "stickiness", safe_divide("active_1d", "active_30d")
    )


def reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reorder counts and days until the next order, by order month and cashback status.

    Exact percentiles are computed from a histogram with at most one row per gap length in each group.
    """
    group_keys = ["month", "cashback_promo_status"]
    orders = read_customer_histories(spark, data_dir).withColumn(
        "cashback_promo_status", cashback_status()
    )
    daily_counts = orders.groupBy(
        "customer_id", "order_date", "cashback_promo_status"
    ).agg(
        count("*").alias("records"),
        F.max(position(["order_id", "index_id"])).alias("last_record"),
    )
    # Only a customer's last record for each day and status can have a nonzero gap.
    next_order_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date", "last_record")
    )
    daily_counts = daily_counts.withColumn(
        "last_gap", datediff(next_order_date, "order_date")
    )
    last_gap = struct(
        col("last_gap").alias("gap"), lit(1).cast("bigint").alias("records")
    )
    same_day_gaps = struct(lit(0).alias("gap"), (col("records") - 1).alias("records"))
    gaps = daily_counts.select(
        order_month().alias("month"),
        "cashback_promo_status",
        inline(array(last_gap, same_day_gaps)),
    )
    histogram = (
        gaps.filter(col("records") > 0)
        .groupBy(*group_keys, "gap")
        .agg(F.sum("records").alias("records"))
    )

    reorders = when(isnotnull("gap"), col("records"))
    window = Window.partitionBy(*group_keys)
    histogram = histogram.withColumns(
        {
            "up_to": F.sum(reorders).over(window.orderBy("gap")),
            "overall": F.sum(reorders).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("overall") * percent, col("gap")))

    return histogram.groupBy(*group_keys).agg(
        F.sum("records").alias("records"),
        sum_counts(reorders).alias("reorders"),
        safe_divide(F.sum(col("gap") * col("records")), F.sum(reorders)).alias(
            "mean_gap"
        ),
        percentile(50).alias("median_gap"),
        percentile(90).alias("p90_gap"),
    )


def customer_month_end_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of each customer's cumulative totals and latest order, from their first month on."""
    orders = read_customer_histories(spark, data_dir)
    month_end = last_day("order_date")
    monthly_totals = orders.groupBy("customer_id", month_end.alias("month_end")).agg(
        count("order_id").alias("orders"),
        F.sum("order_total").alias("revenue"),
        F.sum("platform_commission").alias("commission"),
        last_by("order_date", "campaign_name").alias("last"),
    )
    window = Window.partitionBy("customer_id").orderBy("month_end")
    snapshots = monthly_totals.select(
        "customer_id",
        "month_end",
        F.sum("orders").over(window).alias("total_orders"),
        F.sum("revenue").over(window).cast(TOTAL_TYPE).alias("total_gross_revenue"),
        F.sum("commission").over(window).cast(TOTAL_TYPE).alias("total_cltv"),
        col("last.order_date").alias("last_order_date"),
        col("last.campaign_name").alias("last_campaign_engaged"),
    )
    filled = forward_fill(
        snapshots,
        "customer_id",
        "month_end",
        collect_distinct_periods(orders, month_end),
    )
    return filled.withColumn("days_inactive", datediff("month_end", "last_order_date"))
