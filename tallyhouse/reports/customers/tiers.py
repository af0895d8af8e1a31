"""Customer RFM (recency, frequency, monetary) reports: percentile ranks, segment totals and tier migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, trunc

from tallyhouse.functions.money import TOTAL_TYPE, safe_divide, sum_or_zero
from tallyhouse.models.customers import TIERS, compute_customer_metrics
from tallyhouse.models.orders import read_customer_histories, read_orders
from tallyhouse.operators.periods import forward_fill, collect_distinct_periods
from tallyhouse.operators.ranking import TierSpec, with_percent_ranks, with_tiers
from tallyhouse.storage import materialize

_MEASURES = {
    "recency": "last_order_date",
    "frequency": "order_count",
    "monetary": "total_gross_revenue",
}


def customer_percent_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact percentile rank by last order date, order count and revenue."""
    customers = materialize(compute_customer_metrics(read_orders(spark, data_dir)))
    return with_percent_ranks(
        customers, {f"{name}_rank": measure for name, measure in _MEASURES.items()}
    )


def tier_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, orders, revenue, commission and revenue share for each combination of RFM tiers."""
    customers = materialize(
        compute_customer_metrics(
            read_orders(spark, data_dir), F.sum("platform_commission").alias("cltv")
        )
    )
    segments = (
        with_tiers(customers, TIERS)
        .groupBy(*TIERS)
        .agg(
            count("*").alias("customers"),
            F.sum("order_count").alias("total_orders"),
            sum_or_zero("total_gross_revenue").alias("revenue"),
            sum_or_zero("cltv").alias("cltv"),
        )
    )
    # The unpartitioned window is safe because there are at most 27 segments.
    return segments.withColumn(
        "revenue_share",
        safe_divide("revenue", F.sum("revenue").over(Window.partitionBy())),
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer tier transitions per quarter and measure, with tiers assigned as of each quarter's end."""
    orders = read_customer_histories(spark, data_dir)
    quarter = trunc("order_date", "quarter")
    quarterly = orders.groupBy("customer_id", quarter.alias("quarter")).agg(
        F.max("order_date").alias("last_order_date"),
        count("order_id").alias("order_count"),
        F.sum("order_total").alias("total_gross_revenue"),
    )
    window = Window.partitionBy("customer_id").orderBy("quarter")
    running_totals = {
        "order_count": F.sum("order_count").over(window),
        "total_gross_revenue": F.sum("total_gross_revenue")
        .over(window)
        .cast(TOTAL_TYPE),
    }
    snapshots = forward_fill(
        quarterly.withColumns(running_totals),
        "customer_id",
        "quarter",
        collect_distinct_periods(orders, quarter),
    )
    tier_specs = {name: TierSpec(measure) for name, measure in _MEASURES.items()}
    tiered = with_tiers(materialize(snapshots), tier_specs, by=["quarter"])

    transitions = {
        name: struct(
            lag(name, default="new").over(window).alias("from_tier"),
            col(name).alias("to_tier"),
        )
        for name in _MEASURES
    }
    by_measure = tiered.withColumns(transitions).unpivot(
        "quarter", list(_MEASURES), "measure", "move"
    )
    by_transition = by_measure.groupBy(
        "quarter", "measure", "move.from_tier", "move.to_tier"
    )
    return by_transition.agg(count("*").alias("customers"))
