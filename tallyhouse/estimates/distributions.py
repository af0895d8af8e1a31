"""Quantiles and heavy hitters with deterministic error bounds."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, inline, isnotnull, lit

from tallyhouse.functions.orders import has_partner, order_month
from tallyhouse.models.customers import TIERS, compute_customer_metrics
from tallyhouse.models.orders import read_orders
from tallyhouse.operators.merging import sketch_per_group
from tallyhouse.operators.ranking import exact_amount_quantiles, with_approximate_tiers
from tallyhouse.storage import materialize

QUANTILES = {
    "p50": Fraction(50, 100),
    "p90": Fraction(90, 100),
    "p99": Fraction(99, 100),
}

# Tracking this many partners overestimates a count by at most 0.2% of the zone's records. The threshold therefore
# separates partners with a share of 2% or more from those below 1%, and at most 100 partners can reach it.
MAX_TRACKED_PARTNERS = 1_500
HEAVY_HITTER_THRESHOLD = 0.015
MAX_HEAVY_PARTNERS = 100


def customer_tiers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign engagement tiers using approximate quantiles; only customers at a tier boundary can be misclassified."""
    return with_approximate_tiers(
        materialize(compute_customer_metrics(read_orders(spark, data_dir))), TIERS
    )


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, median, p90, p99 and max order value per month and cuisine.

    Order values have low cardinality, so exact frequency counts are as cheap as a sketch.
    """
    orders = read_orders(spark, data_dir).filter(
        isnotnull("order_date") & isnotnull("order_total")
    )
    quantiles = {"min_total": Fraction(0), **QUANTILES, "max_total": Fraction(1)}
    return exact_amount_quantiles(
        orders.withColumn("month", order_month()),
        "order_total",
        quantiles,
        ["month", "cuisine"],
    )


def heavy_partners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter partners per zone: all with at least 2% of the zone's records, and none below 1%."""
    orders = read_orders(spark, data_dir).filter(has_partner() & isnotnull("zone"))
    sketch_agg = call_function(
        "approx_top_k_accumulate", col("partner_id"), lit(MAX_TRACKED_PARTNERS)
    )
    merge_agg = call_function(
        "approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_PARTNERS)
    )
    sketches = sketch_per_group(
        orders, ["zone"], sketch_agg, merge_agg
    ).withColumnRenamed("records", "zone_records")
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(MAX_HEAVY_PARTNERS)
    )
    partners = sketches.select(
        "zone", "zone_records", inline(top_k).alias("partner_id", "estimated_records")
    )
    heavy_hitters = partners.filter(
        col("estimated_records") >= HEAVY_HITTER_THRESHOLD * col("zone_records")
    )
    return heavy_hitters.select(
        "zone", "partner_id", "zone_records", "estimated_records"
    )
