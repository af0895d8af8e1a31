"""Approximate distinct customer counts using theta sketches.

A merged sketch retains the smallest customer hashes, so its estimate depends only on the set of
customers, not on row order, duplicates or partitioning. Counts are exact up to the sketch's capacity.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    when,
)

from tallyhouse.functions.orders import has_campaign, order_month
from tallyhouse.models.orders import read_customer_histories, read_orders
from tallyhouse.operators.merging import sketch_per_group
from tallyhouse.sources.constants import create_literal_df
from tallyhouse.storage import TableSpec, Warehouse, materialize

ZONE_MONTH_SKETCHES = TableSpec(
    "estimates", "zone_month_sketches", "A sketch of each zone's customers per month."
)

# 2 ** 14 hashes: 128 KB per sketch, and a standard error of 0.8%.
SKETCH_LG_NOM_ENTRIES = 14

GRAINS = ("month", "quarter", "year")
TOP_CAMPAIGN_COUNT = 20


def _merged_sketch() -> Column:
    return theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES)


def _build_customer_sketches(orders: DataFrame, *group_cols: str) -> DataFrame:
    return sketch_per_group(
        orders,
        group_cols,
        theta_sketch_agg("customer_id", SKETCH_LG_NOM_ENTRIES),
        _merged_sketch(),
    )


def _estimate_union_size(left: str, right: str) -> Column:
    return theta_sketch_estimate(theta_union(left, right, SKETCH_LG_NOM_ENTRIES))


def active_customers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up stored sketches into active customer counts by month, quarter and year, per zone and overall."""
    grouping_sets = [
        struct(
            lit(grain).alias("grain"),
            trunc("month", grain).alias("period_start"),
            lit(all_zones).alias("all_zones"),
            when(lit(not all_zones), col("zone")).alias("zone"),
        )
        for grain, all_zones in itertools.product(GRAINS, (False, True))
    ]
    exploded = sketches.select("records", "sketch", inline(array(*grouping_sets)))
    return exploded.groupBy("grain", "period_start", "all_zones", "zone").agg(
        F.sum("records").alias("records"),
        theta_sketch_estimate(_merged_sketch()).alias("active_customers"),
    )


def active_customers_approx(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate active customers by month, quarter and year, per zone and across all zones."""
    orders = read_customer_histories(spark, data_dir).withColumn("month", order_month())
    sketches = _build_customer_sketches(orders, "month", "zone")
    return active_customers_from_sketches(
        Warehouse(spark, warehouse_dir).store(ZONE_MONTH_SKETCHES, sketches)
    )


def campaign_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate individual, union and intersection customer counts for each pair of the top 20 campaigns."""
    orders = read_orders(spark, data_dir).filter(
        has_campaign() & isnotnull("customer_id")
    )
    top_campaigns = (
        orders.groupBy("campaign_name")
        .count()
        .orderBy(desc("count"), "campaign_name")
        .take(TOP_CAMPAIGN_COUNT)
    )
    names = sorted(row.campaign_name for row in top_campaigns)
    sketches = materialize(
        _build_customer_sketches(
            orders.filter(col("campaign_name").isin(names)), "campaign_name"
        )
    )

    pairs = create_literal_df(
        spark,
        list(itertools.combinations(names, 2)),
        "campaign_a string, campaign_b string",
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            sketches.drop("records").toDF(f"campaign_{side}", side), f"campaign_{side}"
        )
    size_a = _estimate_union_size("a", "a")
    size_b = _estimate_union_size("b", "b")
    union_size = _estimate_union_size("a", "b")
    return pairs.select(
        "campaign_a",
        "campaign_b",
        size_a.alias("customers_a"),
        size_b.alias("customers_b"),
        union_size.alias("customers_either"),
        theta_sketch_estimate(theta_intersection("a", "b")).alias("customers_both"),
    )
