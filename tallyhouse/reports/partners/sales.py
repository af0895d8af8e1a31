"""Partner sales reports: monthly statements, tiers, customer growth and zone rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    when,
)

from tallyhouse.functions.money import (
    TOTAL_TYPE,
    sum_counts,
    safe_divide,
    total,
    sum_or_zero,
)
from tallyhouse.functions.ordering import first_by
from tallyhouse.functions.orders import (
    has_partner,
    order_month,
    partner_id,
    platform_spend,
)
from tallyhouse.models.orders import (
    deduplicate_orders,
    read_customer_histories,
    read_orders,
)
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.operators.ranking import TierSpec, with_cumulative_share, with_tiers
from tallyhouse.storage import TableSpec, Warehouse, materialize

STATEMENTS = TableSpec(
    "reports",
    "partner_monthly_statement",
    "What each partner sold, paid and kept in each month.",
    "month",
    by_month=True,
    sort_by=("partner_id",),
)

TOP_PARTNERS = 5


def partner_monthly_statement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute gross revenue, commission, promotion costs and net amount per partner and month.

    Orders are deduplicated. Those with a null partner or date are kept in their own groups so that totals reconcile.
    """
    orders = deduplicate_orders(read_orders(spark, data_dir))
    monthly = orders.groupBy("partner_id", order_month().alias("month")).agg(
        count("*").alias("total_orders"),
        sum_or_zero("order_total").alias("gross_revenue"),
        sum_or_zero("platform_commission").alias("commission"),
        sum_or_zero("merchant_discount_share").alias("discount_cost"),
        sum_or_zero("merchant_cashback_share").alias("cashback_cost"),
    )
    net = (
        col("gross_revenue")
        - col("commission")
        - col("discount_cost")
        - col("cashback_cost")
    )
    window = Window.partitionBy("partner_id").orderBy(asc_nulls_last("month"))
    net_cols = {
        "net_amount": net.cast(TOTAL_TYPE),
        "running_net_amount": F.sum(net).over(window).cast(TOTAL_TYPE),
    }
    return Warehouse(spark, warehouse_dir).store(
        STATEMENTS, monthly.withColumns(net_cols)
    )


def partner_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's totals, RFM tiers and cumulative revenue share, accumulated from highest revenue down."""
    partners = (
        read_orders(spark, data_dir)
        .filter(has_partner() & isnotnull("order_date"))
        .groupBy("partner_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count("order_id").alias("total_orders"),
            count_distinct("customer_id").alias("customers"),
            sum_or_zero("order_total").alias("gross_revenue"),
        )
    )
    tier_specs = {
        "recency_tier": TierSpec("last_order_date"),
        "frequency_tier": TierSpec("total_orders"),
        "monetary_tier": TierSpec("gross_revenue"),
    }
    return with_cumulative_share(
        with_tiers(materialize(partners), tier_specs),
        "gross_revenue",
        "cumulative_share",
    )


def partner_customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new-to-partner, retained and new-to-platform customers per partner and month."""
    orders = read_customer_histories(spark, data_dir).withColumn("month", order_month())
    activity = orders.groupBy("partner_id", "customer_id", "month").agg(
        F.sum("order_total").alias("revenue")
    )
    previous_month = lag("month").over(
        Window.partitionBy("partner_id", "customer_id").orderBy("month")
    )
    first_orders = orders.groupBy("customer_id").agg(
        first_by("store_name", "branch_name", "month").alias("first")
    )
    acquisitions = first_orders.select("first.*").select(
        partner_id().alias("partner_id"), "month", lit(True).alias("won")
    )

    is_activity_row = isnotnull("customer_id")
    return (
        union_by_name([activity.withColumn("previous", previous_month), acquisitions])
        .groupBy("partner_id", "month")
        .agg(
            count_if(is_activity_row).alias("active_customers"),
            count_if(is_activity_row & isnull("previous")).alias("new_to_partner"),
            count_if(add_months("previous", 1) == col("month")).alias(
                "retained_customers"
            ),
            count("won").alias("new_to_platform"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def top_partners_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five partners by revenue per zone and month, with their share of zone revenue.

    Spark limits each group to five partners before the ranking shuffle. Zone revenue is aggregated
    separately because a window sum would send all of a zone's partners to a single task.
    """
    has_group_keys = has_partner() & isnotnull("order_date") & isnotnull("zone")
    orders = (
        read_orders(spark, data_dir)
        .filter(has_group_keys)
        .withColumn("month", order_month())
    )
    group_cols = ["zone", "month"]
    partners = orders.groupBy(*group_cols, "partner_id").agg(
        sum_or_zero("order_total").alias("revenue"),
        count("order_id").alias("total_orders"),
    )
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("revenue"), "partner_id")
    )
    top_partners = partners.withColumn("place", rank).filter(
        col("place") <= TOP_PARTNERS
    )
    zone_totals = orders.groupBy(*group_cols).agg(
        sum_or_zero("order_total").alias("zone_revenue")
    )
    share = safe_divide("revenue", "zone_revenue").alias("zone_share")
    return top_partners.join(zone_totals, group_cols).select(
        *group_cols, "place", "partner_id", "revenue", "total_orders", share
    )


def zone_cuisine_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly customers, orders and platform margin by zone and cuisine, by each separately, and overall.

    Amounts are pre-aggregated before being expanded into the four grouping sets. Only the exact
    distinct counts need each customer at each grain, and their shuffle excludes the amount columns.
    """
    orders = (
        read_orders(spark, data_dir)
        .filter(isnotnull("order_date"))
        .withColumn("month", order_month())
    )
    dimensions = ("month", "zone", "cuisine")
    grouping_sets = [dimensions, ("month", "zone"), ("month", "cuisine"), ("month",)]
    by_zone = grouping("zone") == 0
    by_cuisine = grouping("cuisine") == 0
    grain = (
        when(by_zone & by_cuisine, "zone_cuisine")
        .when(by_zone, "zone")
        .when(by_cuisine, "cuisine")
    )
    grain = grain.otherwise("all").alias("grain")

    measures = {
        "total_revenue": col("order_total"),
        "platform_gross_revenue": col("platform_commission"),
        "total_platform_spend": platform_spend(),
    }
    pre_aggregated = orders.groupBy(*dimensions).agg(
        count("order_id").alias("total_orders"),
        *(F.sum(amount).alias(name) for name, amount in measures.items()),
    )
    subtotals = (F.sum(name).alias(name) for name in ["total_orders", *measures])
    amounts = pre_aggregated.groupingSets(grouping_sets, *dimensions).agg(
        grain, *subtotals
    )
    customer_counts = orders.groupingSets(grouping_sets, *dimensions).agg(
        grain, count_distinct("customer_id").alias("active_customers")
    )
    rollup = (
        union_by_name([amounts, customer_counts])
        .groupBy("month", "grain", "zone", "cuisine")
        .agg(
            *(
                sum_counts(name).alias(name)
                for name in ("active_customers", "total_orders")
            ),
            *(total(name).alias(name) for name in measures),
        )
    )
    net = col("platform_gross_revenue") - col("total_platform_spend")
    return rollup.withColumn("platform_net_revenue", net.cast(TOTAL_TYPE))
