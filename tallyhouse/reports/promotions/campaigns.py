"""Campaign performance reports: families of renamed campaigns, ROI, payback and attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    isnotnull,
    lit,
    row_number,
    when,
)

from tallyhouse.functions.money import or_zero, safe_divide, total, sum_or_zero
from tallyhouse.functions.ordering import ORDER_SORT_COLUMNS, first_by
from tallyhouse.functions.orders import (
    NO_PROMO_CODE,
    has_campaign,
    known_platform_spend,
)
from tallyhouse.models.orders import read_customer_histories, read_orders
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.operators.running import (
    last_non_null,
    running_count,
    running_sum,
    with_running_columns,
)
from tallyhouse.storage import materialize


def campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each campaign name to its family: the connected component of names linked by shared promo codes."""
    by_name_and_code = (
        read_orders(spark, data_dir)
        .filter(has_campaign())
        .groupBy("campaign_name", "promo_id")
    )
    usage = materialize(
        by_name_and_code.agg(
            count("order_id").alias("orders"), F.sum("order_total").alias("revenue")
        )
    )

    # Linking each name to one representative per code yields the same components as linking all pairs.
    usage_with_code = usage.filter(col("promo_id") != NO_PROMO_CODE)
    representatives = usage_with_code.groupBy("promo_id").agg(
        F.min("campaign_name").alias("right")
    )
    edges = usage_with_code.join(representatives, "promo_id").select(
        col("campaign_name").alias("left"), "right"
    )
    components = connected_components(edges).withColumnRenamed("node", "campaign_name")

    campaigns = usage.groupBy("campaign_name").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    campaigns = campaigns.join(components, "campaign_name", "left")
    campaigns = campaigns.withColumn(
        "component", coalesce("component", "campaign_name")
    )
    families = campaigns.groupBy("component").agg(
        F.min("campaign_name").alias("family"),
        count("*").alias("family_names"),
        F.sum("orders").alias("family_conversions"),
        total("revenue").alias("family_revenue"),
    )
    return (
        campaigns.select("campaign_name", "component")
        .join(families, "component")
        .drop("component")
    )


def campaign_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach, acquired customers, costs and return on platform spend per campaign. Null amounts count as 0."""
    orders = read_orders(spark, data_dir)
    totals = (
        orders.filter(has_campaign())
        .groupBy("campaign_name")
        .agg(
            count("order_id").alias("conversions"),
            sum_or_zero("order_total").alias("revenue"),
            sum_or_zero("platform_commission").alias("ad_profit"),
            sum_or_zero(or_zero("discount") + or_zero("cashback_gained")).alias(
                "total_cost"
            ),
            sum_or_zero(known_platform_spend()).alias("platform_cost"),
        )
    )
    customer_orders = orders.filter(isnotnull("customer_id"))
    reach = (
        customer_orders.filter(has_campaign())
        .groupBy("campaign_name")
        .agg(count_distinct("customer_id").alias("customers"))
    )
    first_orders = customer_orders.groupBy("customer_id").agg(
        first_by("campaign_name").alias("first")
    )
    acquisitions = first_orders.groupBy("first.campaign_name").agg(
        count("*").alias("acquired")
    )
    return (
        totals.join(reach, "campaign_name", "left")
        .join(acquisitions, "campaign_name", "left")
        .select(
            "campaign_name",
            "conversions",
            or_zero("customers").alias("customers"),
            or_zero("acquired").alias("acquired"),
            "revenue",
            "ad_profit",
            "total_cost",
            "platform_cost",
            safe_divide(col("ad_profit") - col("platform_cost"), "platform_cost").alias(
                "platform_return"
            ),
            safe_divide("platform_cost", "acquired").alias("cost_per_acquired"),
        )
    )


def acquisition_campaign_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CLTV, platform spend and days until cumulative margin stays non-negative, per acquisition campaign."""
    daily = (
        read_customer_histories(spark, data_dir)
        .groupBy("customer_id", "order_date")
        .agg(
            first_by("campaign_name", by=("order_id", "index_id"))[
                "campaign_name"
            ].alias("campaign_name"),
            sum_or_zero("platform_commission").alias("cltv"),
            sum_or_zero(known_platform_spend()).alias("platform_spend"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    amount_cols = ("cltv", "platform_spend")
    daily = daily.select(
        first("campaign_name").over(customer_window).alias("acquisition_campaign"),
        datediff("order_date", first("order_date").over(customer_window)).alias("age"),
        row_number().over(customer_window).alias("visit"),
        *amount_cols,
    )
    by_age = daily.groupBy("acquisition_campaign", "age").agg(
        count_if(col("visit") == 1).alias("customers"),
        count_if(col("visit") == 2).alias("repeat_customers"),
        *(sum_or_zero(name).alias(name) for name in amount_cols),
    )
    campaign_window = Window.partitionBy("acquisition_campaign")
    by_age = by_age.withColumn(
        "margin",
        F.sum(col("cltv") - col("platform_spend")).over(campaign_window.orderBy("age")),
    )
    by_age = by_age.withColumn(
        "last_loss", F.max(when(col("margin") < 0, col("age"))).over(campaign_window)
    )
    return by_age.groupBy("acquisition_campaign").agg(
        *(F.sum(name).alias(name) for name in ("customers", "repeat_customers")),
        *(sum_or_zero(name).alias(name) for name in amount_cols),
        F.min(when(col("age") > coalesce("last_loss", lit(-1)), col("age"))).alias(
            "payback_days"
        ),
    )


def _commission_by_stage(orders: DataFrame) -> DataFrame:
    """Sum commission by customer, number of distinct campaigns so far (`touched`) and latest campaign.

    A marker row just before a customer's first order in each campaign turns the distinct count into a running count.
    """
    campaign = when(has_campaign(), col("campaign_name")).alias("campaign_name")
    orders = orders.select(
        "customer_id", *ORDER_SORT_COLUMNS, campaign, "platform_commission"
    )
    touchpoints = orders.filter(isnotnull("campaign_name")).groupBy(
        "customer_id", "campaign_name"
    )
    markers = touchpoints.agg(first_by(*ORDER_SORT_COLUMNS).alias("first")).select(
        "customer_id", "campaign_name", "first.*"
    )
    events = union_by_name(
        [orders, materialize(markers).withColumn("debut", lit(True))]
    )
    running_cols = {
        "touched": running_count("debut"),
        "campaign_name": last_non_null("campaign_name"),
    }
    enriched_events = with_running_columns(
        events, "customer_id", (*ORDER_SORT_COLUMNS, "debut"), running_cols
    )
    return enriched_events.groupBy("customer_id", "touched", "campaign_name").agg(
        sum_or_zero("platform_commission").alias("commission"),
        (count("debut") > 0).alias("is_debut"),
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the commission of all orders to campaigns using first-touch, last-touch and linear attribution.

    Orders before any campaign are attributed to null. Linear credit covers all orders from the customer's
    first use of a campaign onward, so a reverse running sum avoids joining orders to campaigns.
    """
    stages = materialize(_commission_by_stage(read_customer_histories(spark, data_dir)))
    campaign_count = col("touched")
    commission = col("commission")
    reverse_sums = {
        "all_later": running_sum(commission),
        "share_of_later": running_sum(safe_divide(commission, campaign_count)),
    }
    sort_cols = ("countdown", "is_debut", "campaign_name")
    stages = with_running_columns(
        stages.withColumn("countdown", -campaign_count),
        "customer_id",
        sort_cols,
        reverse_sums,
    )

    def assign_credit(first_use_credit: Column) -> Column:
        return when(campaign_count == 0, commission).when(
            col("is_debut"), first_use_credit
        )

    return stages.groupBy("campaign_name").agg(
        sum_or_zero(assign_credit(when(campaign_count == 1, col("all_later")))).alias(
            "first_touch"
        ),
        sum_or_zero(commission).alias("last_touch"),
        or_zero(F.sum(assign_credit(col("share_of_later")))).alias("equal_split"),
    )
