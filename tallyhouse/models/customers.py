"""Customer-level models: the lifetime snapshot and the engagement tiers derived from it.

Orders with a null customer id are grouped as a single additional customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    get,
    greatest,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.money import sum_counts, total
from tallyhouse.functions.ordering import (
    ORDER_SORT_COLUMNS,
    descending,
    first_by,
    last_by,
)
from tallyhouse.functions.orders import cashback_status
from tallyhouse.models.ledgers import CUSTOMER_SORT_COLUMNS
from tallyhouse.operators.keyed import first_per_key
from tallyhouse.operators.ranking import TierSpec, with_tiers

# Maps each lifetime total to its order amount column and the ledger's matching running total column.
LIFETIME_TOTALS = {
    "total_gross_revenue": ("order_total", "running_gross_revenue"),
    "total_cashback_earned": ("cashback_gained", "running_cashback_earned"),
    "total_cashback_redeemed": ("cashback_redeemed", "running_cashback_redeemed"),
    "total_discount_applied": ("discount", "running_discount_applied"),
    "total_cltv": ("platform_commission", "running_cltv"),
}

SNAPSHOT_COLUMNS = (
    "customer_id",
    *LIFETIME_TOTALS,
    "total_orders",
    "acquisition_campaign",
    "last_campaign_engaged",
    "last_order_date",
    "last_order_id",
    "last_partner_id",
    "first_order_date",
    "days_since_last_order",
    "cashback_promo_status",
)

# Snapshot columns included in the tier table.
TIERED_COLUMNS = (
    "customer_id",
    "acquisition_campaign",
    "last_order_date",
    "total_orders",
    "total_gross_revenue",
)

# Maps each tier column to its ranking metric and its top, middle and bottom tier labels.
TIERS = {
    "activity_status": TierSpec("last_order_date", "Active", "Dormant", "Churned"),
    "frequency_segment": TierSpec(
        "order_count", "Power Buyers", "Regular Buyers", "One-Time Buyers"
    ),
    "monetary_segment": TierSpec(
        "total_gross_revenue",
        "High-Value Customers",
        "Mid-Tier Customers",
        "Bargain Shoppers",
    ),
}

_FIRST_ORDER = ("first_order_date", "first_order_id", "first_index_id")
_LAST_ORDER = ("last_order_date", "last_order_id", "last_index_id")


def snapshot_from_ledger(ledger: DataFrame) -> DataFrame:
    """Build the snapshot from each customer's latest ledger row, whose running totals are the lifetime totals."""
    latest_first = descending([*CUSTOMER_SORT_COLUMNS, "running_total_orders"])
    source_columns = {
        name: ledger_col for name, (_, ledger_col) in LIFETIME_TOTALS.items()
    }
    source_columns |= {
        "total_orders": "running_total_orders",
        "last_order_date": "order_date",
    }
    latest_rows = first_per_key(ledger, ["customer_id"], latest_first)
    return latest_rows.select(
        *(col(source_columns.get(name, name)).alias(name) for name in SNAPSHOT_COLUMNS)
    )


def current_snapshot(ledger: DataFrame) -> DataFrame:
    """Apply `snapshot_from_ledger` to a full ledger, or to all its rows from a given date onward.

    Every row carries its customer's last order date, so only rows with that date or a null date need sorting.
    """
    order_date = col("order_date")
    return snapshot_from_ledger(
        ledger.filter(order_date.isNull() | (order_date == col("last_order_date")))
    )


def to_order_summaries(orders: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Convert each order to a single-order customer summary, the input to `combine_summaries`."""
    sort_key_mappings = (
        zip(ORDER_SORT_COLUMNS, names) for names in (_FIRST_ORDER, _LAST_ORDER)
    )
    return orders.select(
        "customer_id",
        *(col(amount).alias(name) for name, (amount, _) in LIFETIME_TOTALS.items()),
        isnotnull("order_id").cast("bigint").alias("total_orders"),
        col("campaign_name").alias("acquisition_campaign"),
        col("campaign_name").alias("last_campaign_engaged"),
        col("partner_id").alias("last_partner_id"),
        lit(None).cast("int").alias("days_since_last_order"),
        cashback_status().alias("cashback_promo_status"),
        *(
            col(source).alias(name)
            for mapping in sort_key_mappings
            for source, name in mapping
        ),
        *extra_columns,
    )


def combine_summaries(summaries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge summaries of disjoint sets of orders into one row per customer, adding any `extra_aggs`.

    A summary is a snapshot row plus the sort keys of its first and last orders. It has a fixed
    size, and merging is associative and commutative. The same aggregation therefore serves both full
    builds, where it combines map-side, and incremental loads that add new orders to existing rows.
    """
    last_order_columns = (
        "last_campaign_engaged",
        "last_partner_id",
        "cashback_promo_status",
        *_LAST_ORDER,
    )
    order_date = col("last_order_date")
    index_id = col("last_index_id")
    max_id_on_last_date = max_by(index_id, struct(order_date, index_id))
    min_id_on_last_date = max_by(index_id, struct(order_date, bitwise_not(index_id)))
    aggregated_df = summaries.groupBy("customer_id").agg(
        *(total(name).alias(name) for name in LIFETIME_TOTALS),
        sum_counts("total_orders").alias("total_orders"),
        first_by("acquisition_campaign", *_FIRST_ORDER, by=_FIRST_ORDER).alias("first"),
        last_by(*last_order_columns, by=_LAST_ORDER).alias("last"),
        # The second-to-last order is either the last of another summary or the second-to-last of the latest one.
        sort_array(collect_set(order_date), asc=False).alias("closing_days"),
        F.max(date_sub(order_date, "days_since_last_order")).alias(
            "day_before_a_close"
        ),
        (max_id_on_last_date != min_id_on_last_date).alias("tied"),
        *extra_aggs,
    )
    previous_order_date = greatest(
        "day_before_a_close", get("closing_days", when(col("tied"), 0).otherwise(1))
    )
    gap_days = datediff("last.last_order_date", previous_order_date).alias(
        "days_since_last_order"
    )
    temp_columns = ("first", "last", "closing_days", "day_before_a_close", "tied")
    return aggregated_df.select("*", "first.*", "last.*", gap_days).drop(*temp_columns)


def snapshot_from_orders(orders: DataFrame) -> DataFrame:
    """Build the snapshot directly from cleaned orders, for use when no ledger is stored."""
    return combine_summaries(to_order_summaries(orders)).select(*SNAPSHOT_COLUMNS)


def compute_customer_metrics(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute only the metrics used for tiering, matching the snapshot's values, plus any `extra_aggs`."""
    has_no_null_dates = count("order_date") == count("*")
    return orders.groupBy("customer_id").agg(
        when(has_no_null_dates, F.max("order_date")).alias("last_order_date"),
        count("order_id").alias("order_count"),
        total("order_total").alias("total_gross_revenue"),
        *extra_aggs,
    )


def engagement_tiers(snapshot: DataFrame) -> DataFrame:
    """Assign recency, frequency and monetary (RFM) tiers to each row of a stored snapshot, using exact ranks."""
    return with_tiers(
        snapshot.select(*TIERED_COLUMNS).withColumnRenamed(
            "total_orders", "order_count"
        ),
        TIERS,
    )
