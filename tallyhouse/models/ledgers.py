"""Running totals per customer, partner and campaign.

Running sums ignore nulls and are null until the first non-null value. Rows are ordered by date,
order id and record number, nulls last. Each ledger is built in two steps: create entries with the
amounts of one order or day, then compute running totals over them. The customer and partner
ledgers split hot keys into slices; the campaign ledger is aggregated by day before windowing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, datediff, isnotnull

from tallyhouse.functions.money import (
    SMALL_AMOUNT_TYPE,
    TOTAL_TYPE,
    from_cents,
    small_amount_to_cents,
)
from tallyhouse.functions.ordering import ORDER_SORT_COLUMNS
from tallyhouse.functions.orders import (
    cashback_status,
    has_campaign,
    order_month,
    pack_partner_id,
    unpack_partner_id,
)
from tallyhouse.operators import running
from tallyhouse.operators.running import RunningColumn, with_running_columns

_ORDER_COUNT_COLUMN = "counted_orders"

# For each ledger, map the running total columns to the entry columns they sum.
CUSTOMER_TOTALS = {
    "running_gross_revenue": "order_total",
    "running_cashback_earned": "cashback_gained",
    "running_discount_applied": "discount",
    "running_cltv": "platform_commission",
    "running_cashback_redeemed": "cashback_redeemed",
    "running_platform_discount_share": "platform_discount_share",
    "running_merchant_discount_share": "merchant_discount_share",
    "running_platform_cashback_share": "platform_cashback_share",
    "running_merchant_cashback_share": "merchant_cashback_share",
    "running_total_orders": _ORDER_COUNT_COLUMN,
}
PARTNER_TOTALS = {
    "running_gross_revenue": "order_total",
    "running_partner_net_revenue": "net_revenue",
    "running_platform_revenue": "platform_commission",
    "running_cashback_redeemed": "cashback_redeemed",
    "running_total_discounts": "discount",
    "running_total_orders": _ORDER_COUNT_COLUMN,
    "running_platform_discount_cost": "platform_discount_share",
    "running_partner_discount_cost": "merchant_discount_share",
    "running_platform_cashback_cost": "platform_cashback_share",
    "running_partner_cashback_cost": "merchant_cashback_share",
}
CAMPAIGN_TOTALS = {
    "running_total_conversions": _ORDER_COUNT_COLUMN,
    "running_total_revenue": "order_total",
    "running_total_ad_profit": "platform_commission",
    "running_total_ad_spend": "discount",
    "running_total_incentives": "cashback_gained",
    "running_total_campaign_cost": "campaign_cost",
}

CUSTOMER_LEDGER_COLUMNS = (
    "index_id",
    "customer_id",
    "order_date",
    *CUSTOMER_TOTALS,
    "acquisition_campaign",
    "last_campaign_engaged",
    "last_order_id",
    "last_partner_id",
    "first_order_date",
    "last_order_date",
    "days_since_last_order",
    "cashback_promo_status",
)

CUSTOMER_SORT_COLUMNS = ("order_date", "last_order_id", "index_id")
CAMPAIGN_DAY_KEY = ("campaign_name", "order_date")


def _cast_total(amount_col: str, total: Column) -> Column:
    return total.cast("bigint" if amount_col == _ORDER_COUNT_COLUMN else TOTAL_TYPE)


def _with_amounts(orders: DataFrame) -> DataFrame:
    """Add the order count, net revenue and campaign cost. The last two are null if either operand is null."""
    return orders.withColumns(
        {
            _ORDER_COUNT_COLUMN: isnotnull("order_id").cast("bigint"),
            "net_revenue": col("order_total") - col("platform_commission"),
            "campaign_cost": col("discount") + col("cashback_gained"),
        }
    )


def _to_addend(entries: DataFrame, amount_col: str) -> Column:
    """Convert small amounts to cents for summing. Spark stores even their decimal sums as bytes, which is much slower."""
    return (
        small_amount_to_cents(amount_col)
        if (amount_col, SMALL_AMOUNT_TYPE) in entries.dtypes
        else col(amount_col)
    )


def _from_addend_sum(entries: DataFrame, amount_col: str, addend_sum: Column) -> Column:
    """Convert a sum of `_to_addend` values to the total's output unit and type."""
    return (
        from_cents(addend_sum)
        if (amount_col, SMALL_AMOUNT_TYPE) in entries.dtypes
        else _cast_total(amount_col, addend_sum)
    )


def _with_running_totals(
    entries: DataFrame,
    key: str,
    order_by: tuple[str, ...],
    totals: Mapping[str, str],
    extra_columns: Mapping[str, RunningColumn],
) -> DataFrame:
    sums = {
        name: running.running_sum(_to_addend(entries, amount_col))
        for name, amount_col in totals.items()
    }
    ledger = with_running_columns(entries, key, order_by, sums | extra_columns)
    return ledger.withColumns(
        {
            name: _from_addend_sum(entries, amount_col, col(name))
            for name, amount_col in totals.items()
        }
    )


def build_customer_entries(orders: DataFrame) -> DataFrame:
    return _with_amounts(orders).select(
        "index_id",
        "customer_id",
        "order_date",
        *CUSTOMER_TOTALS.values(),
        "campaign_name",
        col("order_id").alias("last_order_id"),
        col("partner_id").alias("last_partner_id"),
        cashback_status().alias("cashback_promo_status"),
    )


def add_customer_running_totals(
    entries: DataFrame, **extra_columns: RunningColumn
) -> DataFrame:
    """Add the customer ledger columns and any `extra_columns` to the entries."""
    history_columns = {
        "acquisition_campaign": running.first_value("campaign_name"),
        "last_campaign_engaged": running.last_of_day("campaign_name", "order_date"),
        "first_order_date": running.first_value("order_date"),
        "last_order_date": running.overall_max("order_date"),
        "previous_order_date": running.last_non_null(
            "order_date", before_this_row=True
        ),
    }
    packed = entries.withColumn("last_partner_id", pack_partner_id("last_partner_id"))
    ledger = _with_running_totals(
        packed,
        "customer_id",
        CUSTOMER_SORT_COLUMNS,
        CUSTOMER_TOTALS,
        history_columns | extra_columns,
    )
    ledger = ledger.withColumn("last_partner_id", unpack_partner_id("last_partner_id"))
    gap_days = datediff("order_date", "previous_order_date")
    return ledger.withColumn("days_since_last_order", gap_days).drop(
        "previous_order_date"
    )


def customer_running_totals(orders: DataFrame) -> DataFrame:
    """Build the customer ledger: one row per order, with the customer's state as of that order.

    Customer lifetime value (CLTV) is the commission earned on the customer's orders.
    """
    return add_customer_running_totals(build_customer_entries(orders)).select(
        *CUSTOMER_LEDGER_COLUMNS
    )


def build_partner_entries(orders: DataFrame) -> DataFrame:
    return _with_amounts(orders).select(
        "partner_id", *ORDER_SORT_COLUMNS, *PARTNER_TOTALS.values()
    )


def add_partner_running_totals(
    entries: DataFrame, **extra_columns: RunningColumn
) -> DataFrame:
    """Add the partner running totals and any `extra_columns` to the entries."""
    packed = entries.withColumn("partner_id", pack_partner_id("partner_id"))
    ledger = _with_running_totals(
        packed, "partner_id", ORDER_SORT_COLUMNS, PARTNER_TOTALS, extra_columns
    )
    return ledger.withColumn("partner_id", unpack_partner_id("partner_id"))


def partner_cumulative_window() -> WindowSpec:
    window = Window.partitionBy("partner_id").orderBy("order_date")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def compute_partner_month_end_totals(
    entries: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute month-end running totals and `extra_aggs` for each month in which a partner has entries.

    Each row takes the month's maximum date and ids, so it sorts at or after all of the month's entries.
    """
    max_sort_keys = (F.max(name).alias(name) for name in ORDER_SORT_COLUMNS)
    sums = (
        F.sum(_to_addend(entries, amount_col)).alias(name)
        for name, amount_col in PARTNER_TOTALS.items()
    )
    dated_entries = entries.filter(isnotnull("order_date"))
    monthly_totals = (
        dated_entries.groupBy("partner_id", order_month().alias("month"))
        .agg(*max_sort_keys, *sums, *extra_aggs)
        .drop("month")
    )
    window = partner_cumulative_window()
    totals = {
        name: _from_addend_sum(entries, amount_col, F.sum(name).over(window))
        for name, amount_col in PARTNER_TOTALS.items()
    }
    return monthly_totals.withColumns(totals)


def partner_running_totals(orders: DataFrame) -> DataFrame:
    """Build the partner ledger: one row per order, with the partner's cumulative revenue, orders and promotion costs.

    `order_id` is included because it is needed to sort the stored rows within a day.
    """
    ledger = add_partner_running_totals(build_partner_entries(orders))
    return ledger.select(
        "index_id", "partner_id", "order_date", *PARTNER_TOTALS, "order_id"
    )


def build_campaign_entries(orders: DataFrame) -> DataFrame:
    """Return one entry per campaign order, as input to `aggregate_campaigns_daily`."""
    return _with_amounts(orders.filter(has_campaign())).select(
        *CAMPAIGN_DAY_KEY, *CAMPAIGN_TOTALS.values()
    )


def aggregate_campaigns_daily(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum the entries and compute `extra_aggs` per campaign and day."""
    sums = (
        F.sum(amount_col).alias(amount_col) for amount_col in CAMPAIGN_TOTALS.values()
    )
    return entries.groupBy(*CAMPAIGN_DAY_KEY).agg(*sums, *extra_aggs)


def campaign_cumulative_window() -> WindowSpec:
    window = Window.partitionBy("campaign_name").orderBy(asc_nulls_last("order_date"))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def add_campaign_running_totals(daily_totals: DataFrame) -> DataFrame:
    window = campaign_cumulative_window()
    totals = {
        name: _cast_total(amount_col, F.sum(amount_col).over(window))
        for name, amount_col in CAMPAIGN_TOTALS.items()
    }
    return daily_totals.withColumns(totals)


def campaign_running_totals(orders: DataFrame) -> DataFrame:
    """Build the campaign ledger: each campaign's running totals for every day on which it has orders."""
    return add_campaign_running_totals(
        aggregate_campaigns_daily(build_campaign_entries(orders))
    ).select(*CAMPAIGN_DAY_KEY, *CAMPAIGN_TOTALS)
