"""Daily sales per partner. Each day accepts late orders for a week and is then finalized."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, isnotnull, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.money import sum_counts, total
from tallyhouse.loads.load import CARRIED, QUARANTINE, LoadBatch
from tallyhouse.models.orders import get_last_order_date
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.storage import Scratch, TableSpec, Warehouse

OPEN_DAYS = TableSpec(
    CARRIED,
    "partner_open_days",
    "Daily partner sales that can still change.",
    "order_date",
)
CLOSED_DAYS = TableSpec(
    CARRIED, "partner_closed_days", "Daily partner sales that are final.", "order_date"
)
DIVERTED_ORDERS = TableSpec(
    QUARANTINE,
    "diverted_orders",
    "Orders that came undated, or too late for their day.",
)

ALLOWED_LATENESS_DAYS = 7


def _is_within_watermark(latest_date: datetime.date | None) -> Column:
    """Check whether `order_date` is within the allowed lateness of `latest_date`. False for a null `order_date`."""
    is_too_late = (
        datediff(date_literal(latest_date), "order_date") > ALLOWED_LATENESS_DAYS
    )
    return isnotnull("order_date") & ~coalesce(is_too_late, lit(False))


def close_partner_days(warehouse: Warehouse, load: LoadBatch) -> None:
    """Aggregate orders into open days, quarantine undated or too-late orders, and close days behind the watermark.

    Spark's built-in watermark would silently drop late records, and it lags by one batch. The open
    days are the only state: a closed day is appended once and never read back.
    """
    open_days_table = warehouse.table(OPEN_DAYS)
    state_df = open_days_table.read_before(load.run)
    is_on_time = _is_within_watermark(
        None if state_df is None else get_last_order_date(state_df)
    )
    sales_df = load.orders.filter(is_on_time).select(
        "partner_id",
        "order_date",
        isnotnull("order_id").cast("bigint").alias("total_orders"),
        col("order_total").alias("gross_revenue"),
        col("platform_commission").alias("platform_revenue"),
    )
    revenue_sums = (
        total(name).alias(name) for name in ("gross_revenue", "platform_revenue")
    )
    daily_sales = union_by_name([sales_df, state_df]).groupBy(
        "partner_id", "order_date"
    )
    with Scratch(warehouse.spark) as scratch:
        daily_sales = scratch.materialize(
            daily_sales.agg(
                sum_counts("total_orders").alias("total_orders"), *revenue_sums
            )
        )
        is_open = _is_within_watermark(get_last_order_date(daily_sales))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(DIVERTED_ORDERS).append(
                load.orders.filter(~is_on_time), load.run
            ),
            lambda: warehouse.table(CLOSED_DAYS).append(
                daily_sales.filter(~is_open), load.run
            ),
            lambda: open_days_table.overwrite(daily_sales.filter(is_open), load.run),
        )
