"""Stream definitions, and jobs that replay stored source data through them and return the output tables.

In production, call `start` on a stream with the landing directory for order files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallyhouse.loads import customers, everything, growth, ledgers
from tallyhouse.models.customers import LIFETIME_TOTALS
from tallyhouse.models.ledgers import CAMPAIGN_DAY_KEY, CAMPAIGN_TOTALS
from tallyhouse.models.orders import CLEAN_COLUMNS
from tallyhouse.sources.readers import (
    list_deliveries,
    read_delivered_orders,
    source_path,
)
from tallyhouse.sources.schema import REVISION_SCHEMA
from tallyhouse.storage import Warehouse
from tallyhouse.streaming import partner_days, revisions, spells
from tallyhouse.streaming.stream import Stream

WAREHOUSE = Stream("warehouse", everything.carry_all_tables)
ORDERS_CLEAN = Stream("orders_clean", everything.append_orders)
ORDER_VERSIONS = Stream(
    "order_versions", revisions.keep_current_versions, schema=REVISION_SCHEMA
)
CUSTOMER_SNAPSHOT = Stream("customer_snapshot", customers.carry_customer_snapshot)
CAMPAIGN_LEDGER = Stream("campaign_ledger", ledgers.carry_campaign_ledger)
GROWTH_MONTHLY = Stream("growth_monthly", growth.carry_growth)
PARTNER_DAYS = Stream("partner_days", partner_days.close_partner_days)
CUSTOMER_SPELLS = Stream("customer_spells", spells.extend_spells)

STREAMS = {
    stream.name: stream
    for stream in (
        WAREHOUSE,
        ORDERS_CLEAN,
        ORDER_VERSIONS,
        CUSTOMER_SNAPSHOT,
        CAMPAIGN_LEDGER,
        GROWTH_MONTHLY,
        PARTNER_DAYS,
        CUSTOMER_SPELLS,
    )
}


def _run_backfill(stream: Stream, spark: SparkSession, data_dir: str) -> Warehouse:
    return stream.backfill(Warehouse(spark), source_path(data_dir, "raw_orders"))


def stream_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned orders table, with each record appended exactly once on arrival."""
    return (
        _run_backfill(ORDERS_CLEAN, spark, data_dir)
        .table(everything.ORDERS_CLEAN)
        .read()
        .select(*CLEAN_COLUMNS)
    )


def stream_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version and distinct version count of each revised order."""
    warehouse = ORDER_VERSIONS.backfill(
        Warehouse(spark), source_path(data_dir, "order_revisions")
    )
    detail_columns = (
        "order_date",
        "customer_id",
        "partner_id",
        "order_total",
        "cashback_remaining",
    )
    current_df = warehouse.table(revisions.CURRENT_VERSIONS).read()
    return current_df.select(
        "order_id", "index_id", "revised_at", "versions", *detail_columns
    )


def stream_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime totals and latest order, using fixed-size state per customer."""
    snapshot_df = (
        _run_backfill(CUSTOMER_SNAPSHOT, spark, data_dir)
        .table(customers.CUSTOMER_SNAPSHOT)
        .read()
    )
    campaign_columns = ("acquisition_campaign", "last_campaign_engaged")
    order_columns = (
        "first_order_date",
        "last_order_date",
        "last_order_id",
        "days_since_last_order",
    )
    return snapshot_df.select(
        "customer_id",
        *LIFETIME_TOTALS,
        "total_orders",
        *campaign_columns,
        *order_columns,
    )


def stream_campaign_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative campaign totals per day. A late order restates all later days of its campaign."""
    ledger_df = (
        _run_backfill(CAMPAIGN_LEDGER, spark, data_dir)
        .table(ledgers.CAMPAIGN_LEDGER)
        .read()
    )
    return ledger_df.select(*CAMPAIGN_DAY_KEY, *CAMPAIGN_TOTALS)


def stream_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact active and new customer counts, order totals and platform margin per calendar month."""
    monthly_df = (
        _run_backfill(GROWTH_MONTHLY, spark, data_dir)
        .table(growth.GROWTH_MONTHLY)
        .read()
    )
    margin_columns = (
        "platform_gross_revenue",
        "total_platform_spend",
        "platform_net_revenue",
    )
    dated_df = monthly_df.filter(isnotnull("month"))
    return dated_df.select(
        "month",
        "active_customers",
        "new_customers",
        "total_orders",
        "total_revenue",
        *margin_columns,
    )


def stream_partner_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed and open daily partner sales, using one batch per delivery. Allowed lateness is seven days."""
    orders_df = read_delivered_orders(spark, data_dir)
    batches = (
        delivery.own(orders_df).drop("load_no")
        for delivery in list_deliveries(orders_df)
    )
    warehouse = PARTNER_DAYS.replay(Warehouse(spark), batches)
    return (
        warehouse.table(partner_days.CLOSED_DAYS)
        .read()
        .unionByName(warehouse.table(partner_days.OPEN_DAYS).read())
    )


def stream_customer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer activity spells (sessions). A spell ends after more than 30 days without an order."""
    spells_df = (
        _run_backfill(CUSTOMER_SPELLS, spark, data_dir).table(spells.SPELLS).read()
    )
    return spells_df.select(
        "customer_id",
        "spell_start",
        "spell_end",
        "total_orders",
        "revenue",
        "opening_campaign",
    )
