"""Build individual warehouse tables from the full source. Each job writes its table and returns it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.models import catalog
from tallyhouse.models.customers import TIERED_COLUMNS, snapshot_from_orders
from tallyhouse.models.orders import (
    clean_orders,
    order_facts,
    read_orders,
    unreadable_expiry_texts,
)
from tallyhouse.plans.loading import AUDIT_COLUMNS, rebuild_table
from tallyhouse.quality.checks import QUALITY, check_snapshot
from tallyhouse.sources.readers import read_raw_orders, ensure_parallelism
from tallyhouse.storage import Scratch, Table, TableSpec, Warehouse

log = logging.getLogger(__name__)

UNREADABLE_EXPIRY = TableSpec(
    QUALITY, "unreadable_expiry_texts", "Expiry texts that are neither '0' nor a date."
)


def _read_without_audit_columns(table: Table) -> DataFrame:
    return table.read().drop(*AUDIT_COLUMNS)


def report_unreadable_expiry(warehouse: Warehouse, records: DataFrame) -> None:
    """Write unparseable expiry values to a quality table and log a warning if there are any."""
    invalid_values = warehouse.store(
        UNREADABLE_EXPIRY, unreadable_expiry_texts(records)
    )
    if invalid_count := invalid_values.agg(F.sum("records")).first()[0]:
        log.warning(
            "%d expiry texts are no date; see %s",
            invalid_count,
            warehouse.table(UNREADABLE_EXPIRY).path,
        )


def orders_clean(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rename and cast the source columns, and derive each record's partner ID, expiry date and discount percentage."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = read_raw_orders(spark, data_dir)
    table, _ = run_concurrently(
        spark,
        lambda: rebuild_table(
            warehouse, catalog.ORDERS_CLEAN, ensure_parallelism(records)
        ),
        lambda: report_unreadable_expiry(warehouse, records),
    )
    return _read_without_audit_columns(table)


def orders_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact table: one row per record, with the 18 key, amount and cost share columns used by reports."""
    orders = clean_orders(ensure_parallelism(read_raw_orders(spark, data_dir)))
    return _read_without_audit_columns(
        rebuild_table(Warehouse(spark, warehouse_dir), catalog.ORDERS_FACT, orders)
    )


def customer_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich each order with its customer's running totals, campaigns, days since the previous order and cashback use."""
    orders = read_orders(spark, data_dir)
    return _read_without_audit_columns(
        rebuild_table(Warehouse(spark, warehouse_dir), catalog.CUSTOMER_LEDGER, orders)
    )


def partner_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich each order with its partner's running revenue, commission, order count and promotion costs."""
    orders = read_orders(spark, data_dir)
    return _read_without_audit_columns(
        rebuild_table(Warehouse(spark, warehouse_dir), catalog.PARTNER_LEDGER, orders)
    ).drop("order_id")


def campaign_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute cumulative conversions, revenue, profit, spend, incentives and cost per campaign and day."""
    orders = read_orders(spark, data_dir)
    return _read_without_audit_columns(
        rebuild_table(Warehouse(spark, warehouse_dir), catalog.CAMPAIGN_LEDGER, orders)
    )


def customer_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a snapshot of each customer's lifetime totals, acquisition campaign and latest order."""
    orders = read_orders(spark, data_dir)
    return _read_without_audit_columns(
        rebuild_table(
            Warehouse(spark, warehouse_dir), catalog.SNAPSHOT_FROM_ORDERS, orders
        )
    )


def growth_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute active and new customers, orders, revenue, promotion spend and platform margin per month."""
    facts = order_facts(read_orders(spark, data_dir))
    return _read_without_audit_columns(
        rebuild_table(Warehouse(spark, warehouse_dir), catalog.GROWTH_MONTHLY, facts)
    )


def customer_tiers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign each customer recency, frequency and monetary (RFM) tiers: top 30%, middle 40% or bottom 30%."""
    snapshot = snapshot_from_orders(read_orders(spark, data_dir))
    with Scratch(spark) as scratch:
        rfm_metrics = scratch.materialize(snapshot.select(*TIERED_COLUMNS))
        return _read_without_audit_columns(
            rebuild_table(
                Warehouse(spark, warehouse_dir), catalog.CUSTOMER_TIERS, rfm_metrics
            )
        )


def snapshot_quality_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the results of the snapshot's ten data quality checks, building the snapshot first if it is missing."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(catalog.CUSTOMER_SNAPSHOT.spec).exists():
        rebuild_table(
            warehouse, catalog.SNAPSHOT_FROM_ORDERS, read_orders(spark, data_dir)
        )
    report = check_snapshot(warehouse)
    log.info(
        "the customer snapshot %s its checks", "passed" if report.passed else "failed"
    )
    return report.results
