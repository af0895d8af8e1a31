"""Load individual tables incrementally using date watermarks. Each job returns the final table.

Each delivery gets one run, which sees the source as of that delivery. Given a `warehouse_dir`, a
job skips runs already applied to its tables, so it can be rerun after each delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import date_literal
from tallyhouse.models import catalog
from tallyhouse.models.catalog import Model
from tallyhouse.models.customers import TIERS
from tallyhouse.models.ledgers import PARTNER_TOTALS
from tallyhouse.models.orders import CLEAN_COLUMNS, clean_orders
from tallyhouse.plans.loading import WarehouseRun, load_table
from tallyhouse.plans.runs import run_warehouse
from tallyhouse.sources.readers import (
    list_deliveries,
    read_delivered_orders,
    read_raw_orders,
    read_second_layout,
    ensure_parallelism,
)
from tallyhouse.storage import Warehouse


def _load_from_source(warehouse: Warehouse, data_dir: str, *models: Model) -> DataFrame:
    """Load `models` in sequence for each delivery and return the last table.

    The first model reads the orders delivered so far, cleaned on the fly. Each later model reads the previous table.
    """
    records = read_delivered_orders(warehouse.spark, data_dir)
    orders = clean_orders(records)
    for delivery in list_deliveries(records):
        run = WarehouseRun(delivery.run_no)
        upstream = delivery.so_far(orders)
        for model in models:
            upstream = load_table(warehouse, model, upstream, run)
    return warehouse.table(models[-1].spec).read()


def orders_clean_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append to the cleaned table using an inclusive watermark.

    Rows on the watermark date are duplicated, and late-arriving records are dropped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    records = read_delivered_orders(spark, data_dir)
    source = ensure_parallelism(records)
    for delivery in list_deliveries(records):
        load_table(
            warehouse,
            catalog.ORDERS_CLEAN,
            delivery.so_far(source),
            WarehouseRun(delivery.run_no),
        )
    return (
        warehouse.table(catalog.ORDERS_CLEAN.spec)
        .read()
        .select("run_no", *CLEAN_COLUMNS)
    )


def orders_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the cleaned and fact tables for each delivery, then run once more with no new data.

    Both watermarks are inclusive, so duplicates of an unchanged last day compound: n, 3n, 6n. The extra
    run uses the next delivery's run number, so this job always creates a new warehouse.
    """
    warehouse = Warehouse(spark)
    records = read_delivered_orders(spark, data_dir)
    source = ensure_parallelism(records)
    deliveries = list_deliveries(records)
    models = (catalog.ORDERS_CLEAN, catalog.ORDERS_FACT)
    for run_no, delivery in enumerate([*deliveries, deliveries[-1]], start=1):
        run_warehouse(
            warehouse, delivery.so_far(source), WarehouseRun(run_no), models
        ).raise_on_failure()
    output_columns = (
        "order_id",
        "order_date",
        "order_total",
        "customer_id",
        "partner_id",
        "campaign_name",
    )
    return (
        warehouse.table(catalog.ORDERS_FACT.spec)
        .read()
        .select("run_no", *output_columns, "platform_commission")
    )


def customer_ledger_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append to the customer ledger using an exclusive watermark. Running values reset on each run."""
    return _load_from_source(
        Warehouse(spark, warehouse_dir), data_dir, catalog.CUSTOMER_LEDGER
    ).select(
        "index_id",
        "run_no",
        "customer_id",
        "order_date",
        "running_gross_revenue",
        "running_cltv",
        "running_total_orders",
        "acquisition_campaign",
        "first_order_date",
        "last_order_date",
        "days_since_last_order",
    )


def partner_ledger_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append to the partner ledger using an exclusive watermark. Running totals reset on each run."""
    ledger = _load_from_source(
        Warehouse(spark, warehouse_dir), data_dir, catalog.PARTNER_LEDGER
    )
    return ledger.select(
        "index_id", "run_no", "partner_id", "order_date", *PARTNER_TOTALS
    )


def campaign_ledger_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each run's new days into the campaign ledger, keyed by campaign and date.

    Its watermark can lag the cleaned table's. Late records dropped by the cleaned table are excluded here too.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    records = read_delivered_orders(spark, data_dir)
    orders = clean_orders(records)
    for delivery in list_deliveries(records):
        upstream = delivery.so_far(orders)
        if delivery.mark:
            upstream = upstream.filter(col("order_date") >= date_literal(delivery.mark))
        load_table(
            warehouse, catalog.CAMPAIGN_LEDGER, upstream, WarehouseRun(delivery.run_no)
        )
    return warehouse.table(catalog.CAMPAIGN_LEDGER.spec).read().drop("created_at")


def customer_snapshot_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest ledger row into the snapshot on every run. Totals cover a single run only.

    An order with a null date masks its customer's dates, so the snapshot's watermark can lag the
    ledger's, causing old rows to be reprocessed.
    """
    models = (catalog.CUSTOMER_LEDGER, catalog.CUSTOMER_SNAPSHOT)
    return _load_from_source(Warehouse(spark, warehouse_dir), data_dir, *models).select(
        "customer_id",
        "run_no",
        "total_gross_revenue",
        "total_cltv",
        "total_orders",
        "acquisition_campaign",
        "last_campaign_engaged",
        "first_order_date",
        "last_order_date",
        "last_order_id",
    )


def customer_tiers_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the customers within each run and upsert their tiers. Other customers keep their existing tiers."""
    models = (
        catalog.CUSTOMER_LEDGER,
        catalog.CUSTOMER_SNAPSHOT,
        catalog.CUSTOMER_TIERS,
    )
    tiers = _load_from_source(Warehouse(spark, warehouse_dir), data_dir, *models)
    return tiers.select(
        "customer_id",
        "run_no",
        "last_order_date",
        "order_count",
        "total_gross_revenue",
        *TIERS,
    )


def growth_monthly_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute the growth table from its earliest month onward on each run, including fact table duplicates."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = read_delivered_orders(spark, data_dir)
    source = ensure_parallelism(records)
    models = (catalog.ORDERS_CLEAN, catalog.ORDERS_FACT, catalog.GROWTH_MONTHLY)
    for delivery in list_deliveries(records):
        run_warehouse(
            warehouse, delivery.so_far(source), WarehouseRun(delivery.run_no), models
        ).raise_on_failure()
    monthly_growth = warehouse.table(catalog.GROWTH_MONTHLY.spec).read()
    metric_columns = (
        "active_customers",
        "new_customers",
        "total_orders",
        "total_revenue",
        "platform_gross_revenue",
    )
    return monthly_growth.select("month", "run_no", *metric_columns)


def orders_schema_sync(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the cleaned table across a schema change that adds `channel` and drops `cuisine`, keeping existing rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    for schema_version, reader in enumerate(
        (read_raw_orders, read_second_layout), start=1
    ):
        load_table(
            warehouse,
            catalog.ORDERS_CLEAN,
            ensure_parallelism(reader(spark, data_dir)),
            WarehouseRun(schema_version),
        )
    orders = warehouse.table(catalog.ORDERS_CLEAN.spec).read()
    return orders.select(col("run_no").alias("layout"), "*").drop(
        "run_no", "created_at"
    )
