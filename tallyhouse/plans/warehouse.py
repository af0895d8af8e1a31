"""Warehouse-wide jobs: initial build, incremental runs, restart, full refresh, layer rebuild and schema changes.

All metrics returned by these jobs are read from the persisted tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.money import sum_counts, total
from tallyhouse.functions.ordering import ORDER_SORT_COLUMNS, last_by
from tallyhouse.functions.orders import order_month
from tallyhouse.intake.text import (
    REJECTED_RECORDS,
    adapt_models_for_text_source,
    quarantine_invalid_records,
)
from tallyhouse.models import catalog
from tallyhouse.models.catalog import MODELS, Model, get_models_by_layer
from tallyhouse.models.ledgers import CUSTOMER_SORT_COLUMNS
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.plans.loading import WarehouseRun
from tallyhouse.plans.runs import FAILED, LOADED, get_last_run_number, run_warehouse
from tallyhouse.plans.tables import report_unreadable_expiry
from tallyhouse.quality.checks import check_snapshot
from tallyhouse.quality.figures import REVENUE, monthly_figures
from tallyhouse.sources.constants import create_literal_df
from tallyhouse.sources.readers import (
    Delivery,
    list_deliveries,
    read_delivered_orders,
    read_raw_orders,
    read_second_layout,
    read_untyped_orders,
    ensure_parallelism,
)
from tallyhouse.storage import TableSpec, Warehouse

_ORDER_LEVEL_MODELS = (
    catalog.ORDERS_CLEAN,
    catalog.ORDERS_FACT,
    catalog.CUSTOMER_LEDGER,
    catalog.PARTNER_LEDGER,
)

# Each ledger's key column and the sort columns that order rows within a key.
_LEDGER_SEQUENCES = {
    "customer_ledger": ("customer_id", CUSTOMER_SORT_COLUMNS),
    "partner_ledger": ("partner_id", ORDER_SORT_COLUMNS),
    "campaign_ledger": ("campaign_name", ("order_date",)),
}


class SimulatedFailure(RuntimeError):
    """Raised to abort a run deliberately in order to test recovery."""


def _run_or_raise(
    warehouse: Warehouse,
    records: DataFrame,
    run: WarehouseRun,
    models: Sequence[Model] = MODELS,
) -> list[str]:
    """Execute the run and return the names of the loaded tables. Raise if any table failed."""
    return (
        run_warehouse(warehouse, records, run, models).raise_on_failure().tables(LOADED)
    )


def _read_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {model.name: warehouse.table(model.spec).read() for model in MODELS}


def _read_records_and_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[Delivery]]:
    records = read_delivered_orders(spark, data_dir)
    return ensure_parallelism(records), list_deliveries(records)


def _table_names_df(spark: SparkSession) -> DataFrame:
    """Return one row per table, so that summaries include empty tables."""
    return create_literal_df(
        spark,
        [(model.name, model.spec.layer) for model in MODELS],
        "table_name string, layer string",
    )


def _read_rows_for_counting(
    warehouse: Warehouse, models: Sequence[Model], *columns: str
) -> DataFrame:
    """Union the tables' current rows for counting. Without `columns`, Spark reads only the file footers."""
    tables = {model.name: warehouse.table(model.spec).read() for model in models}
    count_column = lit(1).alias("rows")
    return union_by_name(
        df.select(lit(name).alias("table_name"), count_column, *columns)
        for name, df in tables.items()
    )


def _read_revenue_rows(warehouse: Warehouse, model: Model) -> DataFrame:
    """Return row counts and revenue that sum to the table's totals.

    Ledgers are cumulative, so revenue comes from the last row of each key.
    """
    df = warehouse.table(model.spec).read()
    revenue_column = REVENUE[model.name]
    if model.name in _LEDGER_SEQUENCES:
        key, sort_columns = _LEDGER_SEQUENCES[model.name]
        final_revenue = last_by(revenue_column, by=sort_columns)[revenue_column]
        df = df.groupBy(key).agg(
            count("*").alias("rows"), final_revenue.alias(revenue_column)
        )
    else:
        df = df.withColumn("rows", lit(1))
    return df.select(
        lit(model.name).alias("table_name"),
        "rows",
        col(revenue_column).alias("revenue"),
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all eight tables, run the quality checks, and return each table's row count and total revenue.

    Revenue reconciles with the source for all tables except the campaign ledger, which covers only campaign orders.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    records = read_raw_orders(spark, data_dir)
    run = WarehouseRun(get_last_run_number(warehouse) + 1, full_refresh=True)
    run_concurrently(
        spark,
        lambda: _run_or_raise(warehouse, ensure_parallelism(records), run),
        lambda: report_unreadable_expiry(warehouse, records),
    )
    check_snapshot(warehouse)
    revenue_rows = union_by_name(
        [
            _table_names_df(spark),
            *(_read_revenue_rows(warehouse, model) for model in MODELS),
        ]
    )
    return revenue_rows.groupBy("table_name").agg(
        F.max("layer").alias("layer"),
        sum_counts("rows").alias("row_count"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def warehouse_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery into a new warehouse and return every table's row count and latest date after each run."""
    source, deliveries = _read_records_and_deliveries(spark, data_dir)
    warehouse = Warehouse(spark)
    last_dates = []
    count_dfs = []
    for delivery in (delivery for delivery in deliveries if delivery.records):
        _run_or_raise(warehouse, delivery.so_far(source), WarehouseRun(delivery.run_no))
        for model in MODELS:
            last_dates.append(
                (
                    delivery.load_no,
                    model.name,
                    warehouse.table(model.spec).greatest_date(),
                )
            )
        count_dfs.append(
            _read_rows_for_counting(warehouse, MODELS).withColumn(
                "load_no", lit(delivery.load_no)
            )
        )
    last_dates_df = create_literal_df(
        spark, last_dates, "load_no int, table_name string, last_date date"
    )
    grouped = union_by_name(
        [last_dates_df.withColumn("rows", lit(0)), *count_dfs]
    ).groupBy("load_no", "table_name")
    return grouped.agg(
        F.sum("rows").alias("row_count"), F.max("last_date").alias("last_date")
    )


def warehouse_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash and restart in a new warehouse, and return daily row counts for the four order-level tables.

    The run for the last delivery fails after the customer ledger's files are written but before they are
    committed. The restart skips the two completed tables, so their inclusive watermarks add no further duplicates.
    """

    def fail_on_customer_ledger(spec: TableSpec) -> None:
        if spec == catalog.CUSTOMER_LEDGER.spec:
            raise SimulatedFailure(f"stopped on purpose while writing {spec.name}")

    source, deliveries = _read_records_and_deliveries(spark, data_dir)
    warehouse = Warehouse(spark)
    last_delivery = deliveries[-1]
    _run_or_raise(warehouse, last_delivery.earlier(source), WarehouseRun(1))

    failing_warehouse = Warehouse(
        spark, warehouse.path, before_publishing=fail_on_customer_ledger
    )
    report = run_warehouse(
        failing_warehouse,
        last_delivery.so_far(source),
        WarehouseRun(2),
        _ORDER_LEVEL_MODELS[:3],
    )
    if not all(
        isinstance(report.outcomes[name].error, SimulatedFailure)
        for name in report.tables(FAILED)
    ):
        report.raise_on_failure()

    _run_or_raise(
        warehouse,
        last_delivery.so_far(source),
        WarehouseRun(get_last_run_number(warehouse)),
    )
    table_rows = _read_rows_for_counting(warehouse, _ORDER_LEVEL_MODELS, "order_date")
    return table_rows.groupBy("table_name", "order_date").agg(
        count("*").alias("row_count")
    )


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse incrementally and return monthly fact table totals before and after a full refresh.

    Differences come from late-arriving records that the watermarks dropped and duplicates that they introduced.
    """
    source, deliveries = _read_records_and_deliveries(spark, data_dir)
    warehouse = Warehouse(spark)
    last_delivery = deliveries[-1]
    fact_table = warehouse.table(catalog.ORDERS_FACT.spec)
    for delivery in deliveries:
        _run_or_raise(warehouse, delivery.so_far(source), WarehouseRun(delivery.run_no))
    before = fact_table.read().select(
        "order_date", lit(1).alias("rows_before"), col("order_total").alias("before")
    )

    _run_or_raise(
        warehouse,
        last_delivery.so_far(source),
        WarehouseRun(last_delivery.run_no + 1, full_refresh=True),
    )
    after = fact_table.read().select(
        "order_date", lit(1).alias("rows_after"), col("order_total").alias("after")
    )
    by_month = union_by_name([before, after]).groupBy(order_month().alias("month"))
    return by_month.agg(
        count("rows_before").alias("rows_before"),
        count("rows_after").alias("rows_after"),
        total("before").alias("revenue_before"),
        total("after").alias("revenue_after"),
    )


def warehouse_layer_run(
    spark: SparkSession, data_dir: str, layer: str = catalog.STAGING
) -> DataFrame:
    """Build a new warehouse without the last delivery, rebuild one layer with it, and return row counts per table."""
    layer_models = get_models_by_layer(layer)
    source, deliveries = _read_records_and_deliveries(spark, data_dir)
    warehouse = Warehouse(spark)
    last_delivery = deliveries[-1]
    _run_or_raise(warehouse, last_delivery.earlier(source), WarehouseRun(1))
    rebuilt_tables = _run_or_raise(
        warehouse,
        last_delivery.so_far(source),
        WarehouseRun(2, full_refresh=True),
        layer_models,
    )
    table_rows = union_by_name(
        [_table_names_df(spark), _read_rows_for_counting(warehouse, MODELS)]
    )
    return table_rows.groupBy("table_name").agg(
        F.max("layer").alias("layer"),
        col("table_name").isin(rebuilt_tables).alias("rebuilt"),
        sum_counts("rows").alias("row_count"),
    )


def warehouse_from_text(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all eight tables from the untyped text source and run the quality checks.

    Return monthly metrics for each table, including the quarantine table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    records = ensure_parallelism(read_untyped_orders(spark, data_dir))
    run = WarehouseRun(get_last_run_number(warehouse) + 1, full_refresh=True)
    run_concurrently(
        spark,
        lambda: _run_or_raise(
            warehouse, records, run, adapt_models_for_text_source(MODELS)
        ),
        lambda: quarantine_invalid_records(warehouse, records),
    )
    check_snapshot(warehouse)
    return monthly_figures(
        _read_tables(warehouse)
        | {"quarantine": warehouse.table(REJECTED_RECORDS).read()}
    )


def warehouse_layout_change(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all eight tables, load a delivery with a new schema, and return monthly metrics and column presence flags.

    The cleaned and fact tables evolve to the new schema and keep their existing rows. Other schemas are unchanged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    readers = (read_raw_orders, read_second_layout)
    for run_no, records in enumerate(
        [reader(spark, data_dir) for reader in readers], start=1
    ):
        _run_or_raise(warehouse, ensure_parallelism(records), WarehouseRun(run_no))
    tables = _read_tables(warehouse)
    column_flags = {
        f"has_{column}": col("table_name").isin(
            [name for name, df in tables.items() if column in df.columns]
        )
        for column in ("cuisine", "channel")
    }
    return (
        monthly_figures(tables, by=["channel"])
        .drop("new_customers", "high_value")
        .withColumns(column_flags)
    )
