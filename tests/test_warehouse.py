from __future__ import annotations

import datetime
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse import sql
from tallyhouse.models import catalog
from tallyhouse.models.catalog import MODELS
from tallyhouse.models.orders import clean_orders
from tallyhouse.plans import by_mark, tables
from tallyhouse.plans.loading import AUDIT_COLUMNS, WarehouseRun, load_table
from tallyhouse.plans.runs import (
    ALREADY_LOADED,
    FAILED,
    LOADED,
    SKIPPED,
    RunFailed,
    run_warehouse,
)
from tallyhouse.plans.warehouse import (
    warehouse_build,
    warehouse_incremental_runs,
    warehouse_layer_run,
)
from tallyhouse.quality.checks import check_snapshot, check_table
from tallyhouse.sources.readers import read_raw_orders
from tallyhouse.sources.schema import DELIVERED_SCHEMA, SchemaMismatch
from tallyhouse.storage import TableSpec, Warehouse
from tests.comparison import connect, describe_differences
from tests.samples import day, create_df, odd_orders, order, collect_sorted, write_table


def get_max_date(rows: list[dict]) -> datetime.date | None:
    return max((row["date"] for row in rows if row["date"]), default=None)


def compute_expected_runs(records: list[dict]) -> list[tuple]:
    """Compute the expected row counts and watermarks of all eight tables after each load, in plain Python."""
    rows_by_table: dict[str, list[dict]] = {}

    def filter_by_watermark(
        name: str, rows: list[dict], inclusive: bool = False
    ) -> list[dict]:
        if name not in rows_by_table:
            return rows
        watermark = get_max_date(rows_by_table[name]) or (
            day("1900-01-01") if inclusive else datetime.date.max
        )
        return [
            row
            for row in rows
            if row["date"]
            and (row["date"] > watermark or inclusive and row["date"] == watermark)
        ]

    def write_rows(name: str, rows: list[dict], key: str | None = None) -> list[dict]:
        upsert_keys = {row[key] for row in rows} - {None} if key else set()
        rows_by_table[name] = [
            row
            for row in rows_by_table.get(name, [])
            if not key or row[key] not in upsert_keys
        ] + rows
        return rows_by_table[name]

    expected_runs = []
    for load_no in sorted({record["load_no"] for record in records}):
        source_rows = [record for record in records if record["load_no"] <= load_no]
        clean = write_rows(
            "orders_clean",
            filter_by_watermark("orders_clean", source_rows, inclusive=True),
        )
        facts = write_rows(
            "orders_fact", filter_by_watermark("orders_fact", clean, inclusive=True)
        )
        ledger = write_rows(
            "customer_ledger", filter_by_watermark("customer_ledger", clean)
        )
        write_rows("partner_ledger", filter_by_watermark("partner_ledger", clean))
        promo_days = {
            (row["promo_name"], row["date"])
            for row in filter_by_watermark("campaign_ledger", clean)
        }
        write_rows(
            "campaign_ledger",
            [
                {"date": date}
                for name, date in promo_days
                if name not in (None, "NO PROMO")
            ],
        )
        sorted_ledger = sorted(
            filter_by_watermark("customer_snapshot", ledger),
            key=lambda row: row["date"] or datetime.date.max,
        )
        latest_by_customer = {row["customer_id"]: row for row in sorted_ledger}
        snapshot = write_rows(
            "customer_snapshot", list(latest_by_customer.values()), "customer_id"
        )
        write_rows(
            "customer_tiers",
            filter_by_watermark("customer_tiers", snapshot),
            "customer_id",
        )
        months = {row["date"] and row["date"].replace(day=1) for row in facts}
        if "growth_monthly" in rows_by_table:
            min_month = min(
                (row["date"] for row in rows_by_table["growth_monthly"] if row["date"]),
                default=datetime.date.max,
            )
            months = {month for month in months if month and month >= min_month}
        write_rows("growth_monthly", [{"date": month} for month in months], "date")
        expected_runs += [
            (load_no, name, len(rows), get_max_date(rows))
            for name, rows in rows_by_table.items()
        ]
    return sorted(expected_runs)


def undated_first_load() -> list[dict]:
    return [order(None, promo_name="A"), order("2024-01-01", load_no=2, promo_name="A")]


@pytest.mark.parametrize("make_records", [odd_orders, undated_first_load])
def test_incremental_runs_match_reference_implementation(spark, source, make_records):
    records = make_records()
    assert collect_sorted(
        warehouse_incremental_runs(spark, source(records))
    ) == compute_expected_runs(records)


def test_append_duplicates_rows_at_unchanged_watermark(spark, source):
    data_dir = source(
        [order("2024-01-09"), order("2024-01-10"), order("2023-05-05", load_no=2)]
    )
    counts_df = (
        by_mark.orders_fact_append(spark, data_dir).groupBy("order_date").count()
    )
    assert collect_sorted(counts_df) == [(day("2024-01-09"), 1), (day("2024-01-10"), 6)]


def test_snapshot_with_lagging_watermark_reprocesses_ledger_rows(spark, source):
    first_load = [order("2024-01-09"), order(None), order("2024-01-01", customer_id=3)]
    data_dir = source([*first_load, order("2024-02-01", customer_id=2, load_no=2)])
    merged = collect_sorted(
        by_mark.customer_snapshot_merge(spark, data_dir),
        "customer_id",
        "run_no",
        "total_orders",
    )
    assert merged == [(1, 2, 1), (2, 2, 1), (3, 1, 1)]


def test_each_run_uses_one_audit_timestamp_and_preserves_existing_files(
    spark, warehouse
):
    orders_df = create_df(spark, [order(), order()])
    table = load_table(warehouse, catalog.ORDERS_CLEAN, orders_df, WarehouseRun(1))
    first_run_files = set(table.read().inputFiles())
    load_table(warehouse, catalog.ORDERS_CLEAN, orders_df, WarehouseRun(2))
    assert collect_sorted(
        table.read().groupBy("run_no", "created_at").count(), "run_no", "count"
    ) == [(1, 2), (2, 2)]
    assert first_run_files < set(table.read().inputFiles())


def test_table_failure_skips_only_dependents_and_restart_loads_remaining_tables(
    spark, warehouse
):
    def fail(_):
        raise ValueError("made to fail")

    orders_df = create_df(spark, [order(promo_name="A")])
    models = [
        replace(model, build=fail) if model is catalog.CUSTOMER_LEDGER else model
        for model in MODELS
    ]
    report = run_warehouse(warehouse, orders_df, WarehouseRun(1), models)
    assert report.tables(FAILED) == ["customer_ledger"]
    assert report.tables(SKIPPED) == ["customer_snapshot", "customer_tiers"]
    with pytest.raises(RunFailed):
        report.raise_on_failure()

    restart_report = run_warehouse(warehouse, orders_df, WarehouseRun(1))
    assert restart_report.tables(LOADED) == report.tables(FAILED, SKIPPED)
    assert restart_report.tables(ALREADY_LOADED) == report.tables(LOADED)
    assert [warehouse.table(model.spec).read().count() for model in MODELS] == [1] * 8


def test_task_retries_do_not_lose_or_duplicate_rows(spark, odd_dir, warehouse):
    failure_marker_dir = Path(warehouse.path).parent

    @udf("bigint", useArrow=False)
    def fail_on_first_attempt(index_id: int) -> int:
        task_context = TaskContext.get()
        if index_id % 50 == 0 and task_context.attemptNumber() == 0:
            (failure_marker_dir / f"death-{task_context.taskAttemptId()}").touch()
            raise OSError("made to fail")
        return index_id

    orders_df = read_raw_orders(spark, odd_dir).withColumn(
        "index_id", fail_on_first_attempt("index_id")
    )
    for model, input_df in (
        (catalog.ORDERS_CLEAN, orders_df),
        (catalog.CUSTOMER_LEDGER, clean_orders(orders_df)),
    ):
        stored_df = load_table(warehouse, model, input_df, WarehouseRun()).read()
        assert stored_df.select("created_at").distinct().count() == 1
        assert (
            describe_differences(
                connect(odd_dir),
                stored_df.drop(*AUDIT_COLUMNS),
                sql.statement(model.name),
            )
            == ""
        )
    assert len(list(failure_marker_dir.glob("death-*"))) >= 3


@pytest.mark.parametrize("replacement", [[], [StructField("gmv", StringType())]])
def test_missing_or_mistyped_source_column_fails_before_writing(
    spark, tmp_path, replacement
):
    schema = StructType(
        [column for column in DELIVERED_SCHEMA if column.name != "gmv"] + replacement
    )
    data_dir = write_table(tmp_path, "raw_orders", [order(gmv=None)], schema)
    with pytest.raises(SchemaMismatch, match="gmv"):
        warehouse_build(spark, data_dir, str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_unknown_layer_is_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match="unknown layer"):
        warehouse_layer_run(spark, odd_dir, "stageing")


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    warehouse_build(spark, odd_dir, warehouse.path)
    return warehouse


class TestBuiltWarehouse:
    def test_tables_are_stored_in_their_layer_directories(self, built):
        assert all(
            Path(built.path, model.spec.layer, model.name).is_dir() for model in MODELS
        )

    @pytest.mark.parametrize(
        "model",
        [catalog.CUSTOMER_LEDGER, catalog.PARTNER_LEDGER, catalog.CAMPAIGN_LEDGER],
    )
    def test_ledger_files_are_sorted(self, built, model):
        for path in Path(built.table(model.spec).path).rglob("*.parquet"):
            rows = [
                tuple(row.values())
                for row in pq.read_table(
                    path, columns=list(model.spec.sort_by)
                ).to_pylist()
            ]
            keys = [
                [(value is not None, value) for value in row[:-1]]
                + [row[-1] or datetime.date.max]
                for row in rows
            ]
            assert keys == sorted(keys)

    def test_snapshot_has_description_and_column_comments(self, built):
        table = built.table(catalog.CUSTOMER_SNAPSHOT.spec)
        assert table.description() and all(
            column.metadata["comment"] for column in table.read().schema
        )

    def test_unparseable_expiry_dates_are_reported(self, built):
        assert ("2023-02-30",) in collect_sorted(
            built.table(tables.UNREADABLE_EXPIRY).read(), "expiry_text"
        )

    def test_quality_checks_report_failing_rows_without_modifying_table(self, built):
        report = check_snapshot(built)
        failure_counts_df = report.offending_rows.groupBy(
            "check_name", "column_name"
        ).count()
        assert not report.passed and report.results.count() == 10
        assert collect_sorted(failure_counts_df) == collect_sorted(
            report.results.filter("not passed").drop("passed")
        )
        assert built.table(catalog.CUSTOMER_SNAPSHOT.spec).version() == 1


def test_uniqueness_check_counts_duplicate_values_and_ignores_nulls(spark, warehouse):
    spec = TableSpec("layer", "customers", "Customers, some of them repeated.")
    warehouse.store(
        spec,
        create_df(spark, [order(customer_id=key) for key in (1, 1, 1, 2, None, None)]),
    )
    report = check_table(
        warehouse, spec, unique=["customer_id", "index_id"], not_null=[]
    )
    assert collect_sorted(report.results, "column_name", "failures") == [
        ("customer_id", 1),
        ("index_id", 0),
    ]
    assert report.offending_rows.count() == 3
