from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse import cli
from tallyhouse.models import catalog
from tests.samples import as_line, create_df, order, collect_sorted


def test_cli_run_resume_full_refresh_and_test(
    spark, source, warehouse, tmp_path, capsys
):
    amounts = dict.fromkeys(
        ("cashback_gained", "cashback_redeemed", "discount", "platform_commission"), 1
    )
    data_dir = source([order(**amounts)])
    run_args = ["run", "--source", data_dir, "--warehouse", warehouse.path]

    def count_clean_orders() -> int:
        return warehouse.table(catalog.ORDERS_CLEAN.spec).read().count()

    assert (cli.main(run_args), count_clean_orders()) == (0, 1)
    assert (cli.main([*run_args, "--resume"]), count_clean_orders()) == (0, 1)
    assert (cli.main([*run_args, "--layer", "staging"]), count_clean_orders()) == (0, 2)
    assert (
        cli.main([*run_args, "--layer", "staging", "--full-refresh"]),
        count_clean_orders(),
    ) == (0, 1)
    assert warehouse.table(catalog.CUSTOMER_TIERS.spec).version() == 1
    assert cli.main(["test", "--warehouse", warehouse.path]) == 0

    assert (
        cli.main(
            [
                "job",
                "cohort_retention",
                "--source",
                data_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).agg(F.sum("cohort_size")).first()[0]
        == 1
    )
    assert cli.main(["list"]) == 0 and "cashback_wallet" in capsys.readouterr().out


def test_cli_builds_queries_and_compacts_selected_tables_from_source_table(
    spark, warehouse, tmp_path, capsys
):
    create_df(spark, [order(gmv=4), order(gmv=5)]).createOrReplaceTempView(
        "incoming_orders"
    )
    warehouse_args = ["--warehouse", warehouse.path]
    output_dir = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "run",
                *warehouse_args,
                "--source-table",
                "incoming_orders",
                "--only",
                "orders_fact",
                "orders_clean",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "sql",
                "SELECT sum(order_total) FROM staging_orders_fact",
                *warehouse_args,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(output_dir)) == [(9,)]

    def run_cli(*args: str) -> list[str]:
        capsys.readouterr()
        assert cli.main([*args, *warehouse_args]) == 0
        return capsys.readouterr().out.splitlines()

    assert [line.split()[0] for line in run_cli("describe")] == [
        "staging_orders_clean",
        "staging_orders_fact",
    ]
    assert any(
        "decimal(18,2)" in line for line in run_cli("describe", "staging_orders_fact")
    )
    for expected_unused_dirs in (0, 1):
        run_cli("compact", "staging_orders_fact")
        assert len(run_cli("unused")) == expected_unused_dirs
    with pytest.raises(SystemExit):
        cli.main(["describe", "staging_customer_ledger", *warehouse_args])


def test_model_selection_includes_downstream_models():
    selected = catalog.get_model_and_downstream("customer_ledger")
    assert selected == (
        catalog.CUSTOMER_LEDGER,
        catalog.CUSTOMER_SNAPSHOT,
        catalog.CUSTOMER_TIERS,
    )
    assert catalog.get_model_and_downstream("orders_clean") == catalog.MODELS


def test_cli_runs_on_ingested_files_and_reports_missing_table(
    warehouse, tmp_path, capsys
):
    upload_dir = tmp_path / "inbox"
    warehouse_args = ["--warehouse", warehouse.path]
    upload_dir.mkdir()
    (upload_dir / "a.csv").write_text(
        "\n".join(["header", as_line(order(gmv=4)), "cut,off"])
    )
    assert cli.main(["ingest", "--uploads", str(upload_dir), *warehouse_args]) == 0
    assert (
        cli.main(
            [
                "run",
                "--source-table",
                "source_uploaded_orders",
                "--only",
                "orders_clean",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert collect_sorted(
        warehouse.table(catalog.ORDERS_CLEAN.spec).read(), "order_total"
    ) == [(4,)]
    assert (
        cli.main(["test", "--carried", *warehouse_args]) == 1
        and "carried.customer_snapshot" in capsys.readouterr().err
    )
