"""Command-line interface. Exits with 0 on success, 1 if a table, source or check fails, and 2 on a usage error."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.intake.files import ingest_folder
from tallyhouse.intake.text import (
    adapt_models_for_text_source,
    quarantine_invalid_records,
)
from tallyhouse.jobs import discover_jobs
from tallyhouse.loads.customers import CUSTOMER_SNAPSHOT as CARRIED_SNAPSHOT
from tallyhouse.loads.everything import carry_all_tables
from tallyhouse.loads.load import load_deliveries
from tallyhouse.models.catalog import (
    LAYERS,
    MODELS,
    Model,
    get_model_and_downstream,
    get_models_by_layer,
)
from tallyhouse.plans.loading import WarehouseRun
from tallyhouse.plans.runs import get_last_run_number, run_warehouse
from tallyhouse.quality.checks import check_snapshot
from tallyhouse.session import build_session
from tallyhouse.sources.readers import (
    read_evolved_orders,
    read_with_schema,
    read_raw_orders,
    read_source_table,
    ensure_parallelism,
)
from tallyhouse.sources.schema import UNTYPED_SCHEMA, SchemaMismatch
from tallyhouse.storage import Table, Warehouse
from tallyhouse.streaming.jobs import STREAMS
from tallyhouse.streaming.stream import BATCH_BYTES

_SOURCE_HELP = "folder that holds raw_orders.parquet"
_WAREHOUSE_HELP = "folder of the stored tables"
_OUTPUT_HELP = (
    "new folder for the result, as Parquet; without it, the first rows are shown"
)


def _write_or_show(df: DataFrame, output_path: str | None) -> int:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()
    return 0


def _selected_models(options: argparse.Namespace) -> Sequence[Model]:
    if options.layer:
        return get_models_by_layer(options.layer)
    if options.start:
        return get_model_and_downstream(options.start)
    return [model for model in MODELS if not options.only or model.name in options.only]


def _cmd_run(options: argparse.Namespace) -> int:
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    models = _selected_models(options)
    if options.source:
        source = read_raw_orders(spark, options.source)
    elif options.changed_source:
        source = read_evolved_orders(spark, options.changed_source)
    elif options.text_source:
        source = read_with_schema(spark, options.text_source, UNTYPED_SCHEMA)
        models = adapt_models_for_text_source(models)
        quarantine_invalid_records(warehouse, source)
    else:
        warehouse.create_views(named_in=options.table)
        source = read_source_table(spark, options.table)
    last_run = get_last_run_number(warehouse)
    run = WarehouseRun(
        last_run if options.resume and last_run else last_run + 1, options.full_refresh
    )
    report = run_warehouse(warehouse, ensure_parallelism(source), run, models)
    for name, outcome in report.outcomes.items():
        print(f"run {run.number}  {name:<20}{outcome.status}")
    return 0 if report.succeeded else 1


def _cmd_ingest(options: argparse.Namespace) -> int:
    ingest_folder(Warehouse(build_session(), options.warehouse), options.uploads)
    return 0


def _cmd_load(options: argparse.Namespace) -> int:
    load_deliveries(
        build_session(), options.source, options.warehouse, carry_all_tables
    )
    return 0


def _cmd_test(options: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session(), options.warehouse)
    report = (
        check_snapshot(warehouse, CARRIED_SNAPSHOT)
        if options.carried
        else check_snapshot(warehouse)
    )
    report.results.orderBy("check_name", "column_name").show(truncate=False)
    return 0 if report.passed else 1


def _cmd_job(options: argparse.Namespace) -> int:
    job = discover_jobs()[options.name]
    job_kwargs = {}
    if options.warehouse:
        if "warehouse_dir" not in inspect.signature(job).parameters:
            options.refuse(
                f"{options.name} keeps no tables between calls; leave out --warehouse"
            )
        job_kwargs["warehouse_dir"] = options.warehouse
    return _write_or_show(
        job(build_session(), options.source, **job_kwargs), options.output
    )


def _cmd_stream(options: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session(), options.warehouse)
    STREAMS[options.name].start(
        warehouse, options.landing, options.every, options.batch_bytes
    ).awaitTermination()
    return 0


def _cmd_sql(options: argparse.Namespace) -> int:
    spark = build_session()
    Warehouse(spark, options.warehouse).create_views(named_in=options.statement)
    return _write_or_show(spark.sql(options.statement), options.output)


def _stored_tables(options: argparse.Namespace) -> list[Table]:
    tables = {
        table.spec.view_name: table
        for table in Warehouse(build_session(), options.warehouse).stored_tables()
    }
    if unknown_names := set(options.names) - set(tables):
        options.refuse(
            f"not stored in {options.warehouse}: {', '.join(sorted(unknown_names))}"
        )
    return [tables[name] for name in options.names or tables]


def _cmd_describe(options: argparse.Namespace) -> int:
    for table in _stored_tables(options):
        date_range = (
            f", {table.least_date()} to {table.greatest_date()}"
            if table.greatest_date()
            else ""
        )
        print(
            f"{table.spec.view_name} (version {table.version()}{date_range}): {table.description()}"
        )
        for column in table.read().schema if options.names else ():
            print(
                f"  {column.name:<34}{column.dataType.simpleString():<15}{column.metadata.get('comment', '')}"
            )
    return 0


def _cmd_compact(options: argparse.Namespace) -> int:
    for table in _stored_tables(options):
        table.compact()
    return 0


def _cmd_unused(options: argparse.Namespace) -> int:
    for table in _stored_tables(options):
        for folder in table.unused_folders():
            print(folder)
    return 0


def _cmd_list(_: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        description="Order, promotion and cashback analytics on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler, refuse=subparser.error)
        if needs_warehouse:
            subparser.add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)
        return subparser

    run = add_command(
        "run",
        _cmd_run,
        "build the eight warehouse tables, or update each by its date mark",
    )
    source = run.add_mutually_exclusive_group(required=True)
    selection = run.add_mutually_exclusive_group()
    table_kwargs = {"choices": [model.name for model in MODELS], "metavar": "TABLE"}
    source.add_argument("--source", help=_SOURCE_HELP)
    source.add_argument(
        "--source-table",
        dest="table",
        help="a table of this warehouse or of a Spark catalog",
    )
    source.add_argument(
        "--text-source",
        help="Parquet file or folder whose dates and amounts are still text",
    )
    source.add_argument(
        "--changed-source", help="Parquet file or folder with added or dropped columns"
    )
    selection.add_argument(
        "--layer", choices=LAYERS, help="only the tables of this layer"
    )
    selection.add_argument(
        "--only", nargs="+", help="only these tables", **table_kwargs
    )
    selection.add_argument(
        "--from",
        dest="start",
        help="only this table and those built from it",
        **table_kwargs,
    )
    run.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild from all records, ignoring the marks",
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="finish the last run; repeat its other options",
    )

    load = add_command(
        "load",
        _cmd_load,
        "take the new deliveries into the carried tables, which stay exact",
    )
    load.add_argument("--source", required=True, help=_SOURCE_HELP)

    stream = add_command(
        "stream",
        _cmd_stream,
        "keep tables current from the Parquet files that land in a folder",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which the files land"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="take a backlog in batches of this size",
    )

    ingest = add_command(
        "ingest",
        _cmd_ingest,
        "land comma-separated order files in source_uploaded_orders",
    )
    ingest.add_argument("--uploads", required=True, help="folder of the files")

    test = add_command("test", _cmd_test, "check the stored customer snapshot")
    test.add_argument(
        "--carried", action="store_true", help="the snapshot that load and stream keep"
    )

    job = add_command(
        "job",
        _cmd_job,
        "run one job and show or write its result",
        needs_warehouse=False,
    )
    job.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the list command"
    )
    job.add_argument("--source", required=True, help=_SOURCE_HELP)
    job.add_argument("--warehouse", help=f"{_WAREHOUSE_HELP}; a new one if left out")
    job.add_argument("--output", help=_OUTPUT_HELP)
    add_command("list", _cmd_list, "list the jobs", needs_warehouse=False)

    sql = add_command(
        "sql", _cmd_sql, "query the stored tables, each named <layer>_<table>"
    )
    sql.add_argument("statement")
    sql.add_argument("--output", help=_OUTPUT_HELP)

    for maintenance in (
        add_command(
            "describe",
            _cmd_describe,
            "list the stored tables, or the columns of the named ones",
        ),
        add_command(
            "compact", _cmd_compact, "rewrite tables in few, evenly sized files"
        ),
        add_command(
            "unused",
            _cmd_unused,
            "list the data folders that are no longer needed; nothing is deleted",
        ),
    ):
        maintenance.add_argument(
            "names",
            nargs="*",
            metavar="table",
            help="such as staging_orders_clean; all if left out",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (FileNotFoundError, SchemaMismatch) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
