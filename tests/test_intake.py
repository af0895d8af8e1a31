"""Tests for casting string-typed orders and ingesting uploads. The malformed lines and values are synthetic."""

from __future__ import annotations

import csv
import re
from decimal import Decimal

import pyarrow.parquet as pq

from tallyhouse.intake import files, text
from tallyhouse.sources.readers import read_untyped_orders
from tallyhouse.sources.schema import (
    AMOUNT_COLUMNS,
    FILE_LINE_SCHEMA,
    ID_COLUMNS,
    SOURCE_SCHEMA,
    UNTYPED_SCHEMA,
)
from tallyhouse.storage import Warehouse
from tests.samples import (
    as_line,
    as_text,
    day,
    create_df,
    odd_orders,
    order,
    collect_sorted,
    write_table,
)


def write_order_files(output_dir, lines: list[str | None]) -> str:
    numbered_lines = enumerate(["header", *lines], start=1)
    rows = [
        {"file_name": "a.csv", "line_no": line_no, "line": line}
        for line_no, line in numbered_lines
    ]
    return write_table(output_dir, "order_files", rows + rows[:3], FILE_LINE_SCHEMA)


def test_records_round_trip_through_csv(spark, tmp_path):
    edge_case_names = [
        '"',
        'a,"b"",',
        ",",
        " padded ",
        "back\\slash",
        "مطعم 🍜",
        'x""' * 3000,
    ]
    records = odd_orders(count=100) + [
        order(store_name=name, gmv="9999999999.99") for name in edge_case_names
    ]
    ingested_df = files.order_files_ingest(
        spark, write_order_files(tmp_path, [as_line(record) for record in records])
    )
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in records
    ]
    assert collect_sorted(ingested_df, *SOURCE_SCHEMA.names) == collect_sorted(
        create_df(spark, expected)
    )


def test_ingest_quarantines_malformed_lines_and_is_idempotent(
    spark, tmp_path, warehouse
):
    def with_field(name: str, field: str) -> str:
        fields = as_line(order()).split(",")
        fields[SOURCE_SCHEMA.names.index(name)] = field
        return ",".join(fields)

    valid_line = as_line(order())
    loaded = [
        valid_line,
        with_field("gmv", '""'),
        with_field("gmv", '"-1.5"'),
        with_field("cashback_expiration_date", "x"),
    ]
    bad_shape = [
        valid_line + ",",
        valid_line[:-1],
        " ",
        *(with_field("zone", field) for field in ('"open', 'a"b', '"a"b', ' "a"')),
    ]
    bad_value = [
        with_field("gmv", field)
        for field in ("1.005", "+1", " 1", "1e3", "1.", "10000000000")
    ]
    bad_value += [
        with_field("order_id", str(2**63)),
        with_field("order_id", "1.0"),
        with_field("date", "2023-02-29"),
    ]
    data_dir = write_order_files(tmp_path, [*loaded, None, "", *bad_shape, *bad_value])
    expected = (
        ["loaded"] * len(loaded)
        + ["bad_shape"] * len(bad_shape)
        + ["bad_value"] * len(bad_value)
    )
    for _ in range(2):
        ingested_df = files.order_files_ingest(spark, data_dir, warehouse.path)
        assert [
            status for _, status in collect_sorted(ingested_df, "line_no", "status")
        ] == expected
    rejected = collect_sorted(
        warehouse.table(files.REJECTED_LINES).read(), "line_no", "line"
    )
    assert [line for _, line in rejected] == bad_shape + bad_value
    assert ingested_df.filter("status != 'loaded' and index_id is not null").isEmpty()


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    warehouse = Warehouse(small_split_session, str(tmp_path / "warehouse"))
    upload_dir = tmp_path / "inbox"
    upload_dir.mkdir()
    for name, last_line_no, line_ending in (
        ("long.csv", 500, "\r\n"),
        ("short.csv", 4, "\n"),
    ):
        lines = [
            "header",
            "",
            *(
                as_line(order(order_id=line_no))
                for line_no in range(3, last_line_no + 1)
            ),
        ]
        (upload_dir / name).write_bytes(line_ending.join(lines).encode())
        files.ingest_folder(warehouse, str(upload_dir))
    actual = collect_sorted(
        warehouse.table(files.UPLOADED_ORDERS).read(), "line_no", "order_id"
    )
    assert actual == [(line_no, line_no) for line_no in sorted([3, 4, *range(3, 501)])]


def brute_force_ingest(line: str) -> tuple:
    def parse_field(column, field):
        if column.name in ID_COLUMNS:
            return int(re.fullmatch("-?[0-9]+", field)[0])
        if column.name in AMOUNT_COLUMNS:
            return Decimal(
                re.fullmatch(
                    rf"-?0*[0-9]{{1,{column.dataType.precision - 2}}}(\.[0-9][0-9]?)?",
                    field,
                )[0]
            )
        return (
            day(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", field)[0])
            if column.name == "date"
            else field
        )

    null_values = [None] * len(SOURCE_SCHEMA)
    try:
        columns_and_fields = list(
            zip(SOURCE_SCHEMA, next(csv.reader([line], strict=True)), strict=True)
        )
    except (csv.Error, ValueError):
        return "bad_shape", *null_values
    try:
        return "loaded", *(
            parse_field(column, field) if field else None
            for column, field in columns_and_fields
        )
    except (TypeError, ValueError):
        return "bad_value", *null_values


def test_sample_upload_parsing_matches_csv_module(spark, data_root):
    lines = {
        tuple(row.values())
        for row in pq.read_table(
            data_root / "sf0.1" / "order_files.parquet"
        ).to_pylist()
    }
    expected = sorted(
        (name, line_no, *brute_force_ingest(line))
        for name, line_no, line in lines
        if line_no > 1 and line
    )
    assert (
        collect_sorted(files.order_files_ingest(spark, str(data_root / "sf0.1")))
        == expected
    )


def test_amounts_round_half_up_and_percentage_uses_unrounded_values(spark):
    values = {
        "gmv": " +0.004 ",
        "discount": "0.001",
        "cashback_gained": "-1.005",
        "date": "2024-03-05 18:40:07",
    }
    typed_df = text.typed_orders(
        create_df(spark, [as_text(order()) | values], UNTYPED_SCHEMA)
    )
    columns = ("order_date", "order_total", "cashback_gained", "discount_percentage")
    assert collect_sorted(typed_df, *columns) == [
        (day("2024-03-05"), 0, Decimal("-1.01"), 25.0)
    ]


def test_typed_and_rejected_records_reconcile_with_source(spark, odd_dir, warehouse):
    typed_df = text.orders_text_cast(spark, odd_dir, warehouse.path)
    unmatched_df = read_untyped_orders(spark, odd_dir).join(
        typed_df, "index_id", "left_anti"
    )
    assert not typed_df.isEmpty() and collect_sorted(
        warehouse.table(text.REJECTED_RECORDS).read()
    ) == collect_sorted(unmatched_df)
