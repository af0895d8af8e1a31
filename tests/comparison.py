"""Compare a Spark DataFrame with the result of a reference SQL query in DuckDB."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SOURCE_TABLES = (
    "raw_orders",
    "order_revisions",
    "raw_orders_v2",
    "raw_orders_text",
    "order_files",
    "trial_orders",
    "campaign_trials",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table found in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _normalize_type(type_name: object) -> str:
    """Strip integer width, decimal precision and time zone, which differ between the engines. Keep decimal scale."""
    return (
        re.sub(r"^\w*INT(EGER)?$|(?<=DECIMAL\()\d+| WITH TIME ZONE", "", str(type_name))
        or "INTEGER"
    )


def describe_differences(
    connection: duckdb.DuckDBPyConnection, actual_df: DataFrame, expected_sql: str
) -> str:
    """Describe column, type or row mismatches, or return '' if none. Row order and rounding of doubles are ignored."""
    connection.register("actual", actual_df.toArrow())
    connection.sql(f"CREATE OR REPLACE TEMP TABLE expected AS {expected_sql}")
    expected_columns = connection.sql("SELECT * FROM expected").columns
    if list(expected_columns) != actual_df.columns:
        return f"columns {actual_df.columns}, expected {expected_columns}"

    column_types = zip(
        expected_columns,
        *(connection.sql(f"FROM {table}").types for table in ("actual", "expected")),
    )
    type_mismatches = [
        f"{name} is {actual}, not {expected}"
        for name, actual, expected in column_types
        if _normalize_type(actual) != _normalize_type(expected)
    ]
    if type_mismatches:
        return "; ".join(type_mismatches)

    exact_columns = [
        f'"{name}"' for name, dtype in actual_df.dtypes if dtype != "double"
    ]
    double_columns = [
        f'"{name}"' for name, dtype in actual_df.dtypes if dtype == "double"
    ]
    numbered_sql = f"SELECT *, row_number() OVER (ORDER BY {', '.join(exact_columns + double_columns)}) AS _place FROM"
    mismatch_conditions = [
        f"a.{name} IS DISTINCT FROM e.{name}" for name in [*exact_columns, "_place"]
    ]
    mismatch_conditions += [
        f"coalesce(abs(a.{name} - e.{name}) > 1e-9 * (1 + abs(e.{name})), a.{name} IS DISTINCT FROM e.{name})"
        for name in double_columns
    ]
    row_mismatches = connection.sql(
        f"SELECT a::VARCHAR, e::VARCHAR FROM ({numbered_sql} actual) a FULL JOIN ({numbered_sql} expected) e"
        f" ON a._place = e._place WHERE {' OR '.join(mismatch_conditions)} ORDER BY coalesce(a._place, e._place) LIMIT 2"
    ).fetchall()
    return "".join(
        f"\n  actual   {actual}\n  expected {expected}"
        for actual, expected in row_mismatches
    )
