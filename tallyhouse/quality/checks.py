"""Read-only uniqueness and not-null checks on a stored table. All checks run even if some fail."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.money import sum_counts
from tallyhouse.models.catalog import CUSTOMER_SNAPSHOT
from tallyhouse.models.customers import LIFETIME_TOTALS
from tallyhouse.operators.keyed import (
    find_duplicate_keys,
    union_by_name,
    null_safe_semi_join,
)
from tallyhouse.sources.constants import create_literal_df
from tallyhouse.storage import TableSpec, Warehouse

QUALITY = "quality"
UNIQUE, NOT_NULL = "unique", "not_null"

SNAPSHOT_UNIQUE = ("customer_id",)
SNAPSHOT_NOT_NULL = (
    "customer_id",
    *LIFETIME_TOTALS,
    "total_orders",
    "last_order_date",
    "last_order_id",
)


@dataclass(frozen=True)
class CheckReport:
    """Check outcomes. `results` has one row per check; `offending_rows` lists each row once per check it fails."""

    results: DataFrame
    offending_rows: DataFrame

    @property
    def passed(self) -> bool:
        return self.results.filter(~col("passed")).isEmpty()


def _rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per not-null violation, checking all columns in a single scan."""
    null_columns = array_compact(array(*(when(isnull(name), name) for name in columns)))
    return df.select(
        lit(NOT_NULL).alias("check_name"),
        explode(null_columns).alias("column_name"),
        "*",
    )


def _rows_with_duplicates(df: DataFrame, column: str) -> DataFrame:
    duplicates = null_safe_semi_join(
        df, find_duplicate_keys(df.filter(isnotnull(column)), [column])
    )
    return duplicates.select(
        lit(UNIQUE).alias("check_name"), lit(column).alias("column_name"), "*"
    )


def check_table(
    warehouse: Warehouse,
    spec: TableSpec,
    unique: Sequence[str],
    not_null: Sequence[str],
) -> CheckReport:
    """Run the checks, and store their results and offending rows in the quality layer.

    Uniqueness checks count distinct non-null values that are duplicated; not-null checks count rows.
    """
    df = warehouse.table(spec).read()
    violations = [_rows_with_duplicates(df, column) for column in unique]
    violations += [_rows_with_nulls(df, not_null)] if not_null else []
    offending_rows = warehouse.store(
        TableSpec(QUALITY, f"{spec.name}_failures", "Rows that fail a check."),
        union_by_name(violations),
    )

    check_keys = ["check_name", "column_name"]
    checks = [(UNIQUE, column) for column in unique] + [
        (NOT_NULL, column) for column in not_null
    ]
    failures = [
        offending_rows.filter(col("check_name") == NOT_NULL).select(*check_keys)
    ]
    for column in unique:
        matches_check = (col("check_name") == UNIQUE) & (col("column_name") == column)
        failures.append(
            offending_rows.filter(matches_check)
            .select(*check_keys, column)
            .distinct()
            .select(*check_keys)
        )
    checks_df = create_literal_df(
        warehouse.spark, checks, "check_name string, column_name string"
    )
    by_check = union_by_name(
        [checks_df, union_by_name(failures).withColumn("failures", lit(1))]
    ).groupBy(*check_keys)
    results = by_check.agg(sum_counts("failures").alias("failures")).withColumn(
        "passed", col("failures") == 0
    )
    results_spec = TableSpec(
        QUALITY, f"{spec.name}_checks", "The outcome of every check."
    )
    return CheckReport(warehouse.store(results_spec, results), offending_rows)


def check_snapshot(
    warehouse: Warehouse, spec: TableSpec = CUSTOMER_SNAPSHOT.spec
) -> CheckReport:
    """Run the ten checks that a customer snapshot must pass."""
    return check_table(warehouse, spec, SNAPSHOT_UNIQUE, SNAPSHOT_NOT_NULL)
