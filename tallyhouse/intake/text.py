"""Cast source records whose dates and amounts all arrive as strings.

Nulls are preserved and surrounding spaces are trimmed. Dates are YYYY-MM-DD, with an optional time
that is dropped. Amounts are plain decimal numbers, rounded to cents with ties away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    substring_index,
    trim,
    when,
)

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.orders import NO_EXPIRY, discount_percentage
from tallyhouse.functions.parsing import (
    AMOUNT_PATTERN,
    DATE_PATTERN,
    TIME_PATTERN,
    full_match,
)
from tallyhouse.loads.load import QUARANTINE
from tallyhouse.models.catalog import STAGING, Model
from tallyhouse.models.orders import ORDER_TOTAL_TYPE, COLUMN_RENAMES, to_clean_schema
from tallyhouse.sources.readers import read_untyped_orders, ensure_parallelism
from tallyhouse.sources.schema import AMOUNT_COLUMNS, SOURCE_SCHEMA
from tallyhouse.storage import TableSpec, Warehouse

TYPED_ORDERS = TableSpec(
    STAGING,
    "orders_typed",
    "The records of a text delivery that convert.",
    "order_date",
)
REJECTED_RECORDS = TableSpec(
    QUARANTINE, "untypable_records", "The other records of that delivery, unchanged."
)
REJECTED_FIELDS = TableSpec(
    QUARANTINE, "untypable_fields", "Every field that doesn't convert, and why."
)

_EXPIRY = "cashback_expiration_date"
_DATE_COLUMNS = ("date", _EXPIRY)
_CAST_COLUMNS = (*_DATE_COLUMNS, *AMOUNT_COLUMNS)


def _has_valid_format(name: str) -> Column:
    return full_match(
        trim(name),
        (
            f"{DATE_PATTERN}( {TIME_PATTERN})?"
            if name in _DATE_COLUMNS
            else AMOUNT_PATTERN
        ),
    )


def _cast_field(name: str) -> Column:
    """Cast a well-formed field to its target type. Return null for nonexistent dates and amounts that overflow."""
    if name in _DATE_COLUMNS:
        # Failed casts throw internally, which is too slow for a value as common as the no-expiry sentinel.
        return when(
            trim(name) != NO_EXPIRY,
            substring_index(trim(name), " ", 1).try_cast("date"),
        )
    return trim(name).try_cast(
        ORDER_TOTAL_TYPE if name == "gmv" else SOURCE_SCHEMA[name].dataType
    )


def _cast_fails(name: str) -> Column:
    has_value = (
        isnotnull(name) & (trim(name) != NO_EXPIRY)
        if name == _EXPIRY
        else isnotnull(name)
    )
    return has_value & ~(_has_valid_format(name) & _cast_field(name).isNotNull())


def _failure_reason(name: str) -> Column:
    """Return the reason code for a field that fails to cast."""
    when_empty = when(trim(name) == "", "empty")
    if name in _DATE_COLUMNS:
        return when_empty.otherwise("bad_date")
    return when_empty.when(_has_valid_format(name), "overflow").otherwise("bad_number")


def _any_cast_fails() -> Column:
    return greatest(*(_cast_fails(name) for name in _CAST_COLUMNS))


def typed_orders(records: DataFrame) -> DataFrame:
    """Convert records with no cast failures to cleaned orders. The discount percentage uses unrounded amounts."""
    unrounded = {name: trim(name).try_cast("double") for name in ("discount", "gmv")}
    typed_cols = {
        COLUMN_RENAMES.get(name, name): _cast_field(name) for name in _CAST_COLUMNS
    }
    typed_cols["discount_percentage"] = discount_percentage(
        unrounded["discount"], unrounded["gmv"]
    )
    return to_clean_schema(records.filter(~_any_cast_fails()), typed_cols)


def find_cast_failures(records: DataFrame) -> DataFrame:
    """Return one row for each field that fails to cast."""

    def build_failure_struct(name: str) -> Column:
        details = (
            lit(name).alias("column_name"),
            col(name).alias("raw_value"),
            _failure_reason(name).alias("reason"),
        )
        return when(_cast_fails(name), struct(*details))

    failures = records.select(
        "index_id", inline(array(*map(build_failure_struct, _CAST_COLUMNS)))
    )
    return failures.filter(isnotnull("reason"))


def quarantine_invalid_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Overwrite the quarantine table with the raw records that `typed_orders` filters out."""
    warehouse.table(REJECTED_RECORDS).overwrite(records.filter(_any_cast_fails()))


def adapt_models_for_text_source(models: Sequence[Model]) -> list[Model]:
    """Adapt models to a text source by building those with no upstream model using `typed_orders`."""
    return [
        model if model.upstream else replace(model, build=typed_orders)
        for model in models
    ]


def orders_text_cast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cast valid text records and quarantine the rest. Both use the same predicate, so no record is lost."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = ensure_parallelism(read_untyped_orders(spark, data_dir))
    valid_orders, _ = run_concurrently(
        spark,
        lambda: warehouse.store(TYPED_ORDERS, typed_orders(records)),
        lambda: quarantine_invalid_records(warehouse, records),
    )
    return valid_orders


def orders_text_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return every field in the text source that fails to cast, with the failure reason."""
    records = ensure_parallelism(read_untyped_orders(spark, data_dir))
    return Warehouse(spark, warehouse_dir).store(
        REJECTED_FIELDS, find_cast_failures(records)
    )
