"""The two order-level tables: cleaned orders and the narrow fact table. Neither needs a shuffle."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, when

from tallyhouse.functions.orders import (
    NO_EXPIRY,
    discount_percentage,
    has_customer_and_date,
    partner_id,
)
from tallyhouse.functions.parsing import parse_date_strict
from tallyhouse.operators.keyed import first_per_key
from tallyhouse.sources.readers import read_raw_orders

ORDER_TOTAL_TYPE = "decimal(18,2)"

COLUMN_RENAMES = {
    "date": "order_date",
    "promo_name": "campaign_name",
    "gmv": "order_total",
    "cashback_remaining_snapshot": "cashback_remaining",
}

CLEAN_COLUMNS = (
    "index_id",
    "order_id",
    "order_date",
    "customer_id",
    "zone",
    "cuisine",
    "store_name",
    "branch_name",
    "partner_id",
    "promo_id",
    "campaign_name",
    "cashback_expiration_date",
    "order_total",
    "cashback_gained",
    "cashback_remaining",
    "cashback_redeemed",
    "discount",
    "discount_percentage",
    "platform_commission",
    "platform_discount_share",
    "merchant_discount_share",
    "platform_cashback_share",
    "merchant_cashback_share",
)

FACT_COLUMNS = (
    "order_id",
    "order_date",
    "order_total",
    "customer_id",
    "partner_id",
    "zone",
    "cuisine",
    "campaign_name",
    "discount",
    "discount_percentage",
    "cashback_gained",
    "cashback_remaining",
    "cashback_redeemed",
    "platform_commission",
    "platform_discount_share",
    "merchant_discount_share",
    "platform_cashback_share",
    "merchant_cashback_share",
)

# Audit columns added by the loaders rather than read from the source.
LOAD_METADATA_COLUMNS = ("load_no", "run_no", "created_at", "revised_at", "action")


def to_clean_schema(
    records: DataFrame, derived_columns: dict[str, Column]
) -> DataFrame:
    """Rename the source columns, add `derived_columns` and the partner id, and apply the published column order.

    The output follows the schema of `records`: missing columns are omitted, and extra
    columns, such as `load_no` or `channel`, come last.
    """
    new_columns = {
        COLUMN_RENAMES[name]: col(name)
        for name in records.columns
        if name in COLUMN_RENAMES
    }
    new_columns |= {**derived_columns, "partner_id": partner_id()}
    columns = {name: name for name in records.columns if name not in COLUMN_RENAMES}
    columns |= {name: expr.alias(name) for name, expr in new_columns.items()}
    ordered_names = [name for name in CLEAN_COLUMNS if name in columns]
    ordered_names += [name for name in columns if name not in CLEAN_COLUMNS]
    return records.select(*(columns[name] for name in ordered_names))


def clean_orders(records: DataFrame) -> DataFrame:
    """Return one cleaned order per source record, without filtering, deduplicating or normalizing text."""
    derived_columns = {
        "order_total": col("gmv").cast(ORDER_TOTAL_TYPE),
        "cashback_expiration_date": parse_date_strict(col("cashback_expiration_date")),
        "discount_percentage": discount_percentage(col("discount"), col("gmv")),
    }
    return to_clean_schema(records, derived_columns)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the source orders. Spark prunes any source or derived columns that a job doesn't use."""
    return clean_orders(read_raw_orders(spark, data_dir))


def read_customer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned orders that have both a customer and a date."""
    return read_orders(spark, data_dir).filter(has_customer_and_date())


def order_facts(orders: DataFrame) -> DataFrame:
    """Select the fact columns present in the cleaned orders, plus any extra columns other than load metadata."""
    extra_columns = (
        name
        for name in orders.columns
        if name not in (*CLEAN_COLUMNS, *LOAD_METADATA_COLUMNS)
    )
    return orders.select(
        *(name for name in FACT_COLUMNS if name in orders.columns), *extra_columns
    )


def get_last_order_date(orders: DataFrame) -> datetime.date | None:
    return orders.agg(F.max("order_date")).first()[0]


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep the latest record for each order id. Records with a null order id can't be matched, so all are kept."""
    fallback_key = when(isnull("order_id"), col("index_id"))
    return first_per_key(orders, ["order_id", fallback_key], [desc("index_id")])


def unreadable_expiry_texts(records: DataFrame) -> DataFrame:
    """Return the expiry strings, other than 'none', that fail to parse as dates, with their record counts."""
    expiry_text = col("cashback_expiration_date")
    grouped = records.filter(expiry_text != NO_EXPIRY).groupBy(
        expiry_text.alias("expiry_text")
    )
    counts = grouped.agg(
        count("*").alias("records"), F.min("index_id").alias("first_index_id")
    )
    return counts.filter(parse_date_strict(col("expiry_text")).isNull())
