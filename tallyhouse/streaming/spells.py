"""Sessionize each customer's orders into spells: periods of activity separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, isnotnull

from tallyhouse.functions.money import sum_counts, total
from tallyhouse.functions.ordering import first_by
from tallyhouse.functions.orders import has_customer_and_date
from tallyhouse.loads.load import CARRIED, LoadBatch, keys_of
from tallyhouse.operators.keyed import union_by_name, null_safe_semi_join
from tallyhouse.storage import TableSpec, Warehouse

SPELLS = TableSpec(CARRIED, "customer_spells", "Each customer's stretches of activity.")

MAX_GAP_DAYS = 30

_FIRST_ORDER_COLUMNS = ("spell_start", "opening_order_id", "opening_index_id")


def _aggregate_spells(spells_df: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate spells into one row per customer and `group_columns`."""
    aggregated_df = spells_df.groupBy("customer_id", *group_columns).agg(
        first_by(
            *_FIRST_ORDER_COLUMNS, "opening_campaign", by=_FIRST_ORDER_COLUMNS
        ).alias("opening"),
        F.max("spell_end").alias("last_day"),
        sum_counts("total_orders").alias("total_orders"),
        total("revenue").alias("revenue"),
    )
    return aggregated_df.select(
        "customer_id",
        "opening.*",
        col("last_day").alias("spell_end"),
        "total_orders",
        "revenue",
    )


def _merge_adjacent_spells(spells_df: DataFrame) -> DataFrame:
    """Merge each customer's spells that overlap or are at most `MAX_GAP_DAYS` apart."""
    window = Window.partitionBy("customer_id").orderBy(
        "spell_start", "opening_index_id"
    )
    max_previous_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spells_df = spells_df.withColumn(
        "after_pause", datediff("spell_start", max_previous_end) > MAX_GAP_DAYS
    )
    return _aggregate_spells(
        spells_df.withColumn("spell_no", count_if("after_pause").over(window)),
        "spell_no",
    )


def extend_spells(warehouse: Warehouse, load: LoadBatch) -> None:
    """Recompute spells for the customers in the batch. A late order can extend a spell or merge two.

    Orders are pre-aggregated by customer and day, so the window size is bounded by days rather than orders.
    """
    table = warehouse.table(SPELLS)
    order_spells_df = load.orders.filter(has_customer_and_date()).select(
        "customer_id",
        col("order_date").alias("spell_start"),
        col("order_date").alias("spell_end"),
        col("order_id").alias("opening_order_id"),
        col("index_id").alias("opening_index_id"),
        col("campaign_name").alias("opening_campaign"),
        isnotnull("order_id").cast("bigint").alias("total_orders"),
        col("order_total").alias("revenue"),
    )
    daily_spells_df = _aggregate_spells(order_spells_df, "spell_start")
    if not table.exists():
        table.overwrite(_merge_adjacent_spells(daily_spells_df), load.run)
        return
    with keys_of(order_spells_df, "customer_id") as keys_df:
        table.restate(
            keys_df,
            _merge_adjacent_spells(
                union_by_name(
                    [daily_spells_df, null_safe_semi_join(table.read(), keys_df)]
                )
            ),
            load.run,
        )
