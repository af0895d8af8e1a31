"""Cashback expiry, balance and liability reports, computed from deduplicated orders as of the last order date."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    trunc,
    unix_date,
    when,
)

from tallyhouse.functions.money import TOTAL_TYPE, from_cents, to_cents, sum_or_zero
from tallyhouse.functions.ordering import ORDER_SORT_COLUMNS, ascending
from tallyhouse.functions.orders import has_customer_and_date
from tallyhouse.models.orders import deduplicate_orders, read_orders
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.operators.slicing import SLICE_COLUMN, find_hot_keys
from tallyhouse.reports.promotions import wallet
from tallyhouse.storage import materialize

_EVENT_COLUMNS = ["customer_id", "day", "redeemed", "gained", "expiry"]
_BALANCE_COLUMNS = ["gained", "redeemed", "uncovered", "expired", "balance"]
_FLOW_COLUMNS = ["granted", "spent", "lapsed"]
_EVENT_SORT_COLUMNS = ("day", "order_id", "index_id")


def cashback_expiry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize granted, used, expired and outstanding cashback per expiry month."""
    orders = read_orders(spark, data_dir)
    gained = col("cashback_gained")
    expiry = col("cashback_expiration_date")
    remaining = least(greatest(coalesce("cashback_remaining", gained), lit(0)), gained)
    is_expired = coalesce(expiry < orders.agg(F.max("order_date")).scalar(), lit(False))
    grants = (
        deduplicate_orders(orders).filter(gained > 0).withColumn("is_past", is_expired)
    )
    return grants.groupBy(trunc(expiry, "month").alias("expiry_month")).agg(
        count("*").alias("grants"),
        sum_or_zero(gained).alias("gained"),
        sum_or_zero(gained - remaining).alias("used"),
        sum_or_zero(when(col("is_past"), remaining)).alias("lapsed"),
        sum_or_zero(when(~col("is_past"), remaining)).alias("outstanding"),
    )


def _to_events(orders: DataFrame) -> DataFrame:
    def to_non_negative_cents(amount_col: str) -> Column:
        return greatest(to_cents(amount_col), lit(0))

    return orders.withColumns(
        {
            "day": unix_date("order_date").cast("bigint"),
            "redeemed": to_non_negative_cents("cashback_redeemed"),
            "gained": to_non_negative_cents("cashback_gained"),
            "expiry": coalesce(
                unix_date("cashback_expiration_date"), lit(wallet.NO_EXPIRY)
            ).cast("bigint"),
        }
    )


def _replay_events(
    events: DataFrame, key_cols: list[str], replay_fn: Callable, output_cols: list[str]
) -> DataFrame:
    """Stream each key's events through `replay_fn` in order. Spark sorts them, spilling to disk if needed."""
    sorted_events = events.repartition(*key_cols).sortWithinPartitions(
        *key_cols, *ascending(_EVENT_SORT_COLUMNS)
    )
    replay_input = sorted_events.select(
        *(name for name in key_cols if name not in _EVENT_COLUMNS), *_EVENT_COLUMNS
    )
    return replay_input.mapInArrow(
        wallet.to_arrow_mapper(replay_fn, output_cols),
        ", ".join(f"{name} bigint" for name in output_cols),
    )


def _replay_wallets(
    orders: DataFrame, replay_fn: Callable, output_cols: list[str]
) -> DataFrame:
    """Stream each customer's events through `replay_fn`, which must also accept `report_day`.

    To mitigate skew, the orders of hot-key customers are first split into slices and compacted in
    parallel to a few events per day and expiry date.
    """
    report_day = orders.agg(F.max(unix_date("order_date"))).first()[0]
    events = _to_events(deduplicate_orders(orders).filter(has_customer_and_date()))
    if hot_keys := find_hot_keys(
        orders.filter(has_customer_and_date()), "customer_id", ORDER_SORT_COLUMNS
    ):
        sliced = materialize(
            hot_keys.number_slices(events).select(
                SLICE_COLUMN, *_EVENT_COLUMNS, "order_id", "index_id"
            )
        )
        # Slice and step numbers replace order_id and index_id as the sort keys for a day's compacted events.
        hot_events = sliced.filter(isnotnull(SLICE_COLUMN))
        compacted = _replay_events(
            hot_events,
            [SLICE_COLUMN, "customer_id"],
            wallet.condense,
            ["order_id", "index_id", *_EVENT_COLUMNS],
        )
        events = union_by_name([sliced.filter(isnull(SLICE_COLUMN)), compacted])
    return _replay_events(
        events,
        ["customer_id"],
        functools.partial(replay_fn, report_day=report_day),
        output_cols,
    )


def cashback_wallet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each customer's orders to compute their cashback balance and any amount redeemed in excess of it.

    Redemptions consume unexpired grants, earliest expiry first.
    """
    balances = _replay_wallets(
        read_orders(spark, data_dir), wallet.settle, ["customer_id", *_BALANCE_COLUMNS]
    )
    return balances.select(
        "customer_id", *(from_cents(name).alias(name) for name in _BALANCE_COLUMNS)
    )


def cashback_liability_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's opening and closing cashback liability and the amounts granted, spent and expired.

    A grant counts as expired on the day after its expiry date. The final closing balance equals the sum of all wallets.
    """
    daily = _replay_wallets(
        read_orders(spark, data_dir), wallet.daily_flows, ["day", *_FLOW_COLUMNS]
    )
    month = trunc(date_from_unix_date(col("day").cast("int")), "month").alias("month")
    monthly = daily.groupBy(month).agg(
        *(sum_or_zero(from_cents(name)).alias(name) for name in _FLOW_COLUMNS)
    )
    net_change = col("granted") - col("spent") - col("lapsed")
    closing = F.sum(net_change).over(Window.orderBy("month"))
    opening = (closing - net_change).cast(TOTAL_TYPE).alias("opening_balance")
    return monthly.select(
        "month",
        opening,
        *_FLOW_COLUMNS,
        closing.cast(TOTAL_TYPE).alias("closing_balance"),
    )
