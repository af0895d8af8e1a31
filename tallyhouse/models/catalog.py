"""Catalog of the eight warehouse tables: storage location, upstream dependency and incremental strategy."""

from __future__ import annotations

import enum
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallyhouse.models import customers, growth, ledgers, orders
from tallyhouse.storage import TableSpec

STAGING = "staging"
INTERMEDIATE = "intermediate"
MODELING = "modeling"


class Watermark(enum.Enum):
    """How an incremental run filters its input, based on the dates already in the target table."""

    FROM_LAST_DAY = (
        "dated on or after the greatest stored date; from 1900 on if there is none"
    )
    AFTER_LAST_DAY = "dated after the greatest stored date; nothing if there is none"
    FROM_FIRST_DAY = "all of it, to recompute the rows from the least stored date on"


@dataclass(frozen=True)
class Model:
    """A table and the transformation that builds it. Rows are merged on `key` if set, and appended otherwise."""

    spec: TableSpec
    # The input table for `build`, or None if it reads the raw source.
    upstream: TableSpec | None
    build: Callable[[DataFrame], DataFrame]
    mark: Watermark
    key: tuple[str, ...] = ()
    sync_schema: bool = False

    @property
    def name(self) -> str:
        return self.spec.name


SNAPSHOT_COLUMN_DESCRIPTIONS = {
    "customer_id": "The customer. Orders without one are gathered under null.",
    "total_gross_revenue": "Value of all the customer's orders, refunds included.",
    "total_cashback_earned": "Cashback that these orders granted.",
    "total_cashback_redeemed": "Cashback spent on these orders.",
    "total_discount_applied": "Discounts given on these orders.",
    "total_cltv": "Lifetime value: the commission that the platform took on these orders.",
    "total_orders": "Number of records that have an order id; resent orders count again.",
    "acquisition_campaign": "Campaign of the first order, as written in the source.",
    "last_campaign_engaged": "Campaign of the latest order, as written in the source.",
    "last_order_date": "Day of the latest order. Undated orders count as latest and give null.",
    "last_order_id": "Id of the latest order.",
    "last_partner_id": "Partner that served the latest order.",
    "first_order_date": "Day of the first order.",
    "days_since_last_order": "Days from the order before the latest to the latest.",
    "cashback_promo_status": "Whether the latest order granted cashback, and whether any of it was spent.",
    "run_no": "The run that wrote the row.",
    "created_at": "When that run started.",
}

ORDERS_CLEAN = Model(
    TableSpec(
        STAGING, "orders_clean", "Every source record, renamed and typed.", "order_date"
    ),
    upstream=None,
    build=orders.clean_orders,
    mark=Watermark.FROM_LAST_DAY,
    sync_schema=True,
)

ORDERS_FACT = Model(
    TableSpec(
        STAGING,
        "orders_fact",
        "Keys, amounts and cost shares of every order.",
        "order_date",
    ),
    upstream=ORDERS_CLEAN.spec,
    build=orders.order_facts,
    mark=Watermark.FROM_LAST_DAY,
    sync_schema=True,
)

CUSTOMER_LEDGER = Model(
    TableSpec(
        STAGING,
        "customer_ledger",
        "Every order with its customer's running totals.",
        "order_date",
        sort_by=("customer_id", "order_date"),
    ),
    upstream=ORDERS_CLEAN.spec,
    build=ledgers.customer_running_totals,
    mark=Watermark.AFTER_LAST_DAY,
)

PARTNER_LEDGER = Model(
    TableSpec(
        STAGING,
        "partner_ledger",
        "Every order with its partner's running totals.",
        "order_date",
        sort_by=("partner_id", "order_date"),
    ),
    upstream=ORDERS_CLEAN.spec,
    build=ledgers.partner_running_totals,
    mark=Watermark.AFTER_LAST_DAY,
    sync_schema=True,
)

CAMPAIGN_LEDGER = Model(
    TableSpec(
        STAGING,
        "campaign_ledger",
        "Cumulative results per campaign and day.",
        "order_date",
        sort_by=("order_date",),
    ),
    upstream=ORDERS_CLEAN.spec,
    build=ledgers.campaign_running_totals,
    mark=Watermark.AFTER_LAST_DAY,
    key=ledgers.CAMPAIGN_DAY_KEY,
)

CUSTOMER_SNAPSHOT = Model(
    TableSpec(
        INTERMEDIATE,
        "customer_snapshot",
        "One row per customer: lifetime totals, how they were won, and their latest order.",
        "last_order_date",
        column_notes=SNAPSHOT_COLUMN_DESCRIPTIONS,
    ),
    upstream=CUSTOMER_LEDGER.spec,
    build=customers.current_snapshot,
    mark=Watermark.AFTER_LAST_DAY,
    key=("customer_id",),
)

# When the ledger isn't otherwise needed, it is cheaper to aggregate the snapshot directly from orders.
SNAPSHOT_FROM_ORDERS = replace(
    CUSTOMER_SNAPSHOT, upstream=ORDERS_CLEAN.spec, build=customers.snapshot_from_orders
)

GROWTH_MONTHLY = Model(
    TableSpec(
        INTERMEDIATE,
        "growth_monthly",
        "Customers, orders, revenue and promotion spend per month.",
        "month",
    ),
    upstream=ORDERS_FACT.spec,
    build=growth.monthly_growth,
    mark=Watermark.FROM_FIRST_DAY,
    key=("month",),
)

CUSTOMER_TIERS = Model(
    TableSpec(
        MODELING,
        "customer_tiers",
        "Recency, frequency and monetary tier per customer.",
        "last_order_date",
    ),
    upstream=CUSTOMER_SNAPSHOT.spec,
    build=customers.engagement_tiers,
    mark=Watermark.AFTER_LAST_DAY,
    key=("customer_id",),
)

# Topological order: every model comes after its upstream table.
MODELS = (
    ORDERS_CLEAN,
    ORDERS_FACT,
    CUSTOMER_LEDGER,
    PARTNER_LEDGER,
    CAMPAIGN_LEDGER,
    CUSTOMER_SNAPSHOT,
    GROWTH_MONTHLY,
    CUSTOMER_TIERS,
)

LAYERS = (STAGING, INTERMEDIATE, MODELING)


def get_models_by_layer(layer: str) -> tuple[Model, ...]:
    """Return the models in a layer. An unknown layer raises an error to avoid a silent no-op run."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; choose from {', '.join(LAYERS)}")
    return tuple(model for model in MODELS if model.spec.layer == layer)


def get_model_and_downstream(name: str) -> tuple[Model, ...]:
    """Return the named model and all its direct and transitive downstream models."""
    selected_models: list[Model] = []
    for model in MODELS:
        if model.name == name or model.upstream in (
            selected.spec for selected in selected_models
        ):
            selected_models.append(model)
    if not selected_models:
        raise ValueError(f"unknown table {name!r}")
    return tuple(selected_models)
