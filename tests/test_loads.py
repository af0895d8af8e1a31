"""Tests for the state, retry and late-data guarantees of the exact loaders and streaming jobs."""

from __future__ import annotations

import datetime
import random
from dataclasses import replace

import pytest

from tallyhouse import sql
from tallyhouse.loads.load import LoadBatch
from tallyhouse.models.catalog import MODELS
from tallyhouse.models.orders import clean_orders
from tallyhouse.sources.schema import DELIVERED_SCHEMA, REVISION_SCHEMA, SOURCE_SCHEMA
from tallyhouse.storage import Run
from tallyhouse.streaming import partner_days, spells
from tallyhouse.streaming.revisions import CURRENT_VERSIONS
from tests.comparison import connect
from tests.samples import (
    with_injected_failure,
    day,
    create_df,
    order,
    collect_sorted,
    write_table,
)


@pytest.fixture
def load(spark):
    def make_batch(
        batch_number: int, *records: dict, schema=DELIVERED_SCHEMA
    ) -> LoadBatch:
        return LoadBatch(
            clean_orders(create_df(spark, records, schema)),
            batch_number,
            Run(f"load {batch_number}"),
        )

    return make_batch


def test_closed_day_is_evicted_from_state_and_late_orders_are_diverted(warehouse, load):
    def read_rows(spec, *columns):
        return collect_sorted(warehouse.table(spec).read(), *columns)

    partner_days.close_partner_days(
        warehouse,
        load(1, order("2024-01-02"), order("2024-01-03"), order("2024-01-10")),
    )
    second_batch = load(
        2, order("2024-01-02"), order("2024-01-03"), order(None), order("2024-01-11")
    )
    with pytest.raises(OSError):
        partner_days.close_partner_days(
            with_injected_failure(warehouse, partner_days.CLOSED_DAYS), second_batch
        )
    partner_days.close_partner_days(warehouse, second_batch)
    closed_days = read_rows(partner_days.CLOSED_DAYS, "order_date", "total_orders")
    assert closed_days == [(day("2024-01-02"), 1), (day("2024-01-03"), 2)]
    assert read_rows(partner_days.OPEN_DAYS, "order_date") == [
        (day("2024-01-10"),),
        (day("2024-01-11"),),
    ]
    assert read_rows(partner_days.DIVERTED_ORDERS, "order_date") == [
        (day("2024-01-02"),),
        (None,),
    ]


def test_late_order_merges_two_spells(warehouse, load):
    table = warehouse.table(spells.SPELLS)
    spells.extend_spells(warehouse, load(1, order("2024-01-01"), order("2024-03-01")))
    assert table.read().count() == 2
    spells.extend_spells(warehouse, load(2, order("2024-01-31")))
    merged = collect_sorted(table.read(), "spell_start", "spell_end", "total_orders")
    assert merged == [(day("2024-01-01"), day("2024-03-01"), 3)]
