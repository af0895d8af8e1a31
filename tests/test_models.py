"""Tests for the models' business rules, using small inputs that can be verified by hand."""

from __future__ import annotations

import hashlib
import itertools
from decimal import Decimal

import pytest

from tallyhouse.models import catalog, customers
from tallyhouse.models.customers import (
    engagement_tiers,
    snapshot_from_ledger,
    snapshot_from_orders,
)
from tallyhouse.models.ledgers import campaign_running_totals, customer_running_totals
from tallyhouse.models.orders import clean_orders, unreadable_expiry_texts
from tests.samples import day, create_df, odd_orders, order, collect_sorted


@pytest.fixture
def cleaned(spark):
    return lambda *records: clean_orders(create_df(spark, records))


def collect_in_record_order(df, column):
    return [value for _, value in collect_sorted(df, "index_id", column)]


def test_discount_percentage_requires_positive_order_value(cleaned):
    cases = [(100, 25), (0, 25), (None, 25), (-5, 25), (100, None)]
    orders_df = cleaned(
        *(order(gmv=value, discount=discount) for value, discount in cases)
    )
    assert collect_in_record_order(orders_df, "discount_percentage") == [
        25.0,
        0.0,
        0.0,
        0.0,
        None,
    ]


def test_partner_id_hashes_both_names_without_a_separator(cleaned):
    names = [("ab", "ç"), ("a", "bç"), (None, "c"), ("a", None)]
    orders_df = cleaned(
        *(order(store_name=store, branch_name=branch) for store, branch in names)
    )
    expected_hash = hashlib.md5("abç".encode()).hexdigest()
    assert collect_in_record_order(orders_df, "partner_id") == [
        expected_hash,
        expected_hash,
        None,
        None,
    ]


def test_expiration_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "",
        "0000-01-01",
        "2023-02-30",
        "2024-1-5",
        "2024-01-05\n",
        "31/01/2024",
    ]
    raw_df = create_df(
        spark,
        [
            order(cashback_expiration_date=text)
            for text in ["2024-02-29", "0", None, *invalid_dates]
        ],
    )
    assert (
        collect_in_record_order(clean_orders(raw_df), "cashback_expiration_date")
        == [day("2024-02-29")] + [None] * 8
    )
    assert collect_sorted(unreadable_expiry_texts(raw_df), "expiry_text") == [
        (text,) for text in sorted(invalid_dates)
    ]


def test_cashback_status(cleaned):
    cases = [(None, 1), (10, 4), (10, 10), (10, None), (0, 0)]
    orders_df = cleaned(
        *(
            order(cashback_gained=gained, cashback_remaining_snapshot=remaining)
            for gained, remaining in cases
        )
    )
    statuses = collect_in_record_order(
        customer_running_totals(orders_df), "cashback_promo_status"
    )
    assert statuses == [
        "No Cashback",
        "Used The Promo",
        "Not Used",
        "Not Used",
        "Not Used",
    ]


def test_last_campaign_comes_from_last_order_of_day(cleaned):
    cases = [
        ("2024-01-01", "A"),
        ("2024-01-01", "B"),
        ("2024-01-04", None),
        (None, "D"),
    ]
    ledger_df = customer_running_totals(
        cleaned(*(order(date, promo_name=name) for date, name in cases))
    )
    assert collect_in_record_order(ledger_df, "last_campaign_engaged") == [
        "B",
        "B",
        None,
        "D",
    ]
    assert collect_in_record_order(ledger_df, "acquisition_campaign") == ["A"] * 4
    assert collect_in_record_order(ledger_df, "days_since_last_order") == [
        None,
        0,
        3,
        None,
    ]


def test_campaign_cost_excludes_orders_with_null_discount_or_cashback(cleaned):
    orders_df = cleaned(
        order(promo_name="A", discount=1, cashback_gained=2),
        order(promo_name="A", cashback_gained=5),
        order(promo_name="NO PROMO", discount=9),
    )
    columns = (
        "running_total_ad_spend",
        "running_total_incentives",
        "running_total_campaign_cost",
    )
    assert collect_sorted(campaign_running_totals(orders_df), *columns) == [(1, 7, 3)]


def test_snapshot_from_orders_matches_snapshot_from_ledger(cleaned):
    orders_df = cleaned(*odd_orders(seed=8))
    assert collect_sorted(snapshot_from_orders(orders_df)) == collect_sorted(
        snapshot_from_ledger(customer_running_totals(orders_df))
    )


def test_null_revenue_ranks_highest_and_single_customer_ranks_lowest(cleaned):
    two_customers_df = engagement_tiers(
        snapshot_from_orders(cleaned(order(gmv=None), order(customer_id=2, gmv=900)))
    )
    assert collect_sorted(two_customers_df, "customer_id", "monetary_segment") == [
        (1, "High-Value Customers"),
        (2, "Bargain Shoppers"),
    ]
    single_customer_df = engagement_tiers(snapshot_from_orders(cleaned(order())))
    assert collect_sorted(
        single_customer_df, "activity_status", "frequency_segment"
    ) == [("Churned", "One-Time Buyers")]


def test_running_sum_of_small_amounts_uses_exact_cents(cleaned, capsys):
    amounts = [
        Decimal(text) for text in ("0.29", "1.15", "-0.57", "-99999999.99", "0.00")
    ]
    amounts += [Decimal("99999999.99") - Decimal(cents) / 100 for cents in range(200)]
    ledger_df = customer_running_totals(
        cleaned(order(), *(order(discount=amount) for amount in amounts), order())
    )
    totals = [
        total
        for _, total in collect_sorted(
            ledger_df, "index_id", "running_discount_applied"
        )
    ]
    assert totals == [None, *itertools.accumulate(amounts), sum(amounts)]
    assert ("running_discount_applied", "decimal(28,2)") in ledger_df.dtypes
    ledger_df.select("running_discount_applied").explain()
    assert "sum(discount" not in capsys.readouterr().out


def test_snapshot_model_filters_to_latest_row_candidates_before_sorting(
    cleaned, monkeypatch
):
    records = [
        order(f"2024-01-{day_of_month}", customer_id=key)
        for key in (1, 2, None)
        for day_of_month in (10, 11, 12, 13, 13)
    ]
    ledger_df = customer_running_totals(cleaned(*records, order(None, customer_id=2)))
    input_row_counts = []

    def snapshot_spy(df):
        input_row_counts.append(df.count())
        return snapshot_from_ledger(df)

    monkeypatch.setattr(customers, "snapshot_from_ledger", snapshot_spy)
    assert collect_sorted(catalog.CUSTOMER_SNAPSHOT.build(ledger_df)) == collect_sorted(
        snapshot_from_ledger(ledger_df)
    )
    assert input_row_counts == [7]
