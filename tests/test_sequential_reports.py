"""Test reports that cannot be expressed in SQL against brute-force reference implementations."""

from __future__ import annotations

import calendar
import datetime
import hashlib
import itertools
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.reports.partners.flow import partner_flow_rank
from tallyhouse.reports.promotions import wallet
from tallyhouse.reports.promotions.cashback import (
    cashback_liability_monthly,
    cashback_wallet,
)
from tests.samples import day, collect_sorted
from tests.test_operators import exact_page_rank


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def records_in(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/raw_orders.parquet").to_pylist()


def group_orders_by_customer(records: list[dict]) -> dict[int, list[dict]]:
    valid_records = [
        record
        for record in records
        if record["customer_id"] is not None and record["date"]
    ]
    by_customer = defaultdict(list)
    valid_records.sort(
        key=lambda row: (
            row["date"],
            row["order_id"] is None,
            row["order_id"],
            row["index_id"],
        )
    )
    for record in valid_records:
        by_customer[record["customer_id"]].append(record)
    return by_customer


def parse_cashback_expiration_date(record: dict) -> datetime.date:
    try:
        return day(
            re.fullmatch(r"\d{4}-\d\d-\d\d", record["cashback_expiration_date"])[0]
        )
    except (TypeError, ValueError):
        return datetime.date.max


def get_latest_records(records: list[dict]) -> list[dict]:
    latest = {}
    for record in sorted(records, key=lambda row: row["index_id"]):
        latest[
            record["order_id"], record["order_id"] is None and record["index_id"]
        ] = record
    return list(latest.values())


def compute_expected_wallets(
    records: list[dict], report_day: datetime.date
) -> list[tuple]:
    wallets = []
    for customer_id, history in group_orders_by_customer(records).items():
        grants, gained, redeemed, uncovered = [], 0, 0, 0
        for record in history:
            to_redeem, granted = (
                max(record[name] or 0, 0)
                for name in ("cashback_redeemed", "cashback_gained")
            )
            redeemed = redeemed + to_redeem
            gained = gained + granted
            for grant in sorted(
                grant for grant in grants if grant[0] >= record["date"]
            ):
                spent = min(to_redeem, grant[1])
                to_redeem, grant[1] = to_redeem - spent, grant[1] - spent
            uncovered += to_redeem
            grants.append([parse_cashback_expiration_date(record), granted])
        expired = sum(balance for expiry, balance in grants if expiry < report_day)
        wallets.append(
            (
                customer_id,
                gained,
                redeemed,
                uncovered,
                expired,
                sum(balance for _, balance in grants) - expired,
            )
        )
    return sorted(wallets)


def test_wallets_match_per_grant_replay(spark, data_dir):
    records = records_in(data_dir)
    report_day = max(record["date"] for record in records if record["date"])
    assert collect_sorted(cashback_wallet(spark, data_dir)) == compute_expected_wallets(
        get_latest_records(records), report_day
    )


def test_monthly_liability_matches_wallets_replayed_to_month_end(spark, data_dir):
    records = records_in(data_dir)
    report_day = max(record["date"] for record in records if record["date"])
    dated_records = [record for record in get_latest_records(records) if record["date"]]
    balance, cumulative_flows = 0, (0, 0, 0)
    for month, opening, *flows, closing in collect_sorted(
        cashback_liability_monthly(spark, data_dir)
    ):
        period_end = min(
            report_day,
            month.replace(day=calendar.monthrange(month.year, month.month)[1]),
        )
        wallets = compute_expected_wallets(
            [record for record in dated_records if record["date"] <= period_end],
            period_end,
        )
        _, gained, redeemed, uncovered, expired, liability = map(sum, zip(*wallets))
        cumulative_flows = tuple(map(sum, zip(cumulative_flows, flows)))
        assert (opening, cumulative_flows, closing) == (
            balance,
            (gained, redeemed - uncovered, expired),
            liability,
        )
        balance = closing
    assert (
        balance
        == sum(row[-1] for row in compute_expected_wallets(dated_records, report_day))
        > 0
    )


@settings(max_examples=500, database=None, deadline=None)
@given(
    history=st.lists(
        st.tuples(*(st.integers(0, max_value) for max_value in (4, 9, 9, 6))),
        min_size=1,
        max_size=40,
    ),
    slice_length=st.integers(1, 15),
)
def test_condensing_events_preserves_replay_results_for_any_slice_length(
    history, slice_length
):
    events = [(1, *event) for event in sorted(history, key=lambda event: event[0])]
    condensed = wallet.condense(
        (index // slice_length, *event) for index, event in enumerate(events)
    )
    sorted_condensed = [
        row[2:] for row in sorted(condensed, key=lambda row: (row[3], row[0], row[1]))
    ]
    for replay in (wallet.settle, wallet.daily_flows):
        assert sorted(replay(sorted_condensed, report_day=4)) == sorted(
            replay(events, report_day=4)
        )


def test_flow_rank_matches_exact_page_rank(spark, data_dir):
    records = [
        row
        for row in records_in(data_dir)
        if row["store_name"] is not None and row["branch_name"] is not None
    ]
    partner_sequences = [
        [
            hashlib.md5(
                (record["store_name"] + record["branch_name"]).encode()
            ).hexdigest()
            for record in history
        ]
        for history in group_orders_by_customer(records).values()
    ]
    partners = sorted(set(itertools.chain(*partner_sequences)))
    transitions = [
        pair
        for seq in partner_sequences
        for pair in itertools.pairwise(seq)
        if pair[0] != pair[1]
    ]
    out_degree = Counter(source for source, _ in transitions)
    in_degree = Counter(target for _, target in transitions)
    edges = [
        (partners.index(source), partners.index(target), 1)
        for source, target in transitions
    ]
    expected_scores = exact_page_rank(len(partners), edges)

    result = collect_sorted(partner_flow_rank(spark, data_dir))
    assert [row[:3] for row in result] == [
        (partner, in_degree[partner], out_degree[partner]) for partner in partners
    ]
    assert [row[3] for row in result] == pytest.approx(expected_scores, rel=1e-3)
