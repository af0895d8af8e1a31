"""Sequential replay of cashback events inside Spark tasks.

An event is (customer, day, redeemed, gained, expiry) in epoch days and cents; its redemption is applied
before its grant. Which grant a redemption consumes depends on all earlier events, so no window function
can express it. The generators stream over sorted events and keep one wallet in memory at a time.
"""

from __future__ import annotations

import heapq
import itertools
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task closure so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_EXPIRY = 2**31 - 1

_ROWS_PER_BATCH = 10_000


class Wallet:
    """Unspent and expired cashback by expiry day. Memory grows with distinct expiry days, not the number of grants."""

    def __init__(self) -> None:
        self.unspent: dict[int, int] = {}
        self.lapsed: dict[int, int] = {}
        self._expiries: list[int] = []

    def grant(self, amount: int, expiry: int) -> None:
        if expiry not in self.unspent:
            heapq.heappush(self._expiries, expiry)
        self.unspent[expiry] = self.unspent.get(expiry, 0) + amount

    def lapse_before(self, day: int) -> None:
        while self._expiries and self._expiries[0] < day:
            expiry = heapq.heappop(self._expiries)
            self.lapsed[expiry] = self.lapsed.get(expiry, 0) + self.unspent.pop(expiry)

    def redeem(self, amount: int, day: int) -> int:
        """Deduct `amount` from unexpired grants, earliest expiry first, and return any shortfall."""
        self.lapse_before(day)
        while amount and self._expiries:
            earliest_expiry = self._expiries[0]
            spent = min(amount, self.unspent[earliest_expiry])
            amount -= spent
            self.unspent[earliest_expiry] -= spent
            if not self.unspent[earliest_expiry]:
                del self.unspent[heapq.heappop(self._expiries)]
        return amount


def settle(events: Iterable[tuple], report_day: int) -> Iterator[tuple]:
    """Yield (customer_id, gained, redeemed, uncovered, expired, balance) for each customer as of `report_day`."""
    for customer_id, customer_events in itertools.groupby(
        events, key=lambda event: event[0]
    ):
        wallet = Wallet()
        total_gained = 0
        total_redeemed = 0
        uncovered = 0
        for _, day, redeemed, gained, expiry in customer_events:
            if redeemed:
                uncovered += wallet.redeem(redeemed, day)
                total_redeemed += redeemed
            if gained:
                wallet.grant(gained, expiry)
                total_gained += gained
        wallet.lapse_before(report_day)
        yield customer_id, total_gained, total_redeemed, uncovered, sum(
            wallet.lapsed.values()
        ), sum(wallet.unspent.values())


def daily_flows(events: Iterable[tuple], report_day: int) -> Iterator[tuple]:
    """Yield (day, granted, spent, lapsed) totals across customers. Already-expired grants lapse on the day of issue."""
    granted = Counter()
    spent = Counter()
    lapsed = Counter()
    for _, customer_events in itertools.groupby(events, key=lambda event: event[0]):
        wallet = Wallet()
        for _, day, redeemed, gained, expiry in customer_events:
            spent[day] += redeemed - wallet.redeem(redeemed, day)
            granted[day] += gained
            wallet.grant(gained, max(expiry, day - 1))
        wallet.lapse_before(report_day)
        lapsed.update({expiry + 1: amount for expiry, amount in wallet.lapsed.items()})
    for day in granted + spent + lapsed:
        yield day, granted[day], spent[day], lapsed[day]


def condense(events: Iterable[tuple]) -> Iterator[tuple]:
    """Compact (slice, *event) rows into equivalent (slice, step, *event) rows.

    Nothing expires within a day, and the balance up to any expiry day only increases with its grants
    and decreases, floored at zero, with each redemption. So for any starting balance, consecutive
    same-day events reduce to three steps: (0) the grants they would consume starting from an empty
    wallet, (1) a single redemption of their total, and (2) the remaining grants.
    """
    for (slice_id, customer_id, day), day_events in itertools.groupby(
        events, key=lambda event: event[:3]
    ):
        wallet = Wallet()
        granted = Counter()
        total_redeemed = 0
        for *_, redeemed, gained, expiry in day_events:
            wallet.redeem(redeemed, day)
            total_redeemed += redeemed
            granted[expiry] += gained
            if expiry >= day:
                wallet.grant(gained, expiry)
        for expiry, amount in granted.items():
            remaining = wallet.unspent.get(expiry, 0) if expiry >= day else amount
            yield slice_id, 0, customer_id, day, 0, amount - remaining, expiry
            yield slice_id, 2, customer_id, day, 0, remaining, expiry
        yield slice_id, 1, customer_id, day, total_redeemed, 0, NO_EXPIRY


def to_arrow_mapper(
    replay_fn: Callable[[Iterable[tuple]], Iterator[tuple]], output_cols: list[str]
) -> Callable:
    """Wrap a row generator as a `mapInArrow` function that returns `output_cols` as int64 columns."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = replay_fn(
            row
            for batch in batches
            for row in zip(*(column.to_numpy().tolist() for column in batch))
        )
        while rows := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)], output_cols
            )

    return map_batches
