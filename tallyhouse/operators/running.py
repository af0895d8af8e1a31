"""Window columns over each key's ordered rows, exact even when a key is too large for one task.

Rows are shuffled once, by key and slice, and windows are evaluated within each slice. For the few
hot keys that span several slices, each slice is aggregated and the carry from the other slices is
joined back. Without hot keys, the plan is a single standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    greatest,
    isnotnull,
    last,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.money import add_totals
from tallyhouse.functions.ordering import ascending, descending, position
from tallyhouse.operators.keyed import null_safe_join
from tallyhouse.operators.slicing import SLICE_COLUMN, find_hot_keys


@dataclass(frozen=True)
class WindowFrames:
    """Window frames that share the same partition and sort columns."""

    partition: Sequence[str]
    order: Sequence[str]

    @cached_property
    def position(self) -> Column:
        return position(self.order)

    @cached_property
    def through(self) -> WindowSpec:
        window = Window.partitionBy(*self.partition).orderBy(*ascending(self.order))
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def through_ties(self) -> WindowSpec:
        """Range frame up to the current row, including ties on the first sort column."""
        return Window.partitionBy(*self.partition).orderBy(*ascending(self.order[:1]))

    @cached_property
    def before(self) -> WindowSpec:
        return self.through.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def after(self) -> WindowSpec:
        """All following rows, sorted in reverse because unbounded following frames take quadratic time in Spark."""
        return self.before.orderBy(*descending(self.order))

    @cached_property
    def whole(self) -> WindowSpec:
        return self.through.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


@dataclass(frozen=True)
class RunningColumn:
    """A window column decomposed so that it can be computed per slice."""

    # Window expression evaluated within a single slice.
    within: Callable[[WindowFrames], Column]
    # Partial aggregate for one slice, given the rows' sort key.
    summary: Callable[[Column], Column]
    # Contribution of the other slices, as a window over the partial aggregates.
    carry: Callable[[Column, WindowFrames], Column]
    # Merges `within` and `carry` into the final value; the carry is null for single-slice keys.
    combine: Callable[[Column, Column], Column]


def running_sum(column: Column | str) -> RunningColumn:
    """Return the cumulative sum, which ignores nulls and is null until the first non-null value."""
    return RunningColumn(
        within=lambda frames: F.sum(column).over(frames.through),
        summary=lambda _: F.sum(column),
        carry=lambda sums, frames: F.sum(sums).over(frames.before),
        combine=add_totals,
    )


def running_count(column: Column | str) -> RunningColumn:
    """Return the cumulative count of non-null values."""
    return running_sum(isnotnull(column).cast("bigint"))


def running_max(column: Column | str) -> RunningColumn:
    return RunningColumn(
        within=lambda frames: F.max(column).over(frames.through),
        summary=lambda _: F.max(column),
        carry=lambda maxima, frames: F.max(maxima).over(frames.before),
        combine=greatest,
    )


def overall_max(column: Column | str) -> RunningColumn:
    """Return the maximum over all of the key's rows, including those after the current row."""
    return RunningColumn(
        within=lambda frames: F.max(column).over(frames.whole),
        summary=lambda _: F.max(column),
        carry=lambda maxima, frames: F.max(maxima).over(frames.whole),
        combine=greatest,
    )


def first_value(value_col: str) -> RunningColumn:
    """Return the value in the key's first row, even if it is null."""
    return RunningColumn(
        within=lambda frames: first(value_col).over(frames.through),
        summary=lambda sort_key: min_by(struct(value_col), sort_key),
        carry=lambda first_values, frames: first(first_values).over(frames.before),
        combine=lambda slice_value, carry: when(carry.isNull(), slice_value).otherwise(
            carry[value_col]
        ),
    )


def last_non_null(value_col: str, before_this_row: bool = False) -> RunningColumn:
    """Return the last non-null value up to the current row, excluding that row if `before_this_row` is set."""
    return RunningColumn(
        within=lambda frames: last(value_col, True).over(
            frames.before if before_this_row else frames.through
        ),
        summary=lambda sort_key: max_by(
            value_col, when(isnotnull(value_col), sort_key)
        ),
        carry=lambda last_values, frames: last(last_values, True).over(frames.before),
        combine=coalesce,
    )


def last_of_day(value_col: str, date_col: str) -> RunningColumn:
    """Return the last value on the current row's date, even if it is null. `date_col` must be the first sort column."""

    def last_row_of_first_day(sort_key: Column) -> Column:
        # Negate the date so that max picks the earliest; a null date sorts lowest, so it is picked last.
        return F.max(
            struct(
                (-unix_date(date_col)).alias("earliness"),
                sort_key.alias("here"),
                date_col,
                value_col,
            )
        )

    def combine(slice_value: Column, carry: Column) -> Column:
        is_same_day = carry.isNotNull() & carry[date_col].eqNullSafe(col(date_col))
        return when(is_same_day, carry[value_col]).otherwise(slice_value)

    return RunningColumn(
        within=lambda frames: max_by(value_col, frames.position).over(
            frames.through_ties
        ),
        summary=last_row_of_first_day,
        carry=lambda last_rows, frames: F.max(last_rows).over(frames.after),
        combine=combine,
    )


def with_running_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Mapping[str, RunningColumn],
) -> DataFrame:
    """Add or replace `columns`, partitioned by `key` and sorted by `order_by`, nulls last. Null keys form one group.

    `df` is scanned more than once, so it should be cheap to recompute.
    """
    hot_keys = find_hot_keys(df, key, order_by)
    # Repartition explicitly; otherwise Spark evaluates the window's input expressions first and shuffles them too.
    if hot_keys is None:
        frames = WindowFrames([key], order_by)
        return df.repartition(key).withColumns(
            {name: column.within(frames) for name, column in columns.items()}
        )

    sliced = hot_keys.number_slices(df).repartition(key, SLICE_COLUMN)
    slice_frames = WindowFrames([key, SLICE_COLUMN], order_by)
    cross_slice_frames = WindowFrames([key], [SLICE_COLUMN])
    windowed = sliced.withColumns(
        {name: column.within(slice_frames) for name, column in columns.items()}
    )

    summaries = (
        hot_keys.number_slices(df, only_hot=True)
        .groupBy(key, SLICE_COLUMN)
        .agg(
            *(
                column.summary(slice_frames.position).alias(name)
                for name, column in columns.items()
            )
        )
    )
    carry_columns = (
        column.carry(col(name), cross_slice_frames).alias(f"_carry_{name}")
        for name, column in columns.items()
    )
    carry_df = summaries.select(key, SLICE_COLUMN, *carry_columns)
    # Small enough to broadcast: one row per hot key slice, so at most two per slice boundary.
    joined = null_safe_join(windowed, broadcast(carry_df), [key, SLICE_COLUMN], "left")
    combined_columns = {
        name: column.combine(col(name), col(f"_carry_{name}"))
        for name, column in columns.items()
    }
    return joined.withColumns(combined_columns).drop(
        SLICE_COLUMN, *(f"_carry_{name}" for name in columns)
    )
