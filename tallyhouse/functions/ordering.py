"""Shared sort order for windows, aggregates and files: ascending, with nulls last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    isnull,
    max_by,
    min_by,
    struct,
)

# Orders have a date but no timestamp, so the two ids break ties within a day.
ORDER_SORT_COLUMNS = ("order_date", "order_id", "index_id")


def ascending(columns: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in columns]


def descending(columns: Sequence[str]) -> list[Column]:
    """Return sort expressions for the exact reverse of `ascending`."""
    return [desc_nulls_first(name) for name in columns]


def position(columns: Sequence[str] = ORDER_SORT_COLUMNS) -> Column:
    """Build a struct sort key with the same ordering as `ascending(columns)`."""
    fields = []
    for i, name in enumerate(columns):
        fields += [isnull(name).alias(f"missing_{i}"), col(name).alias(f"value_{i}")]
    return struct(*fields)


def first_by(*values: Column | str, by: Sequence[str] = ORDER_SORT_COLUMNS) -> Column:
    """Aggregate to a struct of `values` from the group's first row, including nulls."""
    return min_by(struct(*values), position(by))


def last_by(*values: Column | str, by: Sequence[str] = ORDER_SORT_COLUMNS) -> Column:
    """Aggregate to a struct of `values` from the group's last row, including nulls."""
    return max_by(struct(*values), position(by))
