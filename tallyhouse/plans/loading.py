"""Load a table incrementally using its date watermark.

A watermark keeps runs cheap by reading only recent input, but has limitations: records dated
before it are dropped, an inclusive watermark duplicates the last day, and totals cover only the
current run's input. See `tallyhouse.loads` for loaders without these limitations.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import date_literal
from tallyhouse.models.catalog import Watermark, Model
from tallyhouse.storage import Run, Table, Warehouse

RUN_NAME = "warehouse run"
AUDIT_COLUMNS = ("run_no", "created_at")

# Default inclusive watermark for a table that contains no dates yet.
INITIAL_WATERMARK = datetime.date(1900, 1, 1)


@dataclass(frozen=True)
class WarehouseRun:
    """Metadata for one run. Every row it writes gets the same run number and start time, even after task retries."""

    number: int = 1
    full_refresh: bool = False
    started_at: datetime.datetime = field(
        default_factory=lambda: datetime.datetime.now(datetime.timezone.utc)
    )

    @property
    def identity(self) -> Run:
        return Run(RUN_NAME, self.number)

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"run_no": lit(self.number), "created_at": lit(self.started_at)}
        )


def get_incremental_start_date(
    table: Table, watermark: Watermark
) -> datetime.date | None:
    """Return the first date to load based on the table's existing data, or None to load nothing."""
    if watermark is Watermark.FROM_FIRST_DAY:
        return table.least_date()
    max_date = table.greatest_date()
    if watermark is Watermark.FROM_LAST_DAY:
        return max_date or INITIAL_WATERMARK
    return (
        max_date + datetime.timedelta(days=1)
        if max_date and max_date < datetime.date.max
        else None
    )


def _read_upstream(upstream: Table | DataFrame) -> DataFrame:
    return upstream.read() if isinstance(upstream, Table) else upstream


def _filter_from_date(
    df: DataFrame, date_column: str, start_date: datetime.date | None
) -> DataFrame:
    return df.filter(col(date_column) >= date_literal(start_date))


def _build_increment(
    model: Model, upstream: Table | DataFrame, start_date: datetime.date | None
) -> DataFrame:
    # Filter the output instead of the input when input dates aren't parsed yet or the full history is
    # needed, e.g. to identify new customers. Spark pushes the predicate down as far as it can.
    if not model.upstream or model.mark is Watermark.FROM_FIRST_DAY:
        return _filter_from_date(
            model.build(_read_upstream(upstream)), model.spec.date_column, start_date
        )
    if isinstance(upstream, Table) and start_date:
        return model.build(upstream.read(since=start_date))
    return model.build(
        _filter_from_date(
            _read_upstream(upstream), model.upstream.date_column, start_date
        )
    )


def load_table(
    warehouse: Warehouse, model: Model, upstream: Table | DataFrame, run: WarehouseRun
) -> Table:
    """Build the model's table if it is missing or the run is a full refresh; otherwise load it incrementally.

    The run is recorded in the same commit as its rows. Runs that were already applied are
    skipped, which makes restarts idempotent.
    """
    table = warehouse.table(model.spec)
    if table.has_applied(run.identity):
        return table
    if run.full_refresh or not table.exists():
        table.overwrite(run.stamp(model.build(_read_upstream(upstream))), run.identity)
        return table

    increment = run.stamp(
        _build_increment(model, upstream, get_incremental_start_date(table, model.mark))
    )
    if model.key:
        table.merge(increment, model.key, run.identity, nulls_match=False)
    else:
        table.append(increment, run.identity, model.sync_schema)
    return table


def rebuild_table(
    warehouse: Warehouse, model: Model, upstream: Table | DataFrame
) -> Table:
    """Create or overwrite a table from its full input, without recording a numbered run."""
    table = warehouse.table(model.spec)
    table.overwrite(
        WarehouseRun(table.last_step(RUN_NAME) or 1).stamp(
            model.build(_read_upstream(upstream))
        )
    )
    return table
