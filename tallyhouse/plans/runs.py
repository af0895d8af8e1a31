"""Orchestrate a warehouse run, loading each selected table as soon as its upstream table is written."""

from __future__ import annotations

import functools
import logging
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.concurrency import submit
from tallyhouse.models.catalog import MODELS, Model
from tallyhouse.plans.loading import RUN_NAME, WarehouseRun, load_table
from tallyhouse.storage import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
ALREADY_LOADED = "already loaded"
FAILED = "failed"
SKIPPED = "skipped"


class RunFailed(RuntimeError):
    """Raised when one or more tables fail to load. Retrying the run loads the remaining tables."""


@dataclass(frozen=True)
class TableOutcome:
    status: str
    error: Exception | None = None


@dataclass(frozen=True)
class RunReport:
    """The load outcome of each selected table."""

    outcomes: dict[str, TableOutcome]

    def tables(self, *statuses: str) -> list[str]:
        return [
            name
            for name, outcome in self.outcomes.items()
            if outcome.status in statuses
        ]

    @property
    def succeeded(self) -> bool:
        return not self.tables(FAILED)

    def raise_on_failure(self) -> RunReport:
        if failed := self.tables(FAILED):
            raise RunFailed(
                f"failed: {failed}; skipped: {self.tables(SKIPPED)}"
            ) from self.outcomes[failed[0]].error
        return self


def get_last_run_number(warehouse: Warehouse) -> int:
    """Return the latest run number applied to any table, or 0 for an empty warehouse."""
    return max(warehouse.table(model.spec).last_step(RUN_NAME) or 0 for model in MODELS)


def run_warehouse(
    warehouse: Warehouse,
    source: DataFrame,
    run: WarehouseRun,
    models: Sequence[Model] = MODELS,
) -> RunReport:
    """Load each model from `source` or its upstream table. `models` must be in dependency order.

    Independent tables load concurrently. A failure skips only the tables downstream of it.
    Passing the number of an incomplete run resumes that run.
    """
    futures: dict[str, Future[TableOutcome]] = {}

    def load_model(
        model: Model, upstream_future: Future[TableOutcome] | None
    ) -> TableOutcome:
        if upstream_future and upstream_future.result().status in (FAILED, SKIPPED):
            return TableOutcome(SKIPPED)
        try:
            if warehouse.table(model.spec).has_applied(run.identity):
                return TableOutcome(ALREADY_LOADED)
            load_table(
                warehouse,
                model,
                warehouse.table(model.upstream) if model.upstream else source,
                run,
            )
        except Exception as error:
            log.error("run %d: %s failed: %s", run.number, model.name, error)
            return TableOutcome(FAILED, error)
        log.info("run %d: %s is stored", run.number, model.name)
        return TableOutcome(LOADED)

    with ThreadPoolExecutor(len(models)) as pool:
        for model in models:
            upstream_future = (
                futures.get(model.upstream.name) if model.upstream else None
            )
            futures[model.name] = submit(
                pool,
                warehouse.spark,
                functools.partial(load_model, model, upstream_future),
            )
    return RunReport({name: future.result() for name, future in futures.items()})
