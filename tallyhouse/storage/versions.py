"""Table version log: numbered JSON manifests, each listing the Parquet directories of one snapshot."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.storage.folders import Folder


class DateStats(NamedTuple):
    """A directory's min and max dates as YYYY-MM-DD ('' if it has none), and whether it contains null dates."""

    first: str
    last: str
    undated: bool

    def overlap(self, other: DateStats) -> bool:
        ranges_overlap = (
            self.last
            and other.last
            and self.first <= other.last
            and other.first <= self.last
        )
        return bool(ranges_overlap) or (self.undated and other.undated)


FolderStats = dict[str, DateStats]


@dataclass(frozen=True)
class Run:
    """Idempotency key for a table update. Steps increase monotonically for each run name.

    A table is bound to its first `feed`, since another would load the same records under different run names.
    """

    name: str
    step: int = 0
    feed: str = ""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table snapshot. Version 0 represents a table that doesn't exist yet."""

    number: int = 0
    spec: dict = field(default_factory=dict)
    schema: dict = field(default_factory=dict)
    folders: FolderStats = field(default_factory=dict)
    # Latest committed step for each run name.
    runs: dict[str, int] = field(default_factory=dict)
    feed: str = ""
    # Columns dropped from the schema whose values are still in the data files.
    dropped_columns: list[str] = field(default_factory=list)
    # Physical row count of `folders`, including rows marked as deleted.
    stored_rows: int = 0
    # Maps each deletion vector directory to the number of rows it deletes.
    replaced: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def only(self, predicate: Callable[[DateStats], bool]) -> TableVersion:
        """Return a copy pruned to the directories whose date statistics satisfy `predicate`."""
        return replace(
            self,
            folders={
                folder: stats
                for folder, stats in self.folders.items()
                if predicate(stats)
            },
        )

    def emptied(self) -> TableVersion:
        return replace(self, folders={}, dropped_columns=[], stored_rows=0, replaced={})

    def includes(self, run: Run | None) -> bool:
        return (
            run is not None
            and run.name in self.runs
            and self.runs[run.name] >= run.step
        )


class VersionLog:
    def __init__(self, spark: SparkSession, table_path: str):
        self._folder = Folder(spark, f"{table_path}/versions")

    def latest(self) -> TableVersion:
        """Return the latest version.

        Version numbers are contiguous, so exponential search needs few lookups even after years of micro-batches.
        """
        number, stride = 0, 1
        while stride:
            if self._folder.has(_file_name(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return self.numbered(number)

    def before(self, run: Run) -> TableVersion:
        """Return the latest version that does not include `run`."""
        version = self.latest()
        while version.includes(run):
            version = self.numbered(version.number - 1)
        return version

    def numbered(self, number: int) -> TableVersion:
        if not number:
            return TableVersion()
        data = json.loads(self._folder.read_text(_file_name(number)))
        return TableVersion(
            **data
            | {
                "folders": {
                    name: DateStats(*stats) for name, stats in data["folders"].items()
                }
            }
        )

    def add(self, version: TableVersion) -> None:
        """Commit `version`. Raises `FileExistsError` if another writer has already committed that version number."""
        self._folder.create_once(
            _file_name(version.number), json.dumps(asdict(version))
        )


def _file_name(number: int) -> str:
    return f"{number:08d}.json"
