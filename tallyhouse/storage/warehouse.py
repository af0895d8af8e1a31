"""A directory of tables, each stored as `<layer>/<name>`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import new_shared_folder
from tallyhouse.storage.table import Table, TableSpec
from tallyhouse.storage.versions import VersionLog


class Warehouse:
    """The tables under `path`, which defaults to a new location in the cluster's shared directory.

    `before_publishing` is a pre-commit hook, called once a table's new files are written. If it
    raises, the update is aborted and is never visible to readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        before_publishing: Callable[[TableSpec], None] = lambda spec: None,
    ):
        self.spark = spark
        self.path = path or new_shared_folder(spark, "warehouse")
        self._before_publishing = before_publishing

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{spec.layer}/{spec.name}",
            spec,
            self._before_publishing,
        )

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        table = self.table(spec)
        table.overwrite(df)
        return table.read()

    def stored_tables(self) -> list[Table]:
        """Return all committed tables in the warehouse, sorted by layer and name."""
        layers = (
            f"{self.path}/{layer}" for layer in Folder(self.spark, self.path).names()
        )
        paths = sorted(
            f"{layer}/{name}"
            for layer in layers
            for name in Folder(self.spark, layer).names()
        )
        versions = (VersionLog(self.spark, path).latest() for path in paths)
        return [
            self.table(TableSpec(**version.spec))
            for version in versions
            if version.number
        ]

    def create_views(self, named_in: str | None = None) -> None:
        """Register each table's current snapshot as a temporary view named `<layer>_<name>`.

        Creating a view lists the table's files, so pass a SQL statement as `named_in` to register only its tables.
        """
        for table in self.stored_tables():
            if named_in is None or table.spec.view_name in named_in.lower():
                table.read().createOrReplaceTempView(table.spec.view_name)
