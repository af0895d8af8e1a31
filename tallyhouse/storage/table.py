"""Versioned Parquet tables with atomic updates.

Plain Parquet supports neither merges nor overwrites during a read. Each update is therefore written
to a new directory and committed by a small version file that lists the table's data directories.
Readers see the previous version until the commit, and failed writes are never visible. A table
supports one writer at a time, and existing files are never modified or deleted.

Keyed updates are merge-on-read: they write only the new rows and deletion vectors for the replaced
ones. Readers apply these with an anti-join on row addresses, which avoids join key skew.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    last_day,
    lit,
    shiftright,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import date_literal
from tallyhouse.operators.keyed import (
    find_duplicate_keys,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tallyhouse.sources.constants import create_literal_df
from tallyhouse.storage.folders import Folder, parquet_writer
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.versions import (
    DateStats,
    FolderStats,
    Run,
    TableVersion,
    VersionLog,
)

_MONTH_PARTITION_COLUMN = "stored_month"
# Row address columns: the file ID, the 64-row block within the file, and the row's bit within the block.
ADDRESS = ("stored_file", "stored_block", "stored_bit")
_DELETION_VECTOR_SCHEMA = "file bigint, block bigint, bits bigint"
# Zstandard at level 1 is about as fast as Snappy, and its files are a third smaller.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class DuplicateKey(ValueError):
    """Raised when a merge source has duplicate keys, which would make the result nondeterministic."""


@dataclass(frozen=True)
class TableSpec:
    """A table's location and file layout.

    The min and max of `date_column` are recorded per directory, so date-filtered reads and merges whose
    key includes the date can prune directories. `by_month` partitions the data by month. Each file is
    sorted by `sort_by`, with null dates last.
    """

    layer: str
    name: str
    description: str
    date_column: str | None = None
    by_month: bool = False
    sort_by: Sequence[str] = ()
    column_notes: Mapping[str, str] = field(default_factory=dict, hash=False)

    @property
    def view_name(self) -> str:
        return f"{self.layer}_{self.name}"


class Table:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        before_publishing: Callable[[TableSpec], None],
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._before_publishing = before_publishing
        self._versions = VersionLog(spark, path)

    def version(self) -> int:
        """Return the number of committed updates, or 0 if the table doesn't exist."""
        return self._versions.latest().number

    def exists(self) -> bool:
        return self.version() > 0

    def has_applied(self, run: Run) -> bool:
        return self._versions.latest().includes(run)

    def last_step(self, run_name: str) -> int | None:
        return self._versions.latest().runs.get(run_name)

    def description(self) -> str:
        """Return the stored table description. Column descriptions are in the schema's `comment` metadata."""
        return self._existing().spec["description"]

    def read(self, since: datetime.date | None = None) -> DataFrame:
        """Read the current snapshot, optionally only rows dated on or after `since`. Later commits don't affect it."""
        if since is None:
            return self._rows(self._existing())
        pruned_df = self._rows(
            self._existing().only(lambda stats: stats.last >= since.isoformat())
        )
        return pruned_df.filter(col(self.spec.date_column) >= date_literal(since))

    def read_addressed(
        self, before: Run | None = None, since: datetime.date | None = None
    ) -> DataFrame:
        """Read rows with the `ADDRESS` columns required by `exchange`, pruning files dated entirely before `since`."""
        version = self._versions.before(before)
        start_date = since.isoformat() if since else ""
        return self._rows(
            version.only(lambda stats: stats.undated or stats.last >= start_date),
            addressed=True,
        )

    def read_before(self, run: Run) -> DataFrame | None:
        """Read the snapshot preceding `run`, or return None if the table didn't exist yet.

        Jobs that update several tables read their state this way, so they can be retried after
        a crash regardless of which tables had already committed.
        """
        version = self._versions.before(run)
        return self._rows(version) if version.number else None

    def read_after(self, run: Run) -> DataFrame:
        """Read the snapshot committed by `run`, ignoring later updates."""
        return self._rows(
            self._versions.numbered(self._versions.before(run).number + 1)
        )

    def least_date(self) -> datetime.date | None:
        return min(self._outer_dates(), default=None)

    def greatest_date(self) -> datetime.date | None:
        """Return the maximum date. Uses write-time statistics and only scans files if rows have been replaced."""
        return max(self._outer_dates(), default=None)

    def overwrite(self, df: DataFrame, run: Run | None = None) -> None:
        """Replace all rows and the schema. `df` may be derived from the table itself."""
        current = self._versions.latest()
        if not current.includes(run):
            self._publish(self._extended(current.emptied(), df), run)

    def append(
        self, df: DataFrame, run: Run | None = None, sync_schema: bool = False
    ) -> None:
        """Append `df` without modifying existing rows.

        Columns not in the table are ignored. With `sync_schema`, the table evolves to the schema
        of `df` instead: new columns are null for existing rows, and missing columns are dropped.
        """
        current = self._versions.latest()
        if current.includes(run):
            return
        if current.number and sync_schema:
            current = self._synced(current, df.schema)
        elif current.number:
            df = _cast_to_schema(df, current.columns)
        self._publish(self._extended(current, df), run)

    def append_unseen(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose key is not already in the table. Keys must not be null."""
        self.append(
            df.join(self.read(), list(key), "left_anti") if self.exists() else df
        )

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        run: Run | None = None,
        nulls_match: bool = True,
    ) -> None:
        """Upsert `df`, replacing existing rows with a matching key and inserting the rest.

        Raises `DuplicateKey` if `df` has duplicate keys. If `nulls_match` is False, rows with a null
        in the key are always inserted, as in SQL's MERGE.
        """

        def validate_keys(keys_df: DataFrame) -> DataFrame:
            keys_df = keys_df if nulls_match else keys_df.dropna()
            if duplicates := find_duplicate_keys(keys_df, key).take(1):
                raise DuplicateKey(
                    f"{self.spec.name}: several rows for the key {duplicates[0].asDict()}"
                )
            return keys_df

        self._upsert(df, key, run, validate_keys)

    def upsert(self, df: DataFrame, key: Sequence[str], run: Run | None = None) -> None:
        """Upsert like `merge` but skip the duplicate key check, for input already aggregated by `key`."""
        self._upsert(df, key, run, lambda keys_df: keys_df)

    def restate(
        self, keys_df: DataFrame, df: DataFrame, run: Run | None = None
    ) -> None:
        """Replace all rows matching the distinct keys in `keys_df` with `df`. Intended for small groups."""
        self.exchange(null_safe_semi_join(self.read_addressed(), keys_df), df, run)

    def exchange(
        self, deletes_df: DataFrame, inserts_df: DataFrame, run: Run | None = None
    ) -> None:
        """Atomically replace `deletes_df`, which must come from `read_addressed`, with `inserts_df`."""
        current = self._existing()
        if not current.includes(run):
            added, retained = run_concurrently(
                self.spark,
                lambda: self._extended(
                    current.emptied(), _cast_to_schema(inserts_df, current.columns)
                ),
                lambda: self._without(current, self._write_addresses(deletes_df)),
            )
            self._publish(_merge_versions(retained, added), run)

    def update_to(self, df: DataFrame) -> None:
        """Sync a table of distinct rows to match `df`, writing only the differences."""
        with Scratch(self.spark) as scratch:
            df = scratch.materialize(_cast_to_schema(df, self._existing().columns))
            self.exchange(
                null_safe_anti_join(self.read_addressed(), df),
                null_safe_anti_join(df, self.read()),
            )

    def compact(self) -> None:
        """Rewrite the table into a few evenly sized files, purging deleted rows. Run this after many updates."""
        self.overwrite(
            self.read() if self.spec.by_month else self.read().hint("rebalance")
        )

    def unused_folders(self, versions_to_keep: int = 2) -> list[str]:
        """List data directories not referenced by the latest versions. They can be deleted once all runs finish."""
        version_numbers = range(self._existing().number, 0, -1)[
            : max(versions_to_keep, 1)
        ]
        versions = map(self._versions.numbered, version_numbers)
        used = {
            folder.partition("/")[0]
            for version in versions
            for folder in version.folders | version.replaced
        }
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in sorted(Folder(self.spark, data_dir).names())
            if name not in used
        ]

    def _upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        run: Run | None,
        get_delete_keys: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Write `df`, then mark existing rows with matching keys as deleted.

        The keys are read back from the new files, so `df` is computed only once and Spark can use
        the file sizes to decide whether to broadcast the keys instead of shuffling the table's.
        """
        current = self._versions.latest()
        if current.includes(run):
            return
        added = self._extended(
            current.emptied(),
            _cast_to_schema(df, current.columns) if current.number else df,
        )
        keys_df = get_delete_keys(self._rows(added).select(*key))

        def may_match(existing: DateStats) -> bool:
            return any(
                self.spec.date_column not in key or existing.overlap(stats)
                for stats in added.folders.values()
            )

        pruned = current.only(may_match)
        delete_counts = {}
        if pruned.folders:
            delete_counts = self._write_addresses(
                null_safe_semi_join(self._rows(pruned, addressed=True), keys_df)
            )
        self._publish(
            _merge_versions(self._without(current, delete_counts), added), run
        )

    def _without(
        self, current: TableVersion, delete_counts: dict[str, int]
    ) -> TableVersion:
        """Add deletion vectors to the version, rewriting the live rows once over half of all rows are deleted.

        This threshold bounds write amplification: a rewrite never writes more rows than were deleted.
        """
        retained = replace(current, replaced=current.replaced | delete_counts)
        if (
            retained.replaced
            and 2 * sum(retained.replaced.values()) > retained.stored_rows
        ):
            return self._extended(retained.emptied(), self._rows(retained))
        return retained

    def _synced(self, current: TableVersion, schema: StructType) -> TableVersion:
        """Return the version prepared for evolution to `schema`.

        Parquet columns are resolved by name, so adding or dropping one needs no rewrite. Data is only
        rewritten if a type changes, or a dropped column is re-added while its old values are still in the files.
        """
        current_types = {column.name: column.dataType for column in current.columns}
        type_changed = any(
            current_types.get(column.name, column.dataType) != column.dataType
            for column in schema
        )
        if not type_changed and not set(schema.names) & set(current.dropped_columns):
            dropped = [name for name in current_types if name not in schema.names]
            return replace(current, dropped_columns=current.dropped_columns + dropped)
        added = {
            column.name: lit(None)
            for column in schema
            if column.name not in current_types
        }
        return self._extended(
            current.emptied(),
            _cast_to_schema(self._rows(current).withColumns(added), schema),
        )

    def _extended(self, version: TableVersion, df: DataFrame) -> TableVersion:
        """Write `df` and return an uncommitted copy of `version` with the new files and the schema of `df`."""
        folders, count = self._write(df)
        changes = {
            "folders": version.folders | folders,
            "stored_rows": version.stored_rows + count,
        }
        return replace(version, schema=df.schema.jsonValue(), **changes)

    def _write(self, df: DataFrame) -> tuple[FolderStats, int]:
        """Write `df` to a new, uncommitted directory and return the observed date statistics and row count."""
        name = uuid.uuid4().hex
        spec = self.spec
        observation = Observation()
        path = f"{self.path}/data/{name}"
        partition_cols = [_MONTH_PARTITION_COLUMN] if spec.by_month else []
        date = col(spec.date_column) if spec.date_column else date_literal(None)
        if spec.by_month:
            # Rebalancing splits a skewed month across many files and coalesces a small one into a single file.
            df = df.withColumn(_MONTH_PARTITION_COLUMN, last_day(date)).hint(
                "rebalance", _MONTH_PARTITION_COLUMN
            )
        df = df.observe(
            observation,
            coalesce(F.min(date).cast("string"), lit("")).alias("first"),
            coalesce(F.max(date).cast("string"), lit("")).alias("last"),
            (F.count("*") > F.count(date)).alias("undated"),
            F.count("*").alias("rows"),
        )
        # Spark skips the sort if an upstream window has already produced this ordering.
        order = [
            asc_nulls_last(column) if column == spec.date_column else asc(column)
            for column in spec.sort_by
        ]
        df = (
            df.sortWithinPartitions(*partition_cols, *order)
            if partition_cols or order
            else df
        )
        parquet_writer(df).options(**_COMPRESSION).partitionBy(*partition_cols).save(
            path
        )

        metrics = observation.get
        stats = DateStats(*(metrics[metric] for metric in DateStats._fields))
        if not spec.by_month:
            return {name: stats} if metrics["rows"] else {}, metrics["rows"]
        entries = (
            entry
            for entry in Folder(self.spark, path).names()
            if entry.startswith(_MONTH_PARTITION_COLUMN)
        )
        return {
            f"{name}/{entry}": _clip_to_month(stats, entry.partition("=")[2])
            for entry in entries
        }, metrics["rows"]

    def _write_addresses(self, deletes_df: DataFrame) -> dict[str, int]:
        """Write deletion vectors (one bitmask per block) to a new directory; return a `TableVersion.replaced` entry."""
        name = uuid.uuid4().hex
        observation = Observation()
        masks = (
            deletes_df.groupBy(*ADDRESS[:2])
            .agg(bit_or(ADDRESS[2]))
            .toDF("file", "block", "bits")
        )
        masks.observe(
            observation, F.sum(bit_count("bits")).alias("rows")
        ).write.parquet(f"{self.path}/data/{name}")
        return {name: count} if (count := observation.get["rows"]) else {}

    def _rows(self, version: TableVersion, addressed: bool = False) -> DataFrame:
        if not version.folders:
            address_placeholders = dict.fromkeys(
                ADDRESS if addressed else (), lit(0).cast("bigint")
            )
            return create_literal_df(self.spark, [], version.columns).withColumns(
                address_placeholders
            )
        df = self._scan(version.folders, version.columns)
        if not version.replaced:
            return df.withColumns(_row_address_columns()) if addressed else df
        file, block, bit = map(col, ADDRESS)
        masks = self._scan(version.replaced, _DELETION_VECTOR_SCHEMA)
        is_deleted = (
            (file == masks["file"])
            & (block == masks["block"])
            & (bit.bitwiseAND(masks["bits"]) != 0)
        )
        df = df.withColumns(_row_address_columns()).join(masks, is_deleted, "left_anti")
        return df if addressed else df.drop(*ADDRESS)

    def _scan(self, folders: Iterable[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        )

    def _publish(self, current: TableVersion, run: Run | None) -> None:
        """Commit the modified `current` version as the table's next version."""
        feed = run.feed if run else current.feed
        if current.runs and feed != current.feed:
            raise ValueError(
                f"{self.spec.name} is fed by {current.feed!r}; {feed!r} would count its records again"
            )
        self._before_publishing(self.spec)
        comments = {
            name: {"comment": comment}
            for name, comment in self.spec.column_notes.items()
        }
        commented_fields = [
            StructField(
                column.name,
                column.dataType,
                metadata=comments.get(column.name, column.metadata),
            )
            for column in current.columns
        ]
        next_version = replace(
            current,
            number=current.number + 1,
            spec=asdict(self.spec),
            schema=StructType(commented_fields).jsonValue(),
            feed=feed,
            runs=current.runs | ({run.name: run.step} if run else {}),
        )
        self._versions.add(next_version)

    def _outer_dates(self) -> list[datetime.date]:
        current = self._existing()
        bounds = [
            bound
            for stats in current.folders.values()
            for bound in (stats.first, stats.last)
        ]
        if current.replaced and self.spec.date_column:
            bounds = (
                self.read()
                .agg(
                    *(
                        func(self.spec.date_column).cast("string")
                        for func in (F.min, F.max)
                    )
                )
                .first()
            )
        return [datetime.date.fromisoformat(bound) for bound in bounds if bound]

    def _existing(self) -> TableVersion:
        current = self._versions.latest()
        if not current.number:
            raise FileNotFoundError(
                f"table {self.spec.layer}.{self.spec.name} has not been built in {self.path}"
            )
        return current


def _merge_versions(retained: TableVersion, added: TableVersion) -> TableVersion:
    stored_rows = retained.stored_rows + added.stored_rows
    return replace(
        retained,
        schema=added.schema,
        folders=retained.folders | added.folders,
        stored_rows=stored_rows,
    )


def _row_address_columns() -> dict[str, Column]:
    """Build the `ADDRESS` columns. File IDs hash only the file and parent directory names, so a warehouse can move."""
    file = substring_index("_metadata.file_path", "/", -2)
    row_index = col("_metadata.row_index")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), (row_index % 64).cast("int")
    )
    return dict(zip(ADDRESS, (xxhash64(file), shiftright(row_index, 6), bit)))


def _clip_to_month(stats: DateStats, month_end: str) -> DateStats:
    """Narrow a write's date statistics to a single month partition, or to the null-date partition."""
    if not month_end[0].isdigit():
        return DateStats("", "", undated=True)
    return DateStats(
        max(stats.first, f"{month_end[:7]}-01"),
        min(stats.last, month_end),
        undated=False,
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    expected = [(column.name, column.dataType.simpleString()) for column in schema]
    return (
        df
        if df.dtypes == expected
        else df.selectExpr(*(f"CAST(`{name}` AS {dtype})" for name, dtype in expected))
    )
