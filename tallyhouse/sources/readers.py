"""Readers for the source tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from tallyhouse.sources import footers, schema


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_with_schema(
    spark: SparkSession, path: str, expected: StructType, files: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet table, or a subset of its `files`, after validating every file against the expected schema."""
    paths = [footers.escape_glob_path(file) for file in files] or [path]
    options = {}
    actual = footers.read_merged_schema(spark, paths)
    data_schema = StructType(
        [column for column in expected if column.name in actual.names]
    )
    if len(data_schema) < len(expected):
        # The remaining columns may be partition columns encoded in directory names.
        options = {"basePath": path} if any("=" in file for file in files) else {}
        actual = spark.read.options(**options).parquet(*paths, mergeSchema=True).schema
    schema.check_schema(actual, expected)
    footers.check_columns_in_all_files(spark, paths, data_schema)
    return spark.read.options(**options).schema(expected).parquet(*paths)


def read_evolved_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read orders with schema evolution, requiring only the columns that warehouse tables are computed from."""
    actual = spark.read.parquet(path, mergeSchema=True).schema
    dropped_columns = set(schema.DESCRIPTIVE_COLUMNS) - set(actual.names)
    retained_fields = [
        column for column in schema.SOURCE_SCHEMA if column.name not in dropped_columns
    ]
    added_fields = [
        column for column in actual if column.name not in schema.DELIVERED_SCHEMA.names
    ]
    return read_with_schema(spark, path, StructType(retained_fields + added_fields))


def read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source columns of all raw order records."""
    return read_with_schema(
        spark, source_path(data_dir, "raw_orders"), schema.SOURCE_SCHEMA
    )


def read_source_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the source columns of a table or view in any of the session's catalogs, such as an external database."""
    df = spark.table(name)
    schema.check_schema(df.schema, schema.SOURCE_SCHEMA)
    return df.select(*schema.SOURCE_SCHEMA.names)


def read_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw order records, including the `load_no` of each record's delivery."""
    return read_with_schema(
        spark, source_path(data_dir, "raw_orders"), schema.DELIVERED_SCHEMA
    )


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_schema(
        spark, source_path(data_dir, "order_revisions"), schema.REVISION_SCHEMA
    )


def read_second_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_evolved_orders(spark, source_path(data_dir, "raw_orders_v2"))


def read_untyped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_schema(
        spark, source_path(data_dir, "raw_orders_text"), schema.UNTYPED_SCHEMA
    )


def read_trial_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_schema(
        spark, source_path(data_dir, "trial_orders"), schema.SOURCE_SCHEMA
    )


def read_campaign_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_schema(
        spark, source_path(data_dir, "campaign_trials"), schema.TRIAL_SCHEMA
    )


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_schema(
        spark, source_path(data_dir, "order_files"), schema.FILE_LINE_SCHEMA
    )


def ensure_parallelism(df: DataFrame, by: str = "index_id") -> DataFrame:
    """Repartition a source that has too few files or row groups to use all cores.

    Call this on a plain scan before expensive per-row work. A source with enough splits, which
    includes any large source, is returned unchanged and is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partition_ids_df = df.select(spark_partition_id())
    # Opens only the last non-empty partition and reads none of its columns.
    active_partitions = max(
        (partition_id + 1 for (partition_id,) in partition_ids_df.tail(1)), default=0
    )
    if cores / 2 < active_partitions <= 2 * cores:
        active_partitions = partition_ids_df.distinct().count()
    return df.repartition(cores, by) if active_partitions <= cores / 2 else df


@dataclass(frozen=True)
class Delivery:
    """A single source load, with methods to filter source records or cleaned orders by `load_no`."""

    load_no: int
    # 1-based position of the load in chronological order.
    run_no: int
    # High-water mark: the maximum date across earlier loads.
    mark: datetime.date | None
    records: int

    def own(self, df: DataFrame) -> DataFrame:
        """Return the rows from this load, keeping `load_no`."""
        return df.filter(col("load_no") == self.load_no)

    def so_far(self, df: DataFrame) -> DataFrame:
        """Return the rows from all loads up to and including this one."""
        return df.filter(col("load_no") <= self.load_no).drop("load_no")

    def earlier(self, df: DataFrame) -> DataFrame:
        """Return the rows from all loads before this one."""
        return df.filter(col("load_no") < self.load_no).drop("load_no")


def list_deliveries(df: DataFrame) -> list[Delivery]:
    """Return the source's loads in chronological order.

    An empty source yields one empty load, so that jobs still create their tables.
    """
    loads = sorted(
        df.groupBy("load_no").agg(F.count("*"), F.max("date")).collect()
    ) or [(0, 0, None)]
    deliveries, watermark = [], None
    for run_no, (load_no, count, max_date) in enumerate(loads, start=1):
        deliveries.append(Delivery(load_no, run_no, watermark, count))
        watermark = max(filter(None, (watermark, max_date)), default=None)
    return deliveries
