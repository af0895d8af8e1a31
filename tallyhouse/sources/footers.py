"""Validate the columns of every Parquet file in a source by reading file footers on the executors.

Spark infers a table's schema from a single file and fills columns missing from other files with nulls.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from tallyhouse.sources.schema import SchemaMismatch, check_schema

# SQL literals at or near the maximum value of each data type.
_SENTINEL_VALUES = {
    "bigint": str(2**63 - 1),
    "int": str(2**31 - 1),
    "double": "1e308",
    "string": "'\U0010ffff'",
    "date": "'9999-12-30'",
    "timestamp": "'9999-12-30'",
}
_TYPE_CONFLICT_PATTERN = (
    r"\[CANNOT_MERGE_INCOMPATIBLE_DATA_TYPE\] (.*)|(Failed to merge decimal.*)"
)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _files(spark: SparkSession) -> DataFrameReader:
    """Return a reader with partition discovery disabled, so it only sees columns stored in the files."""
    return spark.read.option("recursiveFileLookup", True)


def _sentinel_sql(data_type: DataType) -> str | None:
    if isinstance(data_type, DecimalType):
        return f"CAST({'9' * (data_type.precision - data_type.scale) or 0} AS {data_type.simpleString()})"
    value = _SENTINEL_VALUES.get(data_type.simpleString())
    return value and f"CAST({value} AS {data_type.simpleString()})"


def read_merged_schema(spark: SparkSession, paths: Sequence[str]) -> StructType:
    """Return the merged schema of all files. Raises `SchemaMismatch` if a column has conflicting types."""
    try:
        return _files(spark).parquet(*paths, mergeSchema=True).schema
    except Py4JJavaError as error:
        if conflict := re.search(_TYPE_CONFLICT_PATTERN, str(error)):
            raise SchemaMismatch(
                f"the source's files disagree on a column: {conflict[1] or conflict[2]}"
            ) from error
        raise


def check_columns_in_all_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> None:
    """Raise `SchemaMismatch` if a non-empty file lacks a numeric, string or date/time column of `schema`.

    Each column gets a sentinel default, which Spark fills in where the column is missing, and the scan
    filters on that value. Min/max statistics prune valid files, so only their footers are read. A schema
    check rules out the rare false positive whose first row actually contains a sentinel value.
    """
    sentinels = {
        column.name: value
        for column in schema
        if (value := _sentinel_sql(column.dataType))
    }
    fields_with_defaults = (
        StructField(name, schema[name].dataType, metadata={"EXISTS_DEFAULT": value})
        for name, value in sentinels.items()
    )
    df = _files(spark).schema(StructType(list(fields_with_defaults))).parquet(*paths)
    candidates_df = df.filter(
        " OR ".join(f"`{name}` = {value}" for name, value in sentinels.items())
    )
    candidates_df = candidates_df.filter(col("_metadata.row_index") == 0).select(
        "_metadata.file_path"
    )
    for (file,) in candidates_df.collect():
        try:
            check_schema(
                spark.read.parquet(escape_glob_path(unquote(file))).schema, schema
            )
        except SchemaMismatch as mismatch:
            raise SchemaMismatch(f"{mismatch} in {file}") from None
