"""Corpus table readers and column expressions shared across operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    split,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.sources.readers import source_path, ensure_parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned across cores even if it is a single small file."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"), by="doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Build a compact, non-null join key that distinguishes different texts with the same ID."""
    return concat_ws(":", "doc_id", F.hex(xxhash64("text")))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it at every reference inside an array function.
    """
    return transform(array(value), lambda x: body(x))[0]


def struct_of(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns.

    The struct passes through a generator, so it is evaluated once per row even if a downstream filter uses it.
    """
    temp_col = temp_column_name("result")
    df = df.withColumn(temp_col, explode(array(struct_col)))
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the input columns from the `row` struct, drop the temporary columns and add `new_columns`."""
    replaced_names = {name.lower() for name in new_columns}
    passthrough_columns = {
        name: col("row")[name]
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    }
    return df.select(
        *(
            value.alias(name)
            for name, value in {**passthrough_columns, **new_columns}.items()
        )
    )


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array that is sent to Spark as a single literal, regardless of length."""
    return split(lit(" ".join(map(str, values))), " ").cast(f"array<{element_type}>")


def bounded_sample(df: DataFrame, max_rows: int, key: Column) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by taking the smallest hashes of `key`."""
    normalized_hash = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    # Pre-filter so that only about `max_rows` rows are sorted.
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash < fraction).orderBy(normalized_hash).limit(max_rows)
    )
