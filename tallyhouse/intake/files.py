"""Ingest uploaded CSV order files, enforcing the declared source schema.

Spark's CSV parser repairs malformed quoting and accepts numbers such as '1e3'. To catch corrupt
uploads, lines are validated against RFC 4180 and fields against their expected format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)
from pyspark.sql.types import DateType, DecimalType, LongType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.parsing import (
    TWO_DECIMAL_AMOUNT_PATTERN,
    DATE_PATTERN,
    INTEGER,
    split_csv_line,
    build_csv_line_pattern,
    csv_value,
    full_match,
)
from tallyhouse.loads.load import QUARANTINE
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.operators.running import running_count, with_running_columns
from tallyhouse.sources.readers import read_file_lines
from tallyhouse.sources.schema import SOURCE_SCHEMA
from tallyhouse.storage import Scratch, TableSpec, Warehouse

UPLOADED_ORDERS = TableSpec(
    "source",
    "uploaded_orders",
    "Source records from uploaded files, with their line.",
    "date",
)
REJECTED_LINES = TableSpec(
    QUARANTINE,
    "rejected_lines",
    "Uploaded lines that don't fit the source schema, and why.",
)

LOADED = "loaded"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

_LINE_KEY = ["file_name", "line_no"]
_TYPE_PATTERNS = {
    LongType: INTEGER,
    DateType: DATE_PATTERN,
    DecimalType: TWO_DECIMAL_AMOUNT_PATTERN,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a `status` and typed source columns. The raw line is kept only if it is rejected.

    Format checks and quoting are handled per line. Doing so per field would generate a method too large for the JIT.
    """
    line = col("line")
    fields = list(enumerate(SOURCE_SCHEMA))
    tokenized = lines.select(
        *_LINE_KEY,
        line,
        transform(split_csv_line(line, len(fields)), csv_value).alias("texts"),
    )
    typed_cols = {
        field.name: get("texts", i).try_cast(field.dataType) for i, field in fields
    }
    has_valid_format = full_match(
        line,
        build_csv_line_pattern(
            _TYPE_PATTERNS.get(type(field.dataType)) for field in SOURCE_SCHEMA
        ),
    )
    cast_failed = greatest(
        *(get("texts", i).isNotNull() & isnull(field.name) for i, field in fields)
    )
    status = (
        when(isnull("texts"), BAD_SHAPE)
        .when(~has_valid_format | cast_failed, BAD_VALUE)
        .otherwise(LOADED)
    )
    validated = tokenized.withColumns(typed_cols).withColumn("status", status)
    return validated.select(
        *_LINE_KEY,
        "status",
        when(col("status") != LOADED, line).alias("line"),
        *typed_cols,
    )


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append new lines to the uploaded or rejected table. Headers, blank lines and retried uploads are skipped."""
    uploaded = warehouse.table(UPLOADED_ORDERS)
    rejected = warehouse.table(REJECTED_LINES)
    new_lines = lines.filter((col("line_no") != 1) & (col("line") != "")).distinct()
    for table in (uploaded, rejected):
        if table.exists():
            new_lines = new_lines.join(table.read(), _LINE_KEY, "left_anti")
    # Materialize before filtering on status; otherwise the filter would repeat all the parsing for each field.
    with Scratch(warehouse.spark) as scratch:
        parsed = scratch.materialize(parse_lines(new_lines))
        is_valid = col("status") == LOADED
        run_concurrently(
            warehouse.spark,
            lambda: uploaded.append(
                parsed.filter(is_valid).select(*_LINE_KEY, *SOURCE_SCHEMA.names)
            ),
            lambda: rejected.append(
                parsed.filter(~is_valid).select(
                    *_LINE_KEY, col("status").alias("reason"), "line"
                )
            ),
        )


def ingest_folder(warehouse: Warehouse, input_dir: str) -> None:
    """Ingest the CSV files in a directory. Files are identified by path, and large files are split across partitions."""
    raw_lines = warehouse.spark.read.text(input_dir).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    with Scratch(warehouse.spark) as scratch:
        running_cols = {"line_no": running_count("place")}
        lines = with_running_columns(
            scratch.materialize(raw_lines),
            "file_name",
            ("block", "place"),
            running_cols,
        )
        ingest_lines(warehouse, lines.select(*_LINE_KEY, "line"))


def order_files_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded lines and return each line's status, plus its source columns if it was loaded."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest_lines(warehouse, read_file_lines(spark, data_dir))
    loaded = warehouse.table(UPLOADED_ORDERS).read().withColumn("status", lit(LOADED))
    rejected = (
        warehouse.table(REJECTED_LINES).read().withColumnRenamed("reason", "status")
    )
    return union_by_name([loaded, rejected]).select(
        *_LINE_KEY, "status", *SOURCE_SCHEMA.names
    )
