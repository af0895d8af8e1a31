"""Split the ordered rows of hot keys into slices small enough for a single task.

A window function shuffles all rows of a key to one task. This module samples the data to detect
hot keys and compute range boundaries on their sort columns. Boundaries can fall within a day, so
a key is distributed even if all of its rows share one date. Sampling only affects partitioning:
operators that use slices return the same result for any choice of boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    size,
    sort_array,
    when,
)

from tallyhouse.functions.ordering import position
from tallyhouse.operators.keyed import null_safe_join

SLICE_COLUMN = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.tallyhouse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000

# Slices are hash partitioned, so each partition needs several of them to balance the load.
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 32

# Caps the slice metadata that is collected or broadcast, regardless of input size.
MAX_SLICE_BOUNDARIES = 100_000

_STEPS_PER_BARRIER = 4


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries for hot keys, limited to `MAX_SLICE_BOUNDARIES` in total."""

    key: str
    order: Sequence[str]
    cuts: DataFrame
    most_cuts: int

    def number_slices(self, df: DataFrame, only_hot: bool = False) -> DataFrame:
        """Add `SLICE_COLUMN`, a slice index that increases with each hot key's sort order.

        Rows of other keys get null, or are dropped if `only_hot` is set.
        """
        df = null_safe_join(
            df, broadcast(self.cuts), [self.key], "inner" if only_hot else "left"
        )
        df = df.withColumns(
            {SLICE_COLUMN: when(isnotnull("_cuts"), 0), "_here": position(self.order)}
        )
        # Binary search for the number of boundaries at or before the row, with one projection per step.
        row_position = col("_here")
        slice_index = col(SLICE_COLUMN)
        for power in reversed(range(self.most_cuts.bit_length())):
            candidate = slice_index + 2**power
            step = when(
                get("_cuts", candidate - 1) <= row_position, candidate
            ).otherwise(slice_index)
            df = df.withColumn(
                SLICE_COLUMN,
                step if power % _STEPS_PER_BARRIER else _optimizer_barrier(step),
            )
        return df.drop("_cuts", "_here")


def _optimizer_barrier(value: Column) -> Column:
    """Prevent the optimizer from inlining `value`. Each inlined step would triple the search expression's size."""
    return explode(array(value))


def find_hot_keys(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> SliceBoundaries | None:
    """Return slice boundaries for keys larger than an average shuffle partition, or None if there are none.

    This counts and samples `df`, so its key and sort columns should be cheap to scan.
    """
    spark = df.sparkSession
    num_slices = min(
        SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICE_BOUNDARIES // 2,
    )
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    row_count = df.count()
    rows_per_slice = max(min_slice_rows, math.ceil(row_count / num_slices))
    hot_key_threshold = max(
        2 * rows_per_slice, SLICES_PER_PARTITION * row_count / num_slices
    )
    if row_count <= hot_key_threshold:
        return None

    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample = (
        df.select(key, *order_by)
        .sample(stride / rows_per_slice, seed=0)
        .select(key, position(order_by).alias("_cut"))
    )
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("_cut"))
    boundaries = (
        sample.withColumn("_place", row_number)
        .filter(col("_place") % stride == 0)
        .limit(MAX_SLICE_BOUNDARIES)
    )
    boundaries_by_key = boundaries.groupBy(key).agg(
        sort_array(collect_list("_cut")).alias("_cuts")
    )
    boundaries_by_key = boundaries_by_key.filter(
        size("_cuts") >= hot_key_threshold / rows_per_slice
    )

    # Collect to the driver so that later scans and task retries all see the same boundaries.
    collected = boundaries_by_key.toArrow()
    if collected.num_rows == 0:
        return None
    max_boundaries = max(len(key_boundaries) for key_boundaries in collected["_cuts"])
    return SliceBoundaries(
        key,
        order_by,
        spark.createDataFrame(collected, boundaries_by_key.schema),
        max_boundaries,
    )
