"""Two-stage sketch aggregation.

Every input task emits one sketch per group. With a million tasks, a large group's sketches would
overload a single reducer, so they are first merged within bundles of input tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, spark_partition_id

TASKS_PER_BUNDLE = 1_000


def bundle() -> Column:
    return floor(spark_partition_id() / TASKS_PER_BUNDLE).alias("bundle")


def sketch_per_group(
    df: DataFrame, group_cols: Sequence[str], build: Column, merge: Column
) -> DataFrame:
    """Return each group's `records` count and `sketch`. `build` aggregates rows; `merge` aggregates the `sketch` column."""
    bundles = df.groupBy(*group_cols, bundle())
    partial_sketches = bundles.agg(count("*").alias("records"), build.alias("sketch"))
    return partial_sketches.groupBy(*group_cols).agg(
        F.sum("records").alias("records"), merge.alias("sketch")
    )
