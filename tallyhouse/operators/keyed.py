"""Null-safe deduplication and joins by key."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def first_per_key(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order_by`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once."""
    return df.groupBy(*key).count().filter(col("count") > 1).select(*key)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared column names, using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have a match in `keys_df`, joining on all columns of `keys_df`.

    Downstream steps don't reuse a null-safe join's partitioning; reuse would stop Spark from splitting a hot key.
    """
    return null_safe_join(df, keys_df, keys_df.columns, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no match in `keys_df`, the complement of `null_safe_semi_join`."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_anti")


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping `None` inputs and filling missing columns with null."""
    present_dfs = (df for df in dfs if df is not None)
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), present_dfs
    )
