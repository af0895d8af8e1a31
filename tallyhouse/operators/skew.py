"""Salted joins between a large, possibly skewed DataFrame and a lookup table with few rows per key.

Spark's built-in skew handling depends on the session config and the query plan around the join.
Here a hot key's rows are split into salt buckets, and its lookup rows are replicated once per bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.keyed import null_safe_join

_MIN_HOT_ROWS = 100
# Salt buckets are hashed to partitions, so they must be several times smaller than a partition to balance the load.
_SALT_BUCKETS_PER_SHARE = 4
_SALT_COLUMN = "_hot_key_lane"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than the average shuffle partition. There are always fewer such keys than partitions."""

    key: Sequence[str]
    lanes_by_hash: Mapping[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], weight: str | None = None
    ) -> HotKeys:
        """Detect hot keys by counting all rows of `df`. For pre-aggregated input, `weight` names the count column."""
        weighted = df.select(
            xxhash64(*key).alias("hash"),
            (col(weight) if weight else lit(1)).alias("rows"),
        )
        hot_threshold = greatest(
            F.sum("rows") / get_shuffle_partitions(df.sparkSession), lit(_MIN_HOT_ROWS)
        )
        key_counts = weighted.groupBy("hash").agg(F.sum("rows").alias("rows"))
        skew_ratios = key_counts.select(
            "hash",
            (col("rows") / weighted.select(hot_threshold).scalar()).alias("shares"),
        )
        bucket_counts = skew_ratios.filter(col("shares") > 1).select(
            "hash", ceil(col("shares") * _SALT_BUCKETS_PER_SHARE)
        )
        return cls(key, dict(bucket_counts.collect()))

    @property
    def lanes(self) -> Column:
        """The number of salt buckets for a row's key: 1 unless the key is hot."""
        if not self.lanes_by_hash:
            return lit(1)
        entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.lanes_by_hash.items()
        )
        key_hash = xxhash64(*self.key)
        return when(
            key_hash.isin(*self.lanes_by_hash), expr(f"map({entries})")[key_hash]
        ).otherwise(1)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        spread_by: Column | str,
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join. `spread_by` sets the salt and must vary within a hot key."""
        join_keys = list(self.key)
        if self.lanes_by_hash:
            df = df.withColumn(
                _SALT_COLUMN, pmod(xxhash64(spread_by), self.lanes).cast("int")
            )
            lookup_df = lookup_df.withColumn(
                _SALT_COLUMN, explode(sequence(lit(0), self.lanes - 1))
            )
            join_keys.append(_SALT_COLUMN)
        return (
            null_safe_join(df, lookup_df, join_keys, how)
            if null_safe
            else df.join(lookup_df, join_keys, how)
        ).drop(_SALT_COLUMN)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Detect hot keys in one pass over the key columns of `df`, then join with `HotKeys.join`."""
    return HotKeys.of(df, key).join(df, lookup_df, spread_by, how, null_safe)
