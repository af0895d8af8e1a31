"""Partner entity resolution: ID collisions, and name variants that split one partner across several IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, struct, when

from tallyhouse.functions.names import normalize_name
from tallyhouse.functions.orders import has_partner, partner_id
from tallyhouse.models.orders import read_orders
from tallyhouse.storage import materialize

_PARTNER_NAME_COLUMNS = ("store_name", "branch_name")


def partner_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each (store, branch) pair with its ID, most frequent zone and cuisine, and count of pairs sharing the ID."""
    first_date_col = "first_order_date"
    last_date_col = "last_order_date"
    counts = (
        read_orders(spark, data_dir)
        .filter(has_partner())
        .groupBy(*_PARTNER_NAME_COLUMNS, "zone", "cuisine")
        .agg(
            count("*").alias("records"),
            F.min("order_date").alias(first_date_col),
            F.max("order_date").alias(last_date_col),
        )
    )
    date_aggs = (
        F.min(first_date_col).alias(first_date_col),
        F.max(last_date_col).alias(last_date_col),
    )
    unpivoted = counts.unpivot(
        [*_PARTNER_NAME_COLUMNS, "records", first_date_col, last_date_col],
        ["zone", "cuisine"],
        "trait",
        "value",
    )
    value_counts = unpivoted.groupBy(*_PARTNER_NAME_COLUMNS, "trait", "value").agg(
        F.sum("records").alias("records"), *date_aggs
    )

    def most_frequent(attribute: str) -> Column:
        is_candidate = (col("trait") == attribute) & isnotnull("value")
        return min_by(
            "value", when(is_candidate, struct(-col("records"), "value"))
        ).alias(attribute)

    record_count = F.sum(when(col("trait") == "zone", col("records"))).alias("records")
    name_pairs = value_counts.groupBy(*_PARTNER_NAME_COLUMNS).agg(
        record_count, *date_aggs, most_frequent("zone"), most_frequent("cuisine")
    )
    # Window partitions stay small: a string's length bounds the number of ways to split it into store and branch.
    pairs_sharing_id = (
        count("*").over(Window.partitionBy("partner_id")).alias("pairs_sharing_id")
    )
    detail_cols = (
        name for name in name_pairs.columns if name not in _PARTNER_NAME_COLUMNS
    )
    return name_pairs.withColumn("partner_id", partner_id()).select(
        *_PARTNER_NAME_COLUMNS, "partner_id", pairs_sharing_id, *detail_cols
    )


def partner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each partner name variant to the most frequent variant's ID, ignoring case, whitespace and Unicode form."""
    name_pairs = (
        read_orders(spark, data_dir)
        .filter(has_partner())
        .groupBy(*_PARTNER_NAME_COLUMNS)
        .agg(count("*").alias("records"))
    )
    normalized_names = {
        f"comparable_{name}": normalize_name(name) for name in _PARTNER_NAME_COLUMNS
    }
    variants = materialize(
        name_pairs.withColumns({**normalized_names, "partner_id": partner_id()})
    )
    most_frequent_first = struct(-col("records"), *_PARTNER_NAME_COLUMNS)
    canonical_ids = variants.groupBy(*normalized_names).agg(
        min_by("partner_id", most_frequent_first).alias("main_partner_id"),
        count("*").alias("spellings"),
    )
    mapped = variants.join(canonical_ids, list(normalized_names))
    return mapped.select(
        *_PARTNER_NAME_COLUMNS, "partner_id", "main_partner_id", "records", "spellings"
    )
