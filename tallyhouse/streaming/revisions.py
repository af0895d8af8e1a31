"""Maintain the current version of each order from revisions that may be duplicated or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit, max_by, struct

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.money import sum_counts
from tallyhouse.loads.load import CARRIED, LoadBatch
from tallyhouse.loads.orders import REVISIONS_WITHOUT_ID, version_rank
from tallyhouse.operators.keyed import union_by_name, null_safe_semi_join
from tallyhouse.storage import Scratch, TableSpec, Warehouse

CURRENT_VERSIONS = TableSpec(
    CARRIED, "current_versions", "The latest version of every revised order."
)
SEEN_VERSIONS = TableSpec(
    CARRIED, "seen_versions", "The number of every revision that has been taken."
)


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each order, with `versions` summed over the order's rows."""
    payload = struct(
        *(name for name in versions_df.columns if name not in ("order_id", "versions"))
    )
    latest_df = versions_df.groupBy("order_id").agg(
        max_by(payload, version_rank()).alias("latest"),
        sum_counts("versions").alias("versions"),
    )
    return latest_df.select("order_id", "latest.*", "versions")


def keep_current_versions(warehouse: Warehouse, load: LoadBatch) -> None:
    """Upsert orders that have new revisions in the batch, and update their distinct version counts."""
    current_table = warehouse.table(CURRENT_VERSIONS)
    seen_table = warehouse.table(SEEN_VERSIONS)
    revisions_df = load.orders.distinct()
    seen_df = seen_table.read_before(load.run)
    if seen_df is not None:
        revisions_df = revisions_df.join(seen_df, "index_id", "left_anti")
    with Scratch(warehouse.spark) as scratch:
        unseen_df = scratch.materialize(revisions_df)
        versions_df = unseen_df.filter(isnotnull("order_id")).withColumn(
            "versions", lit(1)
        )
        if current_table.exists():
            versions_df = union_by_name(
                [
                    versions_df,
                    null_safe_semi_join(
                        current_table.read(), versions_df.select("order_id").distinct()
                    ),
                ]
            )
        run_concurrently(
            warehouse.spark,
            lambda: current_table.upsert(
                _get_latest_versions(versions_df), ["order_id"], load.run
            ),
            lambda: seen_table.append(unseen_df.select("index_id"), load.run),
            lambda: warehouse.table(REVISIONS_WITHOUT_ID).append(
                unseen_df.filter(isnull("order_id")), load.run
            ),
        )
