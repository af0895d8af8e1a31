"""Input to the exact incremental loaders: a batch of new orders from a delivery or a stream."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.models.orders import clean_orders
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.sources.readers import list_deliveries, read_delivered_orders
from tallyhouse.storage import Run, Scratch, Warehouse

# These tables are stored separately from the watermark-loaded tables of the same name.
CARRIED = "carried"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class LoadBatch:
    """Cleaned orders not seen in any earlier batch. Tables record `run` to make the load idempotent.

    A batch of revisions also lists the superseded versions in `withdrawn`. It needs no run, since
    its orders are upserted by id.
    """

    orders: DataFrame
    number: int
    run: Run | None
    withdrawn: DataFrame | None = None

    @property
    def touched(self) -> DataFrame:
        """The union of incoming and withdrawn orders."""
        return union_by_name([self.orders, self.withdrawn])

    def still_valid(
        self, existing_df: DataFrame, order_id_col: str = "order_id"
    ) -> DataFrame:
        """Return the existing rows whose orders are not revised by this batch."""
        if self.withdrawn is None:
            return existing_df
        return existing_df.join(
            self.orders.select(col("order_id").alias(order_id_col)),
            order_id_col,
            "left_anti",
        )

    def with_validity(
        self, existing_df: DataFrame, order_id_col: str = "order_id"
    ) -> DataFrame:
        """Add a `valid` flag for the rows `still_valid` keeps. Once materialized, the result can be scanned without the join."""
        if self.withdrawn is None:
            return existing_df.withColumn("valid", lit(True))
        revised_ids = (
            self.orders.select(col("order_id").alias(order_id_col))
            .distinct()
            .withColumn("valid", lit(False))
        )
        return existing_df.join(revised_ids, order_id_col, "left").fillna(True, "valid")


Loader = Callable[[Warehouse, LoadBatch], None]


@contextmanager
def keys_of(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield a batch's distinct keys, materialized so that Spark knows their size when planning a join.

    If they are small enough to broadcast, the table they are joined to isn't shuffled.
    """
    with Scratch(rows.sparkSession) as scratch:
        yield scratch.materialize(rows.select(column).distinct())


def read_load_batches(spark: SparkSession, data_dir: str) -> list[LoadBatch]:
    """Return one batch per delivery, in chronological order."""
    records = read_delivered_orders(spark, data_dir)
    orders = clean_orders(records)
    return [
        LoadBatch(
            delivery.own(orders),
            delivery.load_no,
            Run(f"load {delivery.load_no}", feed="deliveries"),
        )
        for delivery in list_deliveries(records)
    ]


def load_deliveries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *loaders: Loader
) -> Warehouse:
    """Run the loaders on each delivery. Deliveries that were already loaded are no-ops."""
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in read_load_batches(spark, data_dir):
        for loader in loaders:
            loader(warehouse, batch)
    return warehouse
