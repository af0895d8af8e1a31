"""Customer transitions between partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tallyhouse.functions.money import sum_counts
from tallyhouse.functions.ordering import ORDER_SORT_COLUMNS
from tallyhouse.functions.orders import has_partner
from tallyhouse.models.orders import read_customer_histories
from tallyhouse.operators.graph import page_rank
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.operators.running import last_non_null, with_running_columns
from tallyhouse.storage import materialize


def partner_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's inbound and outbound transition counts and its PageRank in the transition graph.

    A transition is an order at a different partner than the customer's previous one. PageRank is accurate to 0.1%.
    """
    orders = read_customer_histories(spark, data_dir).filter(has_partner())
    orders = orders.select(
        "customer_id", *ORDER_SORT_COLUMNS, col("partner_id").alias("target")
    )
    lagged = with_running_columns(
        orders,
        "customer_id",
        ORDER_SORT_COLUMNS,
        {"source": last_non_null("target", True)},
    )
    # Keep first and repeat orders at this stage so that partners with no transitions still appear in the output.
    pair_counts = materialize(
        lagged.groupBy("source", "target").agg(count("*").alias("weight"))
    )
    is_transition = col("source") != col("target")
    edges = pair_counts.filter(is_transition)

    inbound = pair_counts.select(
        col("target").alias("node"),
        when(is_transition, col("weight")).alias("moves_in"),
    )
    outbound = edges.select(
        col("source").alias("node"), col("weight").alias("moves_out")
    )
    count_aggs = (sum_counts(name).alias(name) for name in ("moves_in", "moves_out"))
    partners = materialize(
        union_by_name([inbound, outbound]).groupBy("node").agg(*count_aggs)
    )
    return partners.join(page_rank(partners, edges), "node").withColumnRenamed(
        "node", "partner_id"
    )
