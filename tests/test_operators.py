from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, greatest, isnotnull, last, lit, sqrt

from tallyhouse.functions.ordering import ORDER_SORT_COLUMNS, ascending
from tallyhouse.models.orders import clean_orders
from tallyhouse.operators import running
from tallyhouse.operators.graph import connected_components, page_rank
from tallyhouse.operators.ranking import TierSpec, with_percent_ranks, with_tiers
from tallyhouse.operators.slicing import (
    MIN_SLICE_ROWS_SETTING,
    SLICE_COLUMN,
    find_hot_keys,
)
from tallyhouse.sources.constants import create_literal_df
from tests.samples import create_df, odd_orders, order, collect_sorted


@pytest.mark.parametrize("date", ["2024-01-10", None])
def test_hot_key_is_sliced_even_when_rows_share_date_and_order_id(spark, date):
    hot_key_records = [order(date, customer_id=None, order_id=5) for _ in range(2000)]
    orders_df = clean_orders(
        create_df(spark, hot_key_records + [order(customer_id=i) for i in range(2000)])
    )
    sliced_df = find_hot_keys(
        orders_df, "customer_id", ORDER_SORT_COLUMNS
    ).number_slices(orders_df)
    assert (
        sliced_df.groupBy("customer_id", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 900
    )
    assert sliced_df.filter(
        isnotnull("customer_id") & isnotnull(SLICE_COLUMN)
    ).isEmpty()


def test_uniformly_distributed_keys_are_not_sliced(spark):
    orders_df = clean_orders(
        create_df(spark, [order(customer_id=i // 3) for i in range(900)])
    )
    assert find_hot_keys(orders_df, "customer_id", ORDER_SORT_COLUMNS) is None


@pytest.mark.parametrize("seed", [5, 6])
def test_running_columns_match_native_window_functions(spark, seed):
    orders_df = clean_orders(create_df(spark, odd_orders(seed)))
    assert find_hot_keys(orders_df, "customer_id", ORDER_SORT_COLUMNS)
    running_window = Window.partitionBy("customer_id").orderBy(
        *ascending(ORDER_SORT_COLUMNS)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_window = full_window.partitionBy("customer_id", "order_date")
    pairs = [
        (running.running_sum("discount"), F.sum("discount").over(running_window)),
        (running.running_count("order_id"), F.count("order_id").over(running_window)),
        (running.running_max("order_total"), F.max("order_total").over(running_window)),
        (running.overall_max("order_date"), F.max("order_date").over(full_window)),
        (running.first_value("zone"), first("zone").over(running_window)),
        (running.last_non_null("zone"), last("zone", True).over(running_window)),
        (
            running.last_non_null("zone", True),
            last("zone", True).over(preceding_window),
        ),
        (running.last_of_day("zone", "order_date"), last("zone").over(daily_window)),
    ]
    running_columns, window_columns = (
        {f"column_{i}": pair[side] for i, pair in enumerate(pairs)} for side in (0, 1)
    )
    result_df = running.with_running_columns(
        orders_df, "customer_id", ORDER_SORT_COLUMNS, running_columns
    )
    assert collect_sorted(result_df, "index_id", *window_columns) == collect_sorted(
        orders_df.withColumns(window_columns), "index_id", *window_columns
    )


def test_plan_stays_small_and_totals_exact_with_thousands_of_slices(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1000)
    session.conf.set(MIN_SLICE_ROWS_SETTING, 4)
    df = session.range(30_000).withColumn("key", greatest("id", lit(20_000)))
    assert find_hot_keys(df, "key", ["id"]).most_cuts > 4096
    totals_df = running.with_running_columns(
        df, "key", ["id"], {"total": running.running_sum("id")}
    )
    totals_df.explain()
    assert len(capsys.readouterr().out) < 30_000
    assert totals_df.filter("total <> if(id > 20000, id, id * (id + 1) / 2)").isEmpty()


@pytest.mark.parametrize("count", [1, 2, 11, 500])
def test_percent_ranks_and_tiers_match_reference(spark, count):
    rng = random.Random(count)
    edge_cases = [None, 0, 0, -1, 10**15, -(10**15)]
    random_cents = [
        rng.choice([*edge_cases, *rng.sample(range(9000), 6)]) for _ in range(count)
    ]
    cents = list(range(count)) if count <= 11 else random_cents
    amounts = [
        (row_id, None if value is None else Decimal(value) / 100)
        for row_id, value in enumerate(cents)
    ]
    df = create_literal_df(spark, amounts, "id int, amount decimal(28,2)")

    values = [float("inf") if value is None else value for value in cents]
    ranks = [
        sum(other < value for other in values) / max(count - 1, 1) for value in values
    ]
    tiers = [
        "top" if rank >= 0.7 else "middle" if rank >= 0.3 else "bottom"
        for rank in ranks
    ]
    assert collect_sorted(
        with_percent_ranks(df, {"rank": "amount"}), "id", "rank"
    ) == list(enumerate(ranks))
    assert collect_sorted(
        with_tiers(df, {"tier": TierSpec("amount")}), "id", "tier"
    ) == list(enumerate(tiers))


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain_edges = [(f"chain {i}", f"chain {i + 1}") for i in range(200)]
    star_edges = [("hub", f"spoke {i}") for i in range(200)]
    other_edges = [("a", "b"), ("b", "a"), ("alone", "alone")]
    edges_df = create_literal_df(
        spark, chain_edges + star_edges + other_edges, "left string, right string"
    )
    nodes_by_component = connected_components(edges_df).groupBy("component")
    components_df = nodes_by_component.agg(
        F.count("*").alias("size"), F.min("node").alias("least")
    )
    assert collect_sorted(components_df, "least", "size") == [
        ("a", 2),
        ("chain 0", 201),
        ("hub", 201),
    ]


def exact_page_rank(num_nodes: int, edges: list[tuple[int, int, int]]) -> np.ndarray:
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        adjacency[source, target] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_nodes) - damped_transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )


def test_page_rank_is_within_tolerance_on_cycle_with_dangling_and_isolated_nodes(spark):
    edges = [(0, 1, 9), (1, 2, 1), (2, 0, 5), (2, 3, 1), (4, 0, 2)]
    nodes_df = create_literal_df(spark, [(node,) for node in range(6)], "node int")
    scores_df = page_rank(
        nodes_df,
        create_literal_df(spark, edges, "source int, target int, weight bigint"),
    )
    assert [score for _, score in collect_sorted(scores_df)] == pytest.approx(
        exact_page_rank(6, edges), rel=1e-3
    )


@pytest.mark.parametrize("count", [3, 400])
def test_running_column_inputs_are_evaluated_after_shuffle(spark, capsys, count):
    df = spark.range(count).withColumn("key", col("id") % 2)
    running.with_running_columns(
        df, "key", ["id"], {"total": running.running_sum(sqrt("id"))}
    ).explain()
    post_shuffle_plan, _, _ = capsys.readouterr().out.partition(
        "Exchange hashpartitioning"
    )
    assert "SQRT" in post_shuffle_plan
