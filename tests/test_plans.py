"""Tests for the physical plan properties that the core tables need in order to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.models import customers, ledgers
from tallyhouse.models.orders import deduplicate_orders, order_facts, read_orders
from tallyhouse.reports.customers.tiers import customer_percent_ranks
from tallyhouse.sources.readers import read_raw_orders, ensure_parallelism
from tallyhouse.storage import materialize
from tests.samples import order


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def orders(spark, odd_dir):
    return read_orders(spark, odd_dir)


def shuffle_keys(plan: str) -> list[list[str]]:
    """Return each shuffle's partition keys, from the scan upwards. A single-partition shuffle has no keys."""
    shuffles = re.findall(r"- Exchange (.*)", plan)
    return [re.findall(r"(\w+)#\d+", shuffle) for shuffle in reversed(shuffles)]


def test_cleaning_uses_no_shuffle_or_python_udf(orders, plan_of):
    plan = plan_of(order_facts(orders))
    assert shuffle_keys(plan) == [] and "Python" not in plan


def test_ledger_without_hot_keys_uses_one_shuffle_and_one_sort(spark, source, plan_of):
    uniform_df = read_orders(
        spark, source([order(customer_id=i // 2) for i in range(200)])
    )
    plan = plan_of(ledgers.customer_running_totals(uniform_df))
    assert shuffle_keys(plan) == [["customer_id"]] and plan.count("- Sort ") == 1


def test_skewed_partner_ledger_shuffles_orders_by_slice_and_summaries_by_key(
    orders, plan_of
):
    keys = shuffle_keys(plan_of(ledgers.partner_running_totals(orders)))
    assert sorted(keys) == [
        ["partner_id"],
        ["partner_id", "_slice"],
        ["partner_id", "_slice"],
    ]


def test_campaign_totals_preaggregate_by_day_and_push_down_campaign_filter(
    orders, plan_of
):
    plan = plan_of(ledgers.campaign_running_totals(orders))
    assert shuffle_keys(plan) == [["campaign_name", "order_date"], ["campaign_name"]]
    assert "Not(EqualTo(promo_name,NO PROMO))" in plan and "store_name" not in plan


def test_snapshot_uses_partial_aggregation_and_one_shuffle(orders, plan_of):
    plan = plan_of(customers.snapshot_from_orders(orders))
    assert (
        shuffle_keys(plan) == [["customer_id"]]
        and "partial_sum" in plan
        and "Window" not in plan
    )


def test_customer_ranking_avoids_single_partition_shuffle(
    spark, odd_dir, orders, plan_of
):
    tiers_df = customers.engagement_tiers(
        materialize(customers.snapshot_from_orders(orders))
    )
    assert shuffle_keys(plan_of(tiers_df)) == []
    assert "SinglePartition" not in plan_of(customer_percent_ranks(spark, odd_dir))


def test_orders_are_partially_deduplicated_before_shuffle(orders, plan_of):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        plan_of(deduplicate_orders(orders)),
    )


def test_source_is_repartitioned_only_with_too_few_splits(
    spark, odd_dir, tmp_path, plan_of
):
    raw_df = read_raw_orders(spark, odd_dir)
    assert (
        ensure_parallelism(raw_df).select(spark_partition_id()).distinct().count() == 4
    )
    raw_df.repartition(4).write.parquet(str(tmp_path / "raw_orders.parquet"))
    assert (
        shuffle_keys(plan_of(ensure_parallelism(read_raw_orders(spark, str(tmp_path)))))
        == []
    )
