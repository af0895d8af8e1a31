"""Check that approximate results match exact results within their documented error bounds."""

from __future__ import annotations

import bisect
import random

import pytest
from pyspark.sql.functions import col, floor

from tallyhouse import sql
from tallyhouse.estimates import audiences, distributions
from tallyhouse.models.customers import TIERS
from tallyhouse.operators import merging
from tests import samples
from tests.comparison import connect
from tests.samples import order, collect_sorted


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write orders whose customer, partner and value cardinality per group exceeds every sketch's capacity."""
    rng = random.Random(1)
    records = [
        order(
            rng.choice(["2024-01-10", "2024-02-10"]),
            customer_id=rng.randrange(70_000),
            zone="North",
            promo_name=rng.choice("AAAB"),
            branch_name=str(int(rng.paretovariate(0.25))),
            gmv=round(rng.expovariate(0.01), 2),
        )
        for _ in range(90_000)
    ]
    return samples.write_orders(tmp_path_factory.mktemp("crowded"), records)


@pytest.fixture(scope="module")
def bundled_dir(spark, crowded_dir, tmp_path_factory):
    """Repartition the high-cardinality orders into files with skewed sizes and value distributions."""
    output_dir = tmp_path_factory.mktemp("bundled")
    orders_df = spark.read.parquet(f"{crowded_dir}/raw_orders.parquet")
    orders_df.repartition(6, floor(col("gmv") / 60)).write.parquet(
        str(output_dir / "raw_orders.parquet")
    )
    return str(output_dir)


@pytest.fixture(params=["odd", "crowded", "bundled"])
def data_dir(request, monkeypatch):
    if request.param == "bundled":
        monkeypatch.setattr(merging, "TASKS_PER_BUNDLE", 1)
    return request.getfixturevalue(f"{request.param}_dir")


def run_reference_query(data_dir: str, query: str) -> list[tuple]:
    return connect(data_dir).sql(query).fetchall()


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_customers(spark, data_dir):
    grain_queries = (
        f"""SELECT '{grain}', date_trunc('{grain}', date)::DATE AS period, grouping(zone) = 1, zone,
            count(*), count(DISTINCT customer_id)
            FROM raw_orders WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY period, ROLLUP (zone)"""
        for grain in audiences.GRAINS
    )
    expected = {
        row[:5]: approx_count(row[5])
        for row in run_reference_query(data_dir, " UNION ALL ".join(grain_queries))
    }
    assert {
        row[:5]: row[5]
        for row in collect_sorted(audiences.active_customers_approx(spark, data_dir))
    } == expected


def test_active_customer_estimates_ignore_duplicates_and_row_order(
    spark, crowded_dir, tmp_path
):
    orders_df = spark.read.parquet(f"{crowded_dir}/raw_orders.parquet")
    orders_df.union(orders_df).repartition(7).write.parquet(
        str(tmp_path / "raw_orders.parquet")
    )
    data_dirs = (crowded_dir, str(tmp_path))
    baseline_df, duplicated_df = (
        audiences.active_customers_approx(spark, path).drop("records")
        for path in data_dirs
    )
    assert collect_sorted(baseline_df) == collect_sorted(duplicated_df)


def test_campaign_overlap(spark, data_dir):
    top_campaigns_query = """SELECT promo_name, list(customer_id) FROM raw_orders WHERE promo_name <> 'NO PROMO'
        AND customer_id IS NOT NULL GROUP BY promo_name ORDER BY count(*) DESC, promo_name LIMIT 20"""
    reach = {
        name: set(customers)
        for name, customers in run_reference_query(data_dir, top_campaigns_query)
    }
    result = collect_sorted(audiences.campaign_overlap_approx(spark, data_dir))
    assert [row[:2] for row in result] == [
        (a, b) for a in sorted(reach) for b in sorted(reach) if a < b
    ]
    for a, b, count_a, count_b, union_count, intersection_count in result:
        exact_union_count = len(reach[a] | reach[b])
        assert (count_a, count_b, union_count) == (
            approx_count(len(reach[a])),
            approx_count(len(reach[b])),
            approx_count(exact_union_count),
        )
        assert intersection_count == pytest.approx(
            len(reach[a] & reach[b]), abs=max(2, 0.05 * exact_union_count)
        )


def test_campaign_overlap_selects_top_20_and_breaks_ties_by_name(spark, source):
    sizes = {f"Large {i:02}": 3 for i in range(18)}
    sizes |= {"Tied c": 2, "Tied b": 2, "Tied a": 2, "A small one": 1}
    data_dir = source(
        [order(promo_name=name) for name, size in sizes.items() for _ in range(size)]
    )
    pairs = [
        row[:2]
        for row in collect_sorted(audiences.campaign_overlap_approx(spark, data_dir))
    ]
    assert len(pairs) == 190 and set(sizes) - {
        name for pair in pairs for name in pair
    } == {"Tied c", "A small one"}


def test_approx_tiers_differ_from_exact_only_near_thresholds(spark, data_dir):
    ranks = {
        row[0]: row
        for row in run_reference_query(
            data_dir, sql.statement("customer_percent_ranks")
        )
    }
    result = collect_sorted(distributions.customer_tiers_approx(spark, data_dir))
    assert {row[:4] for row in result} == {row[:4] for row in ranks.values()}
    for row in result:
        for tier_spec, tier, rank in zip(TIERS.values(), row[4:], ranks[row[0]][4:]):
            labels = (tier_spec.bottom, tier_spec.middle, tier_spec.top)
            assert tier in {
                labels[bisect.bisect([0.3, 0.7], rank + rank_error)]
                for rank_error in (-0.002, 0, 0.002)
            }


def test_order_value_quantiles(spark, data_dir):
    values_query = """SELECT date_trunc('month', date)::DATE, cuisine, list(gmv ORDER BY gmv) FROM raw_orders
        WHERE date IS NOT NULL AND gmv IS NOT NULL GROUP BY ALL"""
    values_by_group = {
        row[:2]: row[2] for row in run_reference_query(data_dir, values_query)
    }
    result = collect_sorted(distributions.order_value_quantiles_approx(spark, data_dir))
    assert len(result) == len(values_by_group)
    for month, cuisine, count, min_value, *quantiles, max_value in result:
        sorted_values = values_by_group[month, cuisine]
        assert (count, min_value, max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for probability, estimate in zip(distributions.QUANTILES.values(), quantiles):
            min_rank = bisect.bisect_left(sorted_values, estimate) + 1
            max_rank = bisect.bisect_right(sorted_values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - 0.002 * count - 1
                <= probability * count
                <= max_rank + 0.002 * count + 1
            )


def test_heavy_partners(spark, data_dir):
    counts_query = """SELECT zone, md5(store_name || branch_name) AS partner, sum(count(*)) OVER (PARTITION BY zone), count(*)
        FROM raw_orders WHERE zone IS NOT NULL AND store_name || branch_name IS NOT NULL GROUP BY zone, partner"""
    exact_counts = {
        row[:3]: row[3] for row in run_reference_query(data_dir, counts_query)
    }
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted(distributions.heavy_partners_approx(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.02 * key[2]
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.01 * key[2]
            and abs(estimate - exact_counts[key]) <= 0.005 * key[2]
        )
