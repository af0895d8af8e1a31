"""Test report behavior beyond SQL equivalence, using synthetic orders with known outcomes."""

from __future__ import annotations

from decimal import Decimal

from tallyhouse.models.orders import read_orders
from tallyhouse.reports.customers.survival import second_order_survival
from tallyhouse.reports.partners.watch import (
    commission_deviations,
    orders_by_period,
    partner_sales_alerts,
)
from tests.samples import day, largest_task_share, order, collect_sorted


def test_censored_customers_do_not_lower_repeat_rate(spark, source):
    returning = [order("2024-01-01"), order("2024-01-01"), order("2024-01-21")]
    churned = [order("2024-01-01", customer_id=2)]
    newly_acquired = [order("2024-06-30", customer_id=key) for key in range(10, 20)]
    result = second_order_survival(spark, source(returning + churned + newly_acquired))
    assert collect_sorted(result) == [(None, 12, 1, 0.0, 0.5, 0.5, 20)]


def test_repeat_rate_is_null_beyond_max_follow_up_unless_all_customers_returned(
    spark, source
):
    recent = [
        order("2024-06-15", customer_id=key, promo_name="Recent") for key in (1, 2)
    ] + [order("2024-06-18")]
    all_returned = [
        order(date, customer_id=3, promo_name="All back")
        for date in ("2024-06-20", "2024-06-30")
    ]
    rates = second_order_survival(spark, source(recent + all_returned)).drop(
        "customers", "returned", "median_days"
    )
    assert collect_sorted(rates) == [
        ("All back", 0.0, 1.0, 1.0),
        ("Recent", 0.5, None, None),
    ]


def test_sales_alerts_ignore_future_date_outlier(spark, source):
    records = [
        order(date, branch_name=branch)
        for date in ("2024-02-01", "2024-04-01")
        for branch in "AABC"
    ]
    baseline_df, outlier_df = (
        partner_sales_alerts(spark, source(rows))
        for rows in (records, [*records, order("2042-01-01")])
    )
    assert (
        collect_sorted(baseline_df) == collect_sorted(outlier_df)
        and baseline_df.count() == 3
    )


def test_orders_by_period_pushes_down_date_filters(spark, odd_dir, capsys):
    orders_by_period(read_orders(spark, odd_dir), day("2024-12-31")).explain(
        "formatted"
    )
    (pushed_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "GreaterThan(date,2024-09-10)" in pushed_filters
        and "LessThanOrEqual(date,2024-12-31)" in pushed_filters
    )


def test_sales_alerts_flag_only_declines_steeper_than_platform_trend(spark, source):
    counts = {
        "Steady": (600, 100),
        "Also steady": (300, 50),
        "Gone": (120, 0),
        "Too small to tell": (3, 0),
    }
    records = [
        order(date, branch_name=branch)
        for branch, period_counts in counts.items()
        for date, count in zip(("2024-02-01", "2024-04-01"), period_counts)
        for _ in range(count)
    ]
    alerts = partner_sales_alerts(spark, source(records)).filter("is_declining")
    assert collect_sorted(alerts, "earlier_orders", "recent_orders") == [(120, 0)]


def test_commission_deviations_use_partner_rate_and_tolerate_rounding(spark, source):
    normal_orders = [
        order(gmv=10.05, platform_commission=amount) for amount in [1.2, 1.21] * 6
    ]
    outliers = [order(gmv=100, platform_commission=amount) for amount in (None, 8, 15)]
    no_baseline_orders = [
        order(branch_name="New", gmv=100, platform_commission=amount)
        for amount in range(20)
    ]
    deviations = commission_deviations(
        spark, source(normal_orders + outliers + no_baseline_orders)
    )
    assert collect_sorted(deviations, "usual_percent", "shortfall") == [
        (12, Decimal(amount)) for amount in (-3, 4, 12)
    ]


def test_null_commissions_are_reported_even_without_baseline_rate(spark, source):
    small_sample = [
        order(gmv=100, platform_commission=amount) for amount in (9, 9, None)
    ]
    null_commissions = [
        order(branch_name="New", gmv=50),
        order(branch_name=None, gmv=60),
        order(gmv=-70),
    ]
    rows = collect_sorted(
        commission_deviations(spark, source(small_sample + null_commissions)),
        "order_total",
        "usual_percent",
        "shortfall",
    )
    assert rows == [(-70, 9, None), (50, None, None), (60, None, None), (100, 9, 9)]


def test_commission_deviations_spread_skewed_partner_across_tasks(untuned, source):
    records = [order() for _ in range(1500)] + [
        order(branch_name=str(key), platform_commission=1) for key in range(99)
    ]
    assert largest_task_share(commission_deviations(untuned, source(records))) < 0.3
