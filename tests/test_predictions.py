"""Test the models for holdout accuracy and for recovery of known effects in synthetic orders."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from tallyhouse.models.orders import clean_orders
from tallyhouse.predictions import (
    abuse,
    cashback_use,
    customers,
    demand,
    metrics,
    recommendations,
    regression,
    segments,
    uplift,
)
from tallyhouse.storage import Warehouse
from tests.comparison import connect
from tests.samples import (
    create_df,
    largest_task_share,
    odd_orders,
    order,
    collect_sorted,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def read_raw_orders(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/raw_orders.parquet").to_pylist()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_churn_scores_beat_recency_baseline_and_store_metrics(
    spark, sample_dir, warehouse
):
    scores = customers.churn_scores(spark, sample_dir, warehouse.path).toPandas()
    auc = area_under_roc(scores.churned, scores.churn_probability)
    mse = ((scores.churn_probability - scores.churned) ** 2).mean()
    assert auc > area_under_roc(scores.churned, scores.recency_days)
    assert mse < 0.6 * scores.churned.var(ddof=0)
    stored_metrics = warehouse.table(metrics.metrics_spec("churn")).read().first()
    assert (
        stored_metrics.area_under_roc,
        stored_metrics.mean_squared_error,
    ) == pytest.approx((auc, mse), abs=1e-3)


def test_value_forecast_beats_previous_period_baseline(spark, sample_dir):
    forecast = (
        customers.customer_value_forecast(spark, sample_dir).toPandas().astype(float)
    )
    mae = (
        forecast[["predicted_cltv", "recent_cltv"]]
        .sub(forecast.actual_cltv, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_cltv < mae.recent_cltv
    assert forecast.predicted_cltv.sum() == pytest.approx(
        forecast.actual_cltv.sum(), rel=0.2
    )


def test_value_forecast_stays_finite_with_extreme_amounts(spark, source):
    rng = random.Random(3)
    limit = Decimal("99999999.99")
    records = [
        row | {"platform_commission": rng.choice([limit, -limit, 1, 1, 1, None])}
        for row in odd_orders()
    ]
    forecast = customers.customer_value_forecast(spark, source(records))
    assert (
        forecast.where("predicted_cltv between 0 and 1e15").count()
        == forecast.count()
        > 50
    )


def test_customer_features_and_labels_match_reference_sql(spark, odd_dir):
    reference_sql = """SELECT customer_id, min(age) FILTER (age >= 0), count(*) FILTER (age BETWEEN -90 AND -1) = 0,
            coalesce(sum(platform_commission) FILTER (age BETWEEN 0 AND 89), 0),
            coalesce(sum(platform_commission) FILTER (age BETWEEN -90 AND -1), 0)
        FROM (SELECT *, date_diff('day', date, DATE '2024-09-30') AS age FROM raw_orders WHERE customer_id IS NOT NULL)
        GROUP BY customer_id HAVING max(age) >= 0 ORDER BY customer_id"""
    df = customers.churn_scores(spark, odd_dir).join(
        customers.customer_value_forecast(spark, odd_dir), "customer_id"
    )
    columns = ("customer_id", "recency_days", "churned", "recent_cltv", "actual_cltv")
    assert (
        collect_sorted(df, *columns) == connect(odd_dir).sql(reference_sql).fetchall()
    )
    assert (
        df.where(
            "churn_probability between 0 and 1 and predicted_cltv between 0 and 1e15"
        ).count()
        == df.count()
    )


def test_cashback_use_scores_beat_baseline_and_saved_model_scores_new_orders(
    spark, sample_dir, warehouse
):
    scores = cashback_use.cashback_use_scores(
        spark, sample_dir, warehouse.path
    ).toPandas()
    assert area_under_roc(scores.used, scores.use_probability) > 0.62
    assert ((scores.use_probability - scores.used) ** 2).mean() < scores.used.var(
        ddof=0
    )
    new_customer_df = clean_orders(
        create_df(spark, [order(customer_id=-1, gmv=None, cashback_gained=2)])
    )
    assert (
        0
        < cashback_use.score_grants(warehouse, new_customer_df).first().use_probability
        < 1
    )


def test_all_grants_after_cutoff_are_scored_and_labeled(spark, odd_dir):
    reference_sql = """SELECT index_id, customer_id, cashback_gained,
            coalesce(cashback_remaining_snapshot < cashback_gained, false)
        FROM raw_orders WHERE customer_id IS NOT NULL AND date > DATE '2024-06-30' AND cashback_gained > 0 ORDER BY 1"""
    scores = cashback_use.cashback_use_scores(spark, odd_dir).where(
        "use_probability between 0 and 1"
    )
    assert (
        collect_sorted(scores.drop("use_probability"))
        == connect(odd_dir).sql(reference_sql).fetchall()
    )


def test_cashback_training_and_scoring_spread_skewed_customer_across_tasks(
    untuned, tmp_path, monkeypatch
):
    records = [
        order(customer_id=max(key, 0), cashback_gained=2) for key in range(-1500, 100)
    ]
    warehouse = Warehouse(untuned, str(tmp_path))
    orders = clean_orders(create_df(untuned, records))
    task_shares = []

    def fake_fit(examples, label, features, family):
        task_shares.append(largest_task_share(examples))
        return regression.RegressionModel(family, {"intercept": 0.0})

    monkeypatch.setattr(regression, "fit", fake_fit)
    cashback_use.train_cashback_use_model(warehouse, orders)
    assert (
        max(
            *task_shares,
            largest_task_share(cashback_use.score_grants(warehouse, orders)),
        )
        < 0.3
    )


@pytest.mark.parametrize("rows", [2, 49])
@pytest.mark.parametrize("family", [regression.LOGISTIC, regression.POISSON])
def test_regression_fits_small_datasets(spark, rows, family):
    features = {"place": col("id") / rows, "constant": lit(1.0)}
    assert (
        regression.fit(
            spark.range(rows), col("id") >= rows // 2, features, family
        ).weights["place"]
        > 1
    )


def test_rfm_features_match_reference_sql(spark, odd_dir):
    reference_sql = """SELECT customer_id, date_diff('day', max(date), max(max(date)) OVER ()), count(order_id),
            coalesce(sum(gmv), 0)
        FROM raw_orders WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY customer_id ORDER BY 1"""
    assert (
        collect_sorted(segments.rfm_clusters(spark, odd_dir).drop("segment"))
        == connect(odd_dir).sql(reference_sql).fetchall()
    )


def test_zone_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    forecast = demand.zone_order_forecast(spark, sample_dir).toPandas()
    errors = (
        forecast[["predicted_orders", "baseline_orders"]].sub(
            forecast.actual_orders, axis=0
        )
        ** 2
    ).sum()
    assert errors.predicted_orders < 0.7 * errors.baseline_orders

    valid_rows = [
        row
        for row in read_raw_orders(sample_dir)
        if None not in (row["zone"], row["date"], row["order_id"])
    ]
    counts = Counter((row["zone"], row["date"]) for row in valid_rows)
    assert len(forecast) == 28 * len(
        {zone for zone, date in counts if date <= demand.CUTOFF}
    )
    for row in forecast.itertuples():
        seasonal_lag = datetime.timedelta(
            weeks=((row.order_date - demand.CUTOFF).days + 6) // 7
        )
        assert row.actual_orders == counts[row.zone, row.order_date]
        assert row.baseline_orders == counts[row.zone, row.order_date - seasonal_lag]


def test_zone_forecast_is_robust_to_single_day_spike(spark, source):
    dates = [
        str(demand.CUTOFF - datetime.timedelta(days=offset)) for offset in range(140)
    ]
    records = [
        order(date, zone=zone) for date in dates for zone in "AB" for _ in range(5)
    ]
    forecast = demand.zone_order_forecast(
        spark, source(records + [order(dates[40], zone="A") for _ in range(700)])
    )
    assert [
        value for (value,) in collect_sorted(forecast, "predicted_orders")
    ] == pytest.approx([5] * 56, rel=0.1)


@pytest.mark.parametrize(
    ("job", "cutoff", "columns"),
    [
        (
            customers.churn_scores,
            customers.CUTOFF,
            ["customer_id", "churn_probability"],
        ),
        (
            customers.customer_value_forecast,
            customers.CUTOFF,
            ["customer_id", "predicted_cltv"],
        ),
        (
            demand.zone_order_forecast,
            demand.CUTOFF,
            ["zone", "order_date", "predicted_orders"],
        ),
        (
            recommendations.store_recommendations,
            recommendations.CUTOFF,
            ["customer_id", "place", "store_name", "score"],
        ),
    ],
)
def test_forecasts_do_not_leak_post_cutoff_data(
    spark, data_root, source, job, cutoff, columns
):
    full_dir = str(data_root / "sf0.001")
    truncated_dir = source(
        [
            row
            for row in read_raw_orders(full_dir)
            if row["date"] and row["date"] <= cutoff
        ]
    )
    full_rows, truncated_rows = (
        collect_sorted(job(spark, path), *columns) for path in (full_dir, truncated_dir)
    )
    assert [row[:-1] for row in full_rows] == [row[:-1] for row in truncated_rows]
    assert [row[-1] for row in full_rows] == pytest.approx(
        [row[-1] for row in truncated_rows]
    )


def test_cashback_scores_do_not_leak_post_cutoff_balances(spark, data_root, source):
    records = read_raw_orders(str(data_root / "sf0.001"))
    masked_records = [
        (
            row | {"cashback_remaining_snapshot": None}
            if row["date"] and row["date"] > cashback_use.CUTOFF
            else row
        )
        for row in records
    ]
    original_df, masked_df = (
        cashback_use.cashback_use_scores(spark, source(rows))
        for rows in (records, masked_records)
    )
    columns = ("index_id", "use_probability")
    assert dict(collect_sorted(original_df, *columns)) == pytest.approx(
        dict(collect_sorted(masked_df, *columns))
    )


def collect_recommended_and_ordered(spark, data_dir: str) -> tuple[dict, dict, dict]:
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for row in read_raw_orders(data_dir):
        if None not in (row["customer_id"], row["date"], row["store_name"]):
            (train if row["date"] <= recommendations.CUTOFF else holdout)[
                row["customer_id"]
            ].add(row["store_name"])
    for customer_id, *recommendation in collect_sorted(
        recommendations.store_recommendations(spark, data_dir)
    ):
        recommended[customer_id].append(recommendation)
    return recommended, train, holdout


def test_recommends_up_to_five_unseen_stores_per_customer(spark, odd_dir):
    recommended, train, _ = collect_recommended_and_ordered(spark, odd_dir)
    stores = set().union(*train.values())
    for customer_id, seen in train.items():
        ranks, names, scores = (
            zip(*recommended[customer_id]) if recommended[customer_id] else ((), (), ())
        )
        assert ranks == tuple(range(1, min(5, len(stores - seen)) + 1)) and list(
            scores
        ) == sorted(scores, reverse=True)
        assert len(set(names)) == len(names) and set(names) <= stores - seen


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    recommended, train, holdout = collect_recommended_and_ordered(spark, sample_dir)
    popularity = Counter(store for stores in train.values() for store in stores)
    ranked_stores = sorted(popularity, key=lambda store: (-popularity[store], store))
    baseline_recs = {
        key: [store for store in ranked_stores if store not in seen][:5]
        for key, seen in train.items()
    }
    baseline_hits = sum(
        store in holdout[key] for key, recs in baseline_recs.items() for store in recs
    )
    assert (
        sum(
            store in holdout[key]
            for key, recs in recommended.items()
            for _, store, _ in recs
        )
        > 1.5 * baseline_hits
    )


def test_clusters_converge_with_lower_inertia_than_single_feature_quintiles(
    spark, sample_dir
):
    result = (
        segments.rfm_clusters(spark, sample_dir)
        .toPandas()
        .sort_values("customer_id")
        .astype(float)
    )
    revenue = result.revenue.clip(lower=0)
    points = np.column_stack(
        [result.recency_days, np.log1p(result.order_count), np.log1p(revenue)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = [points[labels == label].mean(axis=0) for label in range(5)]
        return np.column_stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    def compute_inertia(labels: np.ndarray) -> float:
        return compute_squared_distances(labels)[np.arange(len(points)), labels].sum()

    labels = result.segment.to_numpy(int)
    quintile_labels = (
        feature.argsort(kind="stable").argsort() * 5 // len(points)
        for feature in points.T
    )
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.99
    assert compute_inertia(labels) <= 0.8 * min(map(compute_inertia, quintile_labels))


@pytest.mark.parametrize(
    ("values", "expected"), [([5, 5, 90], [0, 0, 1]), ([5, 5], [0, 0]), ([5], [0])]
)
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, source, values, expected
):
    data_dir = source(
        [order(customer_id=key, gmv=value) for key, value in enumerate(values)]
    )
    assert collect_sorted(
        segments.rfm_clusters(spark, data_dir), "customer_id", "segment"
    ) == list(enumerate(expected))


def test_uplift_recovers_treatment_effect_and_controls_for_selection_bias(
    spark, source
):
    rng, records = random.Random(1), [order("2024-06-30", customer_id=-1)]
    for customer_id in range(3000):
        is_frequent_buyer, is_treated = rng.random() < 0.5, rng.random() < 0.2
        in_biased_campaign = rng.random() < (0.6 if is_frequent_buyer else 0.1)
        campaigns = [
            "Works" if is_treated else None,
            "Favours the keen" if in_biased_campaign else None,
        ]
        records += [
            order("2024-03-10", customer_id=customer_id, promo_name=name)
            for name in campaigns
        ]
        records += [
            order("2024-01-10", customer_id=customer_id)
            for _ in range(4 * is_frequent_buyer)
        ]
        outcome_orders = 3 * is_frequent_buyer + is_treated + rng.randint(0, 1)
        records += [
            order("2024-04-10", customer_id=customer_id, platform_commission=2)
            for _ in range(outcome_orders)
        ]
    effects = {
        row.campaign_name: row
        for row in uplift.campaign_uplift(spark, source(records)).collect()
    }
    assert effects["Works"].is_clear and effects[
        "Works"
    ].extra_orders_per_user == pytest.approx(1, abs=0.1)
    assert effects["Works"].extra_commission == pytest.approx(
        2 * effects["Works"].extra_orders
    )
    assert effects["Favours the keen"].extra_orders_per_user == pytest.approx(
        0, abs=0.1
    )


def test_uplift_matches_users_in_strata_with_few_or_no_controls(spark, source):
    def build_orders(
        customer_id: int,
        march_count: int,
        april_count: int,
        campaign: str | None = None,
    ) -> list[dict]:
        march_orders = [
            order("2024-03-10", customer_id=customer_id, promo_name=campaign)
            for _ in range(march_count)
        ]
        return march_orders + [
            order("2024-04-10", customer_id=customer_id) for _ in range(april_count)
        ]

    one_control = build_orders(1, 1, 3, "Offer") + build_orders(2, 1, 1)
    no_controls = build_orders(3, 9, 5, "Offer")
    records = [*one_control, *no_controls, order("2024-05-31", customer_id=4)]
    result = uplift.campaign_uplift(spark, source(records))
    assert collect_sorted(result, "users", "matched_users", "extra_orders") == [
        (2, 2, (3 - 1) + (5 - 1))
    ]


def test_high_volume_partner_slightly_above_mean_refund_rate_is_not_flagged(
    spark, tmp_path
):
    refund_percent = {"Large": 14, "Other": 12, "Abusive": 60}
    base_records = [
        order(order_id=None, branch_name=branch, gmv=-10 if index < percent else 10)
        for branch, percent in refund_percent.items()
        for index in range(100)
    ]
    copy_ids = sequence(lit(1), when(col("branch_name") == "Abusive", 1).otherwise(500))
    df = create_df(spark, base_records).withColumn("copy", explode(copy_ids))
    df.withColumn("index_id", monotonically_increasing_id()).write.parquet(
        str(tmp_path / "raw_orders.parquet")
    )
    assert collect_sorted(
        abuse.promotion_abuse_scores(spark, str(tmp_path)).where("needs_review"),
        "orders",
    ) == [(100,)]


def test_abuse_scores_flag_repeated_abuse_but_not_one_duplicated_refund(spark, source):
    rng = random.Random(1)
    normal_orders = [
        order(
            customer_id=rng.randrange(300),
            branch_name=rng.choice("ABCDE"),
            gmv=-10 if rng.random() < 0.02 else 10,
        )
        for _ in range(3000)
    ]
    refunds = [
        order(customer_id=1000, branch_name=rng.choice("ABCDE"), gmv=-10)
        for _ in range(8)
    ]
    discounted_orders = [
        order(customer_id=rng.randrange(300), branch_name="F", discount=9)
        for _ in range(40)
    ]
    duplicates = [
        order(customer_id=1001, order_id=-1, branch_name="A", gmv=-10) for _ in range(8)
    ]
    scores = abuse.promotion_abuse_scores(
        spark, source(normal_orders + refunds + discounted_orders + duplicates)
    )
    flagged = collect_sorted(
        scores.where("needs_review"), "party_type", "orders", "main_sign"
    )
    assert flagged == [("customer", 8, "refunds"), ("partner", 40, "deep_discounts")]


def test_abuse_scores_flag_few_trial_market_parties_and_not_the_largest(
    spark, data_root, tmp_path
):
    (tmp_path / "raw_orders.parquet").symlink_to(
        data_root / "sf0.1/trial_orders.parquet"
    )
    scores = (
        abuse.promotion_abuse_scores(spark, str(tmp_path))
        .toPandas()
        .sort_values("orders")
    )
    for _, parties in scores.groupby("party_type"):
        assert (
            0 < parties.needs_review.mean() < 0.05 and not parties.needs_review.iloc[-1]
        )
