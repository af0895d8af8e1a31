"""Four-week forecast of daily orders per zone.

The forecast is the product of the platform's recent level, last year's seasonal factor, the zone's
share, and the weekday's share within the zone. Each factor is estimated from as many orders as
possible. This beats a seasonal naive baseline because a single zone's daily count is mostly noise.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    isnotnull,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    when,
)

from tallyhouse.functions.money import sum_counts, or_zero, safe_divide
from tallyhouse.models.orders import read_orders
from tallyhouse.predictions import metrics
from tallyhouse.storage import Warehouse, materialize

CUTOFF = datetime.date(2024, 12, 3)
WEEK = 7
HORIZON_DAYS = 4 * WEEK
YEAR = 52 * WEEK

# Exponential decay half-lives in weeks: short for the level, long for the zone and weekday shares.
_LEVEL_HALF_LIFE = 2
_SHARE_HALF_LIFE = 10
# Strength of the prior, in orders, that shrinks a zone's weekday shares toward the platform's.
_PRIOR_ORDERS = 2_000
_MAX_SEASONAL_FACTOR = 1.3
# Cap daily counts at this multiple of the zone's p90. Spikes, such as a single-date backfill, aren't expected to recur.
_SPIKE_FACTOR = 3


def _aggregate_by_zone_weekday(orders: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Aggregate weighted history, last week's orders and post-cutoff actuals by zone and weekday (`slot`)."""
    daily_counts = orders.groupBy(
        "zone", datediff("order_date", lit(cutoff)).alias("day")
    ).count()
    day = col("day")
    actual = col("count")
    capped = col("usual_count")
    p90_count = percentile(when(day <= 0, actual), 0.9).over(Window.partitionBy("zone"))
    daily_counts = daily_counts.withColumn(
        "usual_count", least(actual, p90_count * _SPIKE_FACTOR)
    )

    def weekly_ewma(half_life: int, end_day: int = 0) -> Column:
        """Return the exponentially weighted weekly mean. The weights of all weeks up to `end_day` sum to 1."""
        decay = 0.5 ** (1 / half_life)
        return F.sum(
            when(
                day <= end_day,
                capped * (1 - decay) * F.pow(lit(decay), floor((end_day - day) / WEEK)),
            )
        )

    weekly_actuals = [
        sum_counts(when(ceil(day / WEEK) == week, actual))
        for week in range(HORIZON_DAYS // WEEK + 1)
    ]
    return daily_counts.groupBy("zone", pmod(day - 1, lit(WEEK)).alias("slot")).agg(
        or_zero(weekly_ewma(_LEVEL_HALF_LIFE)).alias("level"),
        or_zero(weekly_ewma(_SHARE_HALF_LIFE)).alias("usual"),
        weekly_ewma(_LEVEL_HALF_LIFE, end_day=-YEAR).alias("level_last_year"),
        F.sum(
            when((day + YEAR).between(1, HORIZON_DAYS), capped * WEEK / HORIZON_DAYS)
        ).alias("next_last_year"),
        array(*weekly_actuals).alias("weeks"),
        (F.min(day) <= 0).alias("known"),
    )


def _seasonal_factor(level_last_year: float, next_last_year: float) -> float:
    """Return last year's change over the same weeks, clamped and damped in case it was a launch or an outage."""
    ratio = next_last_year / level_last_year if level_last_year else 1.0
    return min(max(ratio, 1 / _MAX_SEASONAL_FACTOR), _MAX_SEASONAL_FACTOR) ** 0.5


def zone_order_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Return predicted, baseline (last week's) and actual daily orders per zone for the 28 days after the cutoff."""
    is_complete = isnotnull("order_date") & isnotnull("zone") & isnotnull("order_id")
    weekday_stats = materialize(
        _aggregate_by_zone_weekday(
            read_orders(spark, data_dir).filter(is_complete), cutoff
        )
    )
    weekday_aggs = (
        F.sum(when(col("slot") == slot, col("usual"))) for slot in range(WEEK)
    )
    level_aggs = (
        F.sum(name) for name in ("level", "level_last_year", "next_last_year")
    )
    level, level_last_year, next_last_year, *weekday_means = (
        value or 0.0 for value in weekday_stats.agg(*level_aggs, *weekday_aggs).first()
    )
    trend_factor = (
        level * _seasonal_factor(level_last_year, next_last_year) / sum(weekday_means)
        if sum(weekday_means)
        else 0.0
    )
    platform_shares = [
        orders / sum(weekday_means) if sum(weekday_means) else 1 / WEEK
        for orders in weekday_means
    ]

    zones = weekday_stats.groupBy("zone").agg(
        F.sum("usual").alias("zone_usual"), F.max("known").alias("zone_known")
    )
    zone_days = zones.filter("zone_known").withColumn(
        "day", explode(sequence(lit(1), lit(HORIZON_DAYS)))
    )
    zone_days = zone_days.withColumn("slot", pmod(col("day") - 1, lit(WEEK))).join(
        weekday_stats, ["zone", "slot"], "left"
    )
    prior = lit(_PRIOR_ORDERS / _SHARE_HALF_LIFE)
    weekday_share = safe_divide(
        or_zero("usual") + prior * get(lit(platform_shares), "slot"),
        col("zone_usual") + prior,
    )
    forecast = zone_days.select(
        "zone",
        date_add(lit(cutoff), "day").alias("order_date"),
        or_zero(get("weeks", ceil(col("day") / WEEK).cast("int"))).alias(
            "actual_orders"
        ),
        or_zero(get("weeks", 0)).alias("baseline_orders"),
        (col("zone_usual") * trend_factor * weekday_share).alias("predicted_orders"),
    )
    test_metrics = metrics.forecast_metrics(
        forecast, "actual_orders", "predicted_orders", "baseline_orders"
    )
    metrics.report_metrics(Warehouse(spark, warehouse_dir), "zone_orders", test_metrics)
    return forecast
