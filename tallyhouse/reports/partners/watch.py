"""Partner anomaly detection: declining order volume and deviations from the usual commission rate."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    date_sub,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    median,
    sqrt,
    unix_date,
    when,
)

from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.money import (
    TOTAL_TYPE,
    from_cents,
    or_zero,
    safe_divide,
    to_cents,
    integer_divide,
)
from tallyhouse.functions.orders import has_partner
from tallyhouse.models.orders import read_orders
from tallyhouse.operators.skew import skew_join
from tallyhouse.storage import materialize

RECENT_DAYS = 28
EARLIER_DAYS = 84
# Z-score threshold. The expected false positive rate is about one partner in 700.
DROP_ALERT_THRESHOLD = 3
# Days below this fraction of the median daily order count, or with a single order, are treated as misdated records.
TRADING_DAY_SHARE = 0.1


def last_trading_day(orders: DataFrame) -> datetime.date | None:
    """Return the latest date with normal order volume, ignoring outliers, or the median date if there is none."""
    daily_counts = materialize(
        orders.filter(isnotnull("order_date")).groupBy("order_date").count()
    )
    min_orders = daily_counts.agg(
        greatest(TRADING_DAY_SHARE * median("count"), lit(2))
    ).scalar()
    flagged_days = daily_counts.withColumn(
        "trading_day", when(col("count") >= min_orders, col("order_date"))
    )
    median_date = date_from_unix_date(
        floor(median(unix_date("order_date"))).cast("int")
    )
    iso_date = flagged_days.agg(
        coalesce(F.max("trading_day"), median_date).cast("string")
    ).first()[0]
    return iso_date and datetime.date.fromisoformat(iso_date)


def orders_by_period(orders: DataFrame, as_of: datetime.date | None) -> DataFrame:
    """Count `earlier_orders` and `recent_orders` per partner. Both date filters are pushed down to the scan."""
    end_date = date_literal(as_of)
    order_date = col("order_date")
    orders_in_range = orders.filter(
        (order_date > date_sub(end_date, RECENT_DAYS + EARLIER_DAYS))
        & (order_date <= end_date)
    )
    is_recent = order_date > date_sub(end_date, RECENT_DAYS)
    by_partner = orders_in_range.filter(has_partner() & isnotnull("order_id")).groupBy(
        "partner_id"
    )
    return by_partner.agg(
        count_if(~is_recent).alias("earlier_orders"),
        count_if(is_recent).alias("recent_orders"),
    )


def partner_sales_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime.date | None = None
) -> DataFrame:
    """Compare each partner's order count in the last four weeks with a baseline from the preceding twelve.

    The period ends on `as_of`, which defaults to the last trading day. Expected orders are scaled by
    the platform-wide trend, so seasonal dips don't trigger alerts. `drop_score` is the shortfall in
    standard deviations, so noise from low-volume partners doesn't trigger them either.
    """
    orders = read_orders(spark, data_dir)
    partners = materialize(orders_by_period(orders, as_of or last_trading_day(orders)))

    earlier = col("earlier_orders")
    recent = col("recent_orders")
    total = earlier + recent
    recent_share = partners.agg(safe_divide(F.sum(recent), F.sum(total))).scalar()
    z_score = or_zero(
        safe_divide(
            total * recent_share - recent,
            sqrt(total * recent_share * (1 - recent_share)),
        )
    )
    return partners.withColumns(
        {
            "expected_orders": safe_divide(earlier * recent_share, 1 - recent_share),
            "drop_score": z_score,
            "is_declining": z_score > DROP_ALERT_THRESHOLD,
        }
    )


def commission_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose commission is null or deviates from the partner's usual rate by more than one cent.

    The source has no contracted rates, so the usual rate is inferred as the whole percentage charged
    on a majority of the partner's sales with a commission. Without a majority, the rate is null. For
    those partners and for refunds, the shortfall is null and only missing commissions are reported.
    """
    orders = read_orders(spark, data_dir)
    is_sale = col("order_total") > 0
    total_cents = to_cents("order_total")
    commission_cents = to_cents("platform_commission")
    nearest_percent = integer_divide(
        commission_cents * 200 + total_cents, total_cents * 2
    ).alias("percent")
    sales_with_commission = orders.filter(
        has_partner() & is_sale & isnotnull("platform_commission")
    )
    rate_counts = (
        sales_with_commission.groupBy("partner_id", nearest_percent)
        .count()
        .groupBy("partner_id")
    )
    has_majority = F.max("count") * 2 > F.sum("count")
    usual_rates = materialize(
        rate_counts.agg(
            when(has_majority, max_by("percent", "count")).alias("usual_percent")
        )
    )

    expected_commission = when(
        is_sale, col("order_total") * from_cents("usual_percent")
    ).cast(TOTAL_TYPE)
    shortfall = (
        (expected_commission - or_zero("platform_commission"))
        .cast(TOTAL_TYPE)
        .alias("shortfall")
    )
    output_cols = (
        "index_id",
        "order_id",
        "partner_id",
        "order_total",
        "platform_commission",
        "usual_percent",
    )
    deviations = skew_join(
        orders, usual_rates, ["partner_id"], "index_id", "left"
    ).select(*output_cols, shortfall)
    return deviations.filter(
        isnull("platform_commission") | (F.abs("shortfall") * 100 > 1)
    )
