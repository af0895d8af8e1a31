"""Discount effectiveness: order value, margin and repeat purchases by discount depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    rank,
    unix_date,
    when,
)

from tallyhouse.functions.money import (
    sum_counts,
    or_zero,
    safe_divide,
    to_cents,
    sum_or_zero,
    integer_divide,
)
from tallyhouse.functions.orders import known_platform_spend
from tallyhouse.models.orders import read_customer_histories

BAND_WIDTH = 5
RETURN_WITHIN_DAYS = 30


def _discount_band() -> Column:
    """Round the discount percentage down to its band. Integer division keeps exactly 15% out of the 10% band."""
    discount_cents = to_cents("discount")
    total_cents = to_cents("order_total")
    band = (
        integer_divide(discount_cents * (100 // BAND_WIDTH), total_cents) * BAND_WIDTH
    )
    clamped_band = when(
        discount_cents.isNotNull(), least(greatest(band, lit(0)), lit(100))
    )
    return when(total_cents > 0, clamped_band).otherwise(0).cast("int")


def discount_depth_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order value, margin and 30-day repeats per 5-point discount band, for first vs. later order days.

    Repeat counts only include orders with a full 30-day observation window before the data ends.
    """
    orders = read_customer_histories(spark, data_dir)
    daily = orders.groupBy(
        "customer_id",
        unix_date("order_date").alias("day"),
        _discount_band().alias("band"),
    ).agg(
        count("*").alias("records"),
        count("order_total").alias("valued"),
        F.sum("order_total").alias("revenue"),
        F.sum(or_zero("platform_commission") - known_platform_spend()).alias("margin"),
    )
    window = Window.partitionBy("customer_id").orderBy("day")
    max_date = orders.agg(F.max("order_date")).scalar()
    next_order_day = F.max("day_of_next_row").over(window)
    daily = daily.withColumn("day_of_next_row", lead("day").over(window)).withColumns(
        {
            "first_day": rank().over(window) == 1,
            "came_back": (next_order_day - col("day")).between(1, RETURN_WITHIN_DAYS),
            "observed": when(
                col("day") + RETURN_WITHIN_DAYS <= unix_date(max_date), col("records")
            ),
        }
    )
    return daily.groupBy("band", "first_day").agg(
        F.sum("records").alias("records"),
        safe_divide(F.sum("revenue"), F.sum("valued")).alias("mean_order_total"),
        sum_or_zero("margin").alias("platform_net_revenue"),
        sum_counts("observed").alias("observed"),
        sum_counts(when(col("came_back"), col("observed"))).alias("returned"),
    )
