"""Detect customers and partners with statistically anomalous promotion usage.

For each abuse indicator, a party's rate of flagged orders is compared with a tolerated rate, set well
above the platform average because legitimate behaviour also varies. The score is the log-likelihood
ratio of the two rates. The probability of reaching a score of s by chance is below exp(-s), so an
isolated flagged order scores low, a repeated pattern scores high, and volume alone adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    struct,
    when,
)

from tallyhouse.functions.money import or_zero, sum_or_zero
from tallyhouse.functions.orders import known_platform_spend
from tallyhouse.models.orders import deduplicate_orders, read_orders
from tallyhouse.storage import materialize

# Upper bound on the probability that normal behaviour is flagged for review.
FALSE_ALARM_RATE = 1e-4
# Odds up to this multiple of an indicator's platform-wide odds count as normal, regardless of order volume.
TOLERATED_ODDS_RATIO = 2.0


def _abuse_indicators() -> dict[str, Column]:
    order_total = col("order_total")

    def meets_threshold(amount_column: str, min_fraction: float) -> Column:
        return (
            (col(amount_column) > 0)
            & (order_total >= 0)
            & (col(amount_column) >= order_total * min_fraction)
        )

    return {
        "refunds": order_total < 0,
        "deep_discounts": meets_threshold("discount", 0.4),
        "rich_cashback": meets_threshold("cashback_gained", 0.25),
        "paid_with_cashback": meets_threshold("cashback_redeemed", 0.5),
        "loss_making_orders": known_platform_spend()
        > greatest("platform_commission", lit(0)),
    }


def _tolerated_share(indicator: str) -> Column:
    """Return an aggregate for the flagged order rate at `TOLERATED_ODDS_RATIO` times the group's odds of `indicator`."""
    weighted_count = TOLERATED_ODDS_RATIO * F.sum(indicator)
    return weighted_count / (weighted_count + F.sum("orders") - F.sum(indicator))


def _log_likelihood_ratio(
    flagged_count: Column, order_count: Column, tolerated_rate: Column
) -> Column:
    """Return the log-likelihood ratio if the observed rate exceeds the tolerated rate, otherwise 0."""

    def log_ratio_term(count: Column, rate: Column) -> Column:
        return when(count > 0, count * log(count / (order_count * rate))).otherwise(0.0)

    ratio = log_ratio_term(flagged_count, tolerated_rate) + log_ratio_term(
        order_count - flagged_count, 1 - tolerated_rate
    )
    return when(
        (flagged_count > order_count * tolerated_rate) & (tolerated_rate > 0),
        greatest(ratio, lit(0.0)),
    ).otherwise(0.0)


def promotion_abuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts per abuse indicator, the highest score and a review flag for each customer and partner.

    `platform_spend` is the financial exposure. Resent orders are deduplicated, so each counts once.
    """
    indicators = _abuse_indicators()
    parties = (
        struct(
            lit(party_type).alias("party_type"),
            col(f"{party_type}_id").cast("string").alias("party_id"),
        )
        for party_type in ("customer", "partner")
    )
    orders = deduplicate_orders(read_orders(spark, data_dir)).select(
        *(indicator.alias(name) for name, indicator in indicators.items()),
        known_platform_spend().alias("spend"),
        inline(array(*parties)),
    )
    counts = (
        orders.filter(isnotnull("party_id"))
        .groupBy("party_type", "party_id")
        .agg(
            F.count("*").alias("orders"),
            sum_or_zero("spend").alias("platform_spend"),
            *(count_if(name).alias(name) for name in indicators),
        )
    )
    counts = materialize(counts)
    tolerated_rates = counts.groupBy("party_type").agg(
        *(_tolerated_share(name).alias(f"tolerated_{name}") for name in indicators)
    )

    indicator_scores = {
        name: _log_likelihood_ratio(col(name), col("orders"), col(f"tolerated_{name}"))
        for name in indicators
    }
    score_structs = (
        struct(score.alias("score"), lit(name).alias("sign"))
        for name, score in indicator_scores.items()
    )
    # Broadcast the tolerated rates: there are only two rows, one per party type.
    scored = counts.join(broadcast(tolerated_rates), "party_type").withColumn(
        "strongest", array_max(array(*score_structs))
    )
    score = or_zero(col("strongest.score"))
    return scored.select(
        *counts.columns,
        score.alias("score"),
        when(score > 0, col("strongest.sign")).alias("main_sign"),
        (score > log(lit(len(indicators) / FALSE_ALARM_RATE))).alias("needs_review"),
    )
