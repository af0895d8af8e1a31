"""Row-level business rules for order records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    lower,
    md5,
    to_binary,
    trunc,
    when,
)

# Sentinel values the source uses for a missing campaign, promotion code or expiry date.
NO_CAMPAIGN = "NO PROMO"
NO_PROMO_CODE = "0"
NO_EXPIRY = "0"

# The values of cashback_promo_status.
NO_CASHBACK = "No Cashback"
CASHBACK_USED = "Used The Promo"
CASHBACK_NOT_USED = "Not Used"


def partner_id() -> Column:
    """Return the MD5 of the raw store and branch names, or null if either is null.

    No separator is used because existing ids must stay valid, so ('ab', 'c') and ('a', 'bc')
    share an id. The partner directory lists such collisions.
    """
    return md5(concat("store_name", "branch_name"))


def pack_partner_id(col_name: str) -> Column:
    """Encode a `partner_id` as 16 bytes, since its hex form doesn't compress in shuffles."""
    return to_binary(col_name, lit("hex"))


def unpack_partner_id(col_name: str) -> Column:
    return lower(F.hex(col_name))


def discount_percentage(discount: Column, order_value: Column) -> Column:
    """Return the discount as a percentage of order value, or 0 for orders without a positive value."""
    percentage = (discount * 100).cast("double") / order_value.cast("double")
    return when(order_value > 0, percentage).otherwise(0.0)


def cashback_was_used() -> Column:
    return coalesce(col("cashback_remaining") < col("cashback_gained"), lit(False))


def cashback_status() -> Column:
    usage_status = when(cashback_was_used(), CASHBACK_USED).otherwise(CASHBACK_NOT_USED)
    return when(isnull("cashback_gained"), NO_CASHBACK).otherwise(usage_status)


def has_campaign() -> Column:
    return isnotnull("campaign_name") & (col("campaign_name") != NO_CAMPAIGN)


def has_customer_and_date() -> Column:
    """Check that an order has the customer id and date required for a customer's history."""
    return isnotnull("customer_id") & isnotnull("order_date")


def has_partner() -> Column:
    """Check for a non-null partner id using a predicate that can be pushed down to the Parquet scan."""
    return isnotnull("store_name") & isnotnull("branch_name")


def order_month() -> Column:
    return trunc("order_date", "month")


def platform_spend() -> Column:
    """Return the platform's promotion spend on the order, or null if either share is null."""
    return col("platform_discount_share") + col("platform_cashback_share")


def merchant_spend() -> Column:
    """Return the partner's promotion spend on the order, or null if either share is null."""
    return col("merchant_discount_share") + col("merchant_cashback_share")


def known_platform_spend() -> Column:
    """Like `platform_spend`, but treat null shares as zero."""
    return coalesce("platform_discount_share", lit(0)) + coalesce(
        "platform_cashback_share", lit(0)
    )
