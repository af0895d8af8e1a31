"""Source data audits: column profiling, duplicate keys, amount reconciliation and late-arriving records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.money import (
    TOTAL_TYPE,
    sum_counts,
    or_zero,
    safe_divide,
    to_cents,
    sum_or_zero,
)
from tallyhouse.functions.orders import partner_id
from tallyhouse.models.orders import read_orders
from tallyhouse.operators.keyed import find_duplicate_keys
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.constants import create_literal_df
from tallyhouse.sources.readers import (
    read_delivered_orders,
    read_raw_orders,
    ensure_parallelism,
)
from tallyhouse.sources.schema import (
    AMOUNT_COLUMNS,
    ID_COLUMNS,
    SOURCE_SCHEMA,
    TEXT_COLUMNS,
)
from tallyhouse.storage import materialize


def _to_profile_value(column_index: int, name: str) -> Column:
    """Encode a value as a struct common to all columns. Numbers stay numeric, which is far cheaper than strings."""
    number, text = lit(None), lit(None)
    if name in TEXT_COLUMNS:
        text = col(name)
    elif name in AMOUNT_COLUMNS:
        number = to_cents(name)
    else:
        number = col(name) if name in ID_COLUMNS else unix_date(name)
    return struct(
        lit(column_index).alias("place"),
        number.cast("bigint").alias("number"),
        text.cast("string").alias("text"),
    )


def raw_orders_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: nulls, cardinality, top value count, padding, max length and negative amounts.

    All statistics are derived from value counts computed in a single scan.
    """
    columns = list(enumerate(SOURCE_SCHEMA.names))
    records = ensure_parallelism(read_raw_orders(spark, data_dir))
    unpivoted = records.select(
        inline(array(*(_to_profile_value(*column) for column in columns)))
    )
    by_value = unpivoted.groupBy("place", "number", "text")

    def value_count_if(condition: Column) -> Column:
        return when(condition, col("count"))

    text = col("text")
    has_value = isnotnull("number") | isnotnull("text")
    by_column = by_value.count().groupBy("place")
    stats = by_column.agg(
        F.sum("count").alias("row_count"),
        F.sum(value_count_if(~has_value)).alias("null_count"),
        count_if(has_value).alias("distinct_count"),
        F.max(value_count_if(has_value)).alias("top_count"),
        F.sum(value_count_if(text.startswith(" ") | text.endswith(" "))).alias(
            "padded_count"
        ),
        F.max(length(text)).alias("max_length"),
        F.sum(value_count_if(col("number") < 0)).alias("negative_count"),
    )
    name = col("column_name")
    return (
        create_literal_df(spark, columns, "place int, column_name string")
        .join(stats, "place", "left")
        .select(
            name,
            *(
                or_zero(metric).alias(metric)
                for metric in ("row_count", "null_count", "distinct_count", "top_count")
            ),
            when(name.isin(*TEXT_COLUMNS), or_zero("padded_count")).alias(
                "padded_count"
            ),
            "max_length",
            when(name.isin(*AMOUNT_COLUMNS), or_zero("negative_count")).alias(
                "negative_count"
            ),
        )
    )


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, distinct version count and overcounted revenue for each duplicated order ID."""
    records = read_delivered_orders(spark, data_dir).filter(isnotnull("order_id"))
    # Find duplicate IDs from the key column alone, so that only their records need a full-row comparison.
    duplicates = skew_join(
        records,
        materialize(find_duplicate_keys(records, ["order_id"])),
        ["order_id"],
        "index_id",
        "left_semi",
    )
    versions = duplicates.groupBy(
        *(name for name in SOURCE_SCHEMA.names if name != "index_id")
    ).agg(
        count("*").alias("records"),
        F.min("load_no").alias("first_load"),
        F.max("load_no").alias("last_load"),
        F.max("index_id").alias("latest_index_id"),
    )
    revenue = or_zero("gmv")
    return versions.groupBy("order_id").agg(
        F.sum("records").alias("records"),
        count("*").alias("versions"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
        F.max("latest_index_id").alias("latest_index_id"),
        (F.sum(revenue * col("records")) - max_by(revenue, "latest_index_id"))
        .cast(TOTAL_TYPE)
        .alias("excess_revenue"),
    )


def cost_share_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per violation: shares that don't sum to their total, or more cashback remaining than granted."""

    def build_rule(name: str, expected_col: str, *part_cols: str) -> Column:
        amounts = {
            "expected": or_zero(expected_col),
            "actual": sum(map(or_zero, part_cols[1:]), or_zero(part_cols[0])),
        }
        return struct(
            lit(name).alias("rule_name"),
            *(value.cast("decimal(18,2)").alias(key) for key, value in amounts.items()),
        )

    rules = array(
        build_rule(
            "discount_split",
            "discount",
            "platform_discount_share",
            "merchant_discount_share",
        ),
        build_rule(
            "cashback_split",
            "cashback_gained",
            "platform_cashback_share",
            "merchant_cashback_share",
        ),
        build_rule("cashback_remaining", "cashback_gained", "cashback_remaining"),
    )
    checks = read_orders(spark, data_dir).select(
        "index_id", "order_id", "store_name", "branch_name", inline(rules)
    )
    difference = (col("actual") - col("expected")).cast("decimal(18,2)")
    violations = checks.filter(
        (difference > 0)
        | ((difference < 0) & (col("rule_name") != "cashback_remaining"))
    )
    partner = partner_id().alias("partner_id")
    amounts = ("expected", "actual", difference.alias("difference"))
    return violations.select("index_id", "rule_name", "order_id", partner, *amounts)


def _get_daily_totals_and_watermarks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return record counts and revenue per load and date, and each load's watermark (max date in earlier loads)."""
    by_day = read_delivered_orders(spark, data_dir).groupBy("load_no", "date")
    daily_totals = materialize(
        by_day.agg(count("*").alias("records"), F.sum("gmv").alias("revenue"))
    )
    earlier_loads = Window.orderBy("load_no").rowsBetween(Window.unboundedPreceding, -1)
    return daily_totals, daily_totals.groupBy("load_no").agg(
        F.max(F.max("date")).over(earlier_loads).alias("mark")
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of records by days behind their load's watermark, with the cumulative share.

    Use it to choose the allowed lateness or lookback window needed to capture a given share of records.
    """
    daily_totals, watermarks = _get_daily_totals_and_watermarks(spark, data_dir)
    watermarked = daily_totals.join(watermarks, "load_no").dropna(
        subset=["date", "mark"]
    )
    delays = watermarked.groupBy(
        greatest(datediff("mark", "date"), lit(0)).alias("days_late")
    )
    delays = delays.agg(
        F.sum("records").alias("records"), sum_or_zero("revenue").alias("revenue")
    )
    cumulative, total = (
        F.sum("records").over(window)
        for window in (Window.orderBy("days_late"), Window.partitionBy())
    )
    return delays.withColumn("share_arrived", safe_divide(cumulative, total))


def load_mark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records and revenue that a date watermark would drop or duplicate in each load."""
    daily_totals, watermarks = _get_daily_totals_and_watermarks(spark, data_dir)
    day = col("date")
    watermark = col("mark")
    is_current_load = col("delivered_in") == col("load_no")
    delivered = daily_totals.withColumnRenamed("load_no", "delivered_in")
    current_load_days = watermarks.join(delivered, is_current_load)
    reread_days = watermarks.join(
        delivered, (day == watermark) & (col("delivered_in") < col("load_no"))
    )

    def count_records_if(condition: Column) -> Column:
        return sum_counts(when(condition, col("records")))

    is_late = is_current_load & (day < watermark)
    return (
        current_load_days.unionByName(reread_days)
        .groupBy("load_no", "mark")
        .agg(
            count_records_if(is_current_load).alias("records"),
            count_records_if(day.isNull()).alias("undated"),
            count_records_if(is_late).alias("before_mark"),
            count_records_if(is_current_load & (day == watermark)).alias("on_mark"),
            count_records_if(
                day.isNotNull() & (watermark.isNull() | (day > watermark))
            ).alias("after_mark"),
            count_records_if(~is_current_load).alias("reread"),
            sum_or_zero(when(is_late, col("revenue"))).alias("late_revenue"),
            sum_or_zero(when(~is_current_load, col("revenue"))).alias("reread_revenue"),
            F.max(when(is_late, datediff(watermark, day))).alias("max_days_late"),
        )
    )
