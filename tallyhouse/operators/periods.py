"""Forward-filling each key's state across missing periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    lead,
    lit,
    size,
    sort_array,
)


def collect_distinct_periods(df: DataFrame, period: Column) -> Column:
    """Collect the distinct non-null `period` dates into a sorted array literal. Its size is bounded by the date range."""
    periods = df.agg(sort_array(collect_set(period)).cast("array<string>")).first()[0]
    return lit(periods).cast("array<date>")


def forward_fill(
    df: DataFrame, key: str, period_col: str, periods: Column
) -> DataFrame:
    """Forward-fill each row across `periods` until the key's next row, without a join."""
    start = array_position(periods, col(period_col))
    end = coalesce(
        lead(start).over(Window.partitionBy(key).orderBy(period_col)), size(periods) + 1
    )
    with_periods = df.withColumn(period_col, F.slice(periods, start, end - start))
    return with_periods.withColumn(period_col, explode(period_col))
