"""Global percentile ranks and tiers without a single-partition sort.

A row's rank is the number of rows with a smaller value, divided by the number of other rows,
or 0 for a single row. Nulls sort last, and ties share a rank. Spark's `percent_rank` would need a
single partition for this, so this module computes cumulative counts of distinct values in blocks.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    percentile_approx,
    signum,
    sqrt,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, DecimalType

from tallyhouse.functions.money import from_cents, or_zero, safe_divide, to_cents
from tallyhouse.operators.keyed import null_safe_join
from tallyhouse.operators.merging import bundle
from tallyhouse.operators.skew import skew_join
from tallyhouse.storage.scratch import materialize

# Minimum percentile ranks for the top and middle tiers.
TOP_TIER_THRESHOLD = Fraction(70, 100)
MIDDLE_TIER_THRESHOLD = Fraction(30, 100)

_NULL_ORDINAL = 2**63 - 1
_WIDE_NULL_ORDINAL = Decimal(10**37)
_SKETCH_POINTS = 2_000


@dataclass(frozen=True)
class TierSpec:
    """The measure to rank by and the three labels of a tier column."""

    measure: str
    top: str = "top"
    middle: str = "middle"
    bottom: str = "bottom"

    def label(self, in_top: Column, in_middle_or_top: Column) -> Column:
        return (
            when(in_top, self.top)
            .when(in_middle_or_top, self.middle)
            .otherwise(self.bottom)
        )


def _to_ordinal(df: DataFrame, measure: str) -> Column:
    """Encode a date, count or amount as an order-preserving integer, with nulls last."""
    data_type = df.schema[measure].dataType
    if isinstance(data_type, DateType):
        ordinal = unix_date(measure)
    elif isinstance(data_type, DecimalType) and data_type.scale <= 2:
        if data_type.precision - data_type.scale > 16:
            return coalesce(
                (col(measure) * 100).cast("decimal(38,0)"), lit(_WIDE_NULL_ORDINAL)
            )
        ordinal = to_cents(measure)
    elif data_type.simpleString() in ("int", "bigint"):
        ordinal = col(measure)
    else:
        raise TypeError(
            f"{measure} is {data_type.simpleString()}; only dates, integers and money can be ranked"
        )
    return coalesce(ordinal.cast("bigint"), lit(_NULL_ORDINAL))


def _with_cumulative_weights(
    weights: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Given one `weight` per group and `ordinal`, return the weight `below` each ordinal and the group's `overall` weight.

    Values are bucketed into blocks by integer square root. This bounds both windows by the square root
    of the value range, regardless of row count: 200,000 entries for amounts up to 100 million.
    """
    weights = weights.withColumn(
        "block", floor(signum("ordinal") * sqrt(F.abs("ordinal")))
    )
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    all_blocks = preceding_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = weights.groupBy(*group_cols, "block").agg(F.sum("weight").alias("weight"))
    blocks = blocks.select(
        *group_cols,
        "block",
        or_zero(F.sum("weight").over(preceding_blocks)).alias("below_block"),
        F.sum("weight").over(all_blocks).alias("overall"),
    )
    preceding_values = (
        Window.partitionBy(*group_cols, "block")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weight_below = col("below_block") + or_zero(F.sum("weight").over(preceding_values))
    return null_safe_join(weights, blocks, [*group_cols, "block"]).select(
        *group_cols, "ordinal", weight_below.alias("below"), "overall"
    )


def _cumulative_value_counts(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows `below` each distinct value, and the rows `overall`, per group and measure."""
    ordinals = df.select(
        *by, *(_to_ordinal(df, measure).alias(measure) for measure in measures)
    )
    unpivoted = ordinals.unpivot(list(by), list(measures), "measure", "ordinal")
    counts = unpivoted.groupBy(*by, "measure", "ordinal").agg(
        count("*").alias("weight")
    )
    return _with_cumulative_weights(counts, [*by, "measure"])


def _join_on_ordinal(df: DataFrame, measure: str, lookup_df: DataFrame) -> DataFrame:
    """Join `lookup_df` on the ordinal of `measure`, salting frequent values to spread them across tasks."""
    with_ordinal = df.withColumn(
        "ordinal", _to_ordinal(df, measure).cast(lookup_df.schema["ordinal"].dataType)
    )
    return skew_join(
        with_ordinal, lookup_df, ["ordinal"], spread_by=struct(*df.columns)
    ).drop("ordinal")


def with_percent_ranks(df: DataFrame, ranks: Mapping[str, str]) -> DataFrame:
    """Add an exact percentile rank column for each `{rank column: measure}`. Scans `df` several times."""
    rank = coalesce(safe_divide("below", col("overall") - 1), lit(0.0))
    rank_lookup = materialize(
        _cumulative_value_counts(df, list(ranks.values())).select(
            "measure", "ordinal", rank.alias("rank")
        )
    )

    def add_rank(result: DataFrame, name: str) -> DataFrame:
        measure_ranks = rank_lookup.filter(col("measure") == ranks[name]).select(
            "ordinal", col("rank").alias(name)
        )
        return _join_on_ordinal(result, ranks[name], measure_ranks)

    return functools.reduce(add_rank, ranks, df)


def with_cumulative_share(df: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    """Add the share of the `amount_col` total contributed by rows with at least the current row's amount."""
    weights = df.groupBy(_to_ordinal(df, amount_col).alias("ordinal")).agg(
        F.sum(amount_col).alias("weight")
    )
    cumulative = _with_cumulative_weights(
        weights.withColumn("measure", lit(amount_col)), ["measure"]
    )
    share = safe_divide(col("overall") - col("below"), "overall")
    return _join_on_ordinal(
        df, amount_col, cumulative.select("ordinal", share.alias(output_col))
    )


def with_tiers(
    df: DataFrame, tiers: Mapping[str, TierSpec], by: Sequence[str] = ()
) -> DataFrame:
    """Add tier columns from exact ranks, over all rows or within each non-null group of `by`.

    Rank increases with the value, so each tier has an exact cutoff. Only the cutoffs are
    computed; the input rows are scanned twice but never shuffled.
    """

    def tier_cutoff(measure: str, threshold: Fraction) -> Column:
        other_row_count = col("overall") - 1
        meets_threshold = (other_row_count > 0) & (
            col("below") * threshold.denominator
            >= other_row_count * threshold.numerator
        )
        return F.min(
            when((col("measure") == measure) & meets_threshold, col("ordinal"))
        )

    cutoff_aggs = [
        tier_cutoff(spec.measure, threshold).alias(f"_{name}_{tier}")
        for name, spec in tiers.items()
        for tier, threshold in (
            ("top", TOP_TIER_THRESHOLD),
            ("middle", MIDDLE_TIER_THRESHOLD),
        )
    ]
    cutoffs = (
        _cumulative_value_counts(df, [spec.measure for spec in tiers.values()], by)
        .groupBy(*by)
        .agg(*cutoff_aggs)
    )
    if by:
        with_cutoffs = df.join(materialize(cutoffs), list(by))
    else:
        with_cutoffs = df.withColumns(
            {name: lit(cutoff) for name, cutoff in cutoffs.first().asDict().items()}
        )

    def tier_label(name: str, spec: TierSpec) -> Column:
        ordinal = _to_ordinal(df, spec.measure)
        return spec.label(
            ordinal >= col(f"_{name}_top"), ordinal >= col(f"_{name}_middle")
        ).alias(name)

    return with_cutoffs.select(
        *df.columns, *(tier_label(name, spec) for name, spec in tiers.items())
    )


def exact_amount_quantiles(
    df: DataFrame, amount_col: str, quantiles: Mapping[str, Fraction], by: Sequence[str]
) -> DataFrame:
    """Return each group's `records` count and, per quantile q, the smallest amount whose cumulative distribution is >= q.

    Amounts must be non-null. They are counted by value, so no task processes more than one block of distinct values.
    """
    counts = df.groupBy(*by, _to_ordinal(df, amount_col).alias("ordinal")).agg(
        count("*").alias("weight")
    )

    def quantile(probability: Fraction) -> Column:
        within_quantile = (col("below") == 0) | (
            col("below") * probability.denominator
            < col("overall") * probability.numerator
        )
        return from_cents(F.max(when(within_quantile, col("ordinal")))).cast(
            df.schema[amount_col].dataType
        )

    quantile_aggs = (
        quantile(probability).alias(name) for name, probability in quantiles.items()
    )
    return (
        _with_cumulative_weights(counts, by)
        .groupBy(*by)
        .agg(F.max("overall").alias("records"), *quantile_aggs)
    )


def with_approximate_tiers(df: DataFrame, tiers: Mapping[str, TierSpec]) -> DataFrame:
    """Approximate `with_tiers` using fixed-size quantile sketches, one per bundle of tasks.

    Only rows ranked within 0.001 of a threshold can be assigned to the wrong tier. Equal values
    still share a tier.
    """
    row_count = df.count()
    if row_count < 2:
        return df.withColumns({name: lit(spec.bottom) for name, spec in tiers.items()})

    ordinals = {
        name: _to_ordinal(df, spec.measure).cast("double")
        for name, spec in tiers.items()
    }
    probabilities = expr(
        f"array({', '.join(f'{(point + 0.5) / _SKETCH_POINTS}D' for point in range(_SKETCH_POINTS))})"
    )
    sketches = (
        percentile_approx(ordinal, probabilities, _SKETCH_POINTS).alias(name)
        for name, ordinal in ordinals.items()
    )
    bundles = df.groupBy(bundle()).agg(
        (count("*") / _SKETCH_POINTS).alias("weight"), *sketches
    )
    points = bundles.unpivot("weight", list(tiers), "tier", "points").withColumn(
        "ordinal", explode("points")
    )
    merged = _with_cumulative_weights(
        points.groupBy("tier", "ordinal").agg(F.sum("weight").alias("weight")), ["tier"]
    )

    # A rank meets a threshold if and only if its value exceeds the value at this sorted position.
    positions = (
        math.ceil(threshold * (row_count - 1)) - 0.5
        for threshold in (TOP_TIER_THRESHOLD, MIDDLE_TIER_THRESHOLD)
    )
    cutoffs_df = merged.groupBy("tier").agg(
        *(
            F.max(when(col("below") < position, col("ordinal")))
            for position in positions
        )
    )
    cutoffs = {name: (top, middle) for name, top, middle in cutoffs_df.collect()}
    return df.withColumns(
        {
            name: tiers[name].label(
                ordinal > cutoffs[name][0], ordinal > cutoffs[name][1]
            )
            for name, ordinal in ordinals.items()
        }
    )
