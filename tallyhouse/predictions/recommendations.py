"""Popularity-based recommendations of stores that a customer hasn't ordered from yet.

Food is ordered locally, so the strongest signal is a store's popularity among customers with the
same home zone (the zone they mostly order in). Stores with no orders from those customers rank
lower, sorted by platform-wide popularity.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    mode,
    row_number,
    sequence,
)

from tallyhouse.functions.money import or_zero
from tallyhouse.models.orders import read_customer_histories
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.operators.running import (
    overall_max,
    running_count,
    with_running_columns,
)
from tallyhouse.operators.skew import skew_join
from tallyhouse.storage import materialize

CUTOFF = datetime.date(2024, 9, 30)
NUM_RECOMMENDATIONS = 5

_POSITIONS_PER_PAGE = 10_000


def _build_store_rankings(
    customer_stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each store's `position` and `score` per ranking. `chart` is the home zone, or null for platform-wide.

    Scores range from 1 to 2 in zone rankings and from 0 to 1 in the platform-wide ranking.
    """
    zone_stores = customer_stores.join(
        customers.filter(isnotnull("chart")), "customer_id"
    ).select("chart", "store_name")
    counts = materialize(
        union_by_name([zone_stores, customer_stores.select("store_name")])
        .groupBy("chart", "store_name")
        .count()
    )
    ranking_columns = {
        "position": running_count("store_name"),
        "best": overall_max("count"),
    }
    counts = counts.withColumn("rarity", -col("count"))
    rankings = with_running_columns(
        counts, "chart", ("rarity", "store_name"), ranking_columns
    )
    score = isnotnull("chart").cast("int") + col("count") / col("best")
    return rankings.select("chart", "position", "store_name", score.alias("score"))


def _explode_candidate_positions(customers: DataFrame) -> DataFrame:
    """Explode to one row per customer and `position`, paged to avoid skew: one account may have tried every store."""
    max_position = col("tried") + NUM_RECOMMENDATIONS
    page_start = col("first_of_page")
    pages = customers.withColumn(
        "first_of_page",
        explode(sequence(lit(1), max_position, lit(_POSITIONS_PER_PAGE))),
    )
    positions = sequence(
        page_start, least(max_position, page_start + _POSITIONS_PER_PAGE - 1)
    )
    return pages.repartition("customer_id", page_start).select(
        "customer_id", "chart", explode(positions).alias("position")
    )


def store_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Return the top five stores that each existing customer hadn't ordered from as of the cutoff.

    For a customer who has ordered from n stores, the top five are within a ranking's first n + 5 positions.
    Joining only those positions gives exact results without a cross join of customers and stores.
    """
    orders = read_customer_histories(spark, data_dir).filter(
        isnotnull("store_name") & (col("order_date") <= cutoff)
    )
    interactions = materialize(
        orders.groupBy("customer_id", "store_name").agg(
            mode("zone", True).alias("zone")
        )
    )
    customers = interactions.groupBy("customer_id").agg(
        mode("zone", True).alias("chart"), count("*").alias("tried")
    )
    customers = materialize(customers)
    customer_stores = interactions.drop("zone")
    rankings = materialize(_build_store_rankings(customer_stores, customers))

    zone_candidates = skew_join(
        _explode_candidate_positions(customers),
        rankings,
        ["chart", "position"],
        spread_by="customer_id",
    )
    ranking_sizes = materialize(
        rankings.groupBy("chart").agg(F.max("position").alias("length"))
    )
    fallback_customers = customers.join(ranking_sizes, "chart", "left").filter(
        or_zero("length") < col("tried") + NUM_RECOMMENDATIONS
    )
    fallback_positions = _explode_candidate_positions(fallback_customers).drop("chart")
    fallback_candidates = skew_join(
        fallback_positions,
        rankings.filter(isnull("chart")),
        ["position"],
        spread_by="customer_id",
    )
    candidates = union_by_name(
        [
            zone_candidates,
            fallback_candidates,
            customer_stores.withColumn("was_tried", lit(True)),
        ]
    ).groupBy("customer_id", "store_name")
    eligible = candidates.agg(
        F.max("score").alias("score"), count("was_tried").alias("was_tried")
    ).filter("was_tried = 0")

    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "store_name")
    )
    ranked = eligible.select("customer_id", rank.alias("place"), "store_name", "score")
    return ranked.filter(col("place") <= NUM_RECOMMENDATIONS)
