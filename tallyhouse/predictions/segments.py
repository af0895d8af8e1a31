"""Customer segmentation by k-means clustering on recency, frequency and revenue (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tallyhouse.functions.money import sum_or_zero
from tallyhouse.models.orders import read_customer_histories
from tallyhouse.storage import materialize

NUM_SEGMENTS = 5


def _standardize_features(
    customers: DataFrame, features: dict[str, Column]
) -> dict[str, Column]:
    """Scale features to zero mean and unit variance. Drop constant features, which can't separate customers."""
    moments = (
        struct(avg(feature), when(F.max(feature) > F.min(feature), stddev_pop(feature)))
        for feature in features.values()
    )
    return {
        name: (feature - mean) / stddev
        for (name, feature), (mean, stddev) in zip(
            features.items(), customers.agg(*moments).first()
        )
        if stddev
    }


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics and one of five k-means segments, numbered by ascending revenue.

    Order counts and revenue are log-transformed so that a few heavy buyers don't take up entire segments.
    """
    orders = read_customer_histories(spark, data_dir)
    recency = datediff(
        orders.agg(F.max("order_date")).scalar(), "last_order_date"
    ).alias("recency_days")
    totals = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        count("order_id").alias("order_count"),
        sum_or_zero("order_total").alias("revenue"),
    )
    customers = materialize(
        totals.select("customer_id", recency, "order_count", "revenue")
    )
    features = {
        "revenue": log1p(greatest("revenue", lit(0))),
        "frequency": log1p("order_count"),
        "recency": col("recency_days").cast("double"),
    }
    scaled_features = _standardize_features(customers, features)
    if not scaled_features:
        return customers.withColumn("segment", lit(0))

    training_data = customers.select(
        *(value.alias(name) for name, value in scaled_features.items())
    )
    training_data = (
        VectorAssembler(inputCols=list(scaled_features), outputCol="features")
        .transform(training_data)
        .select("features")
    )
    centroids = (
        KMeans(k=NUM_SEGMENTS, maxIter=100, tol=0.003, seed=1)
        .fit(training_data)
        .clusterCenters()
    )

    distances = [
        sum(
            (value - coordinate) ** 2
            for value, coordinate in zip(scaled_features.values(), centroid)
        )
        for centroid in sorted(centroid.tolist() for centroid in centroids)
    ]
    nearest_cluster = (
        array_position("distances", array_min("distances")).cast("int") - 1
    )
    return (
        customers.withColumn("distances", array(*distances))
        .withColumn("segment", nearest_cluster)
        .drop("distances")
    )
