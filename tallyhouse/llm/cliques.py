"""Detect cliques of near-duplicate sets without pairwise comparisons.

Jaccard distance is a metric. By the triangle inequality, any two sets within half the distance
threshold of the same centroid are linked, so one comparison per set covers all pairs. The choice of
centroids affects only performance: a set with no clique falls back to the regular similarity search.

Each input row is a set with `node`, `size`, `copies` and `shingles` (sorted ascending).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    struct,
)

from tallyhouse.operators.skew import HotKeys, skew_join
from tallyhouse.storage.scratch import Scratch

# Number of smallest shingle hashes used as join keys to match sets to candidate centroids.
_NUM_PROBES = 8


def _compute_centroids(
    sets: DataFrame, min_shingles: int, scratch: Scratch
) -> DataFrame:
    """Group sets by minimum shingle and compute each large group's centroid (`centre`).

    A centroid contains the shingles found in a majority of the group's sets, so it is less than twice
    their average size. Shingle counts are partially aggregated before the shuffle.
    """
    anchored = sets.withColumn("anchor", col("shingles")[0])
    groups = scratch.materialize(
        anchored.groupBy("anchor").agg(
            F.min("node").alias("clique"),
            count("*").alias("crowd"),
            F.sum("size").alias("load"),
        )
    )
    large_groups = groups.filter((col("load") > min_shingles) & (col("crowd") > 2))
    members = HotKeys.of(groups, ["anchor"], weight="crowd").join(
        anchored, large_groups, spread_by="node"
    )
    postings = members.select("clique", "crowd", explode("shingles").alias("shingle"))
    majority_shingles = (
        postings.groupBy("clique", "crowd", "shingle")
        .count()
        .filter(2 * col("count") > col("crowd"))
    )
    return majority_shingles.groupBy("clique", "crowd").agg(
        sort_array(collect_list("shingle")).alias("centre")
    )


def _explode_probe_shingles(column_name: str) -> Column:
    return explode(F.slice(column_name, 1, _NUM_PROBES)).alias("shingle")


def _assign_candidate_cliques(sets: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each set the largest candidate `clique` that shares a probe shingle with it.

    Using several probes lets a near-duplicate find its group even if an edit changed its minimum shingle.
    """
    largest = F.max("largest").alias("largest")
    centroid_probes = centroids.select(
        _explode_probe_shingles("centre"), struct("crowd", "clique").alias("largest")
    )
    matches = skew_join(
        sets.select("node", _explode_probe_shingles("shingles")),
        centroid_probes.groupBy("shingle").agg(largest),
        ["shingle"],
        "node",
    )
    return matches.groupBy("node").agg(largest).select("node", "largest.clique")


def find_cliques(
    sets: DataFrame, threshold: Fraction, min_shingles: int, scratch: Scratch
) -> DataFrame:
    """Return `node`, `copies` and `clique` for each set that belongs to a clique.

    Every pair in a clique has a similarity of at least `threshold`. Cliques are seeded from groups
    with more than `min_shingles` shingles in total. Clique IDs are non-negative.
    """
    centroids = scratch.materialize(_compute_centroids(sets, min_shingles, scratch))
    candidates = scratch.materialize(_assign_candidate_cliques(sets, centroids))
    with_centroids = HotKeys.of(candidates, ["clique"]).join(
        sets.join(candidates, "node"), centroids, spread_by="node"
    )
    overlap = size(array_intersect("shingles", "centre")).cast("long")
    union_size = col("size") + size("centre") - overlap
    min_similarity = (1 + threshold) / 2
    is_near_centroid = (
        overlap * min_similarity.denominator >= union_size * min_similarity.numerator
    )
    return with_centroids.filter(is_near_centroid).select("node", "copies", "clique")


def count_intra_clique_links(cliques: DataFrame) -> DataFrame:
    """Return each `node` with its clique's `root` and its number of `links` to the other members' documents.

    Single-node cliques are omitted.
    """
    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("documents")
    )
    link_count = (col("documents") - col("copies")).alias("links")
    return (
        skew_join(cliques, totals, ["clique"], "node")
        .select("node", "root", link_count)
        .filter(col("links") > 0)
    )
