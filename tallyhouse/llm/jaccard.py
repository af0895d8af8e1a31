"""Exact Jaccard similarity self-join over word shingles, using T-occurrence search.

A set of n shingles can only be linked to sets that share at least T = threshold * n of them.

1. Deduplicate identical sets, keeping one representative and a copy count.
2. Prune sets with more than n - T shingles found in no other document, since they can't have links.
3. Group near-duplicates that would overflow a shard into a clique, whose internal links need no search.
4. Partition the sets into bounded index shards, colocating most similar sets and isolating each clique.
5. Route queries to shards by prefix filtering: linked sets must share one of their rarest shingles.
6. In each task, build a shard's inverted index and run a bounded batch of its queries with DivideSkip.
7. Emit link counts and one spanning edge per set, never all pairs, then compute connected components in Spark.

Steps 2 and 5 skip only guaranteed non-matches, and step 3 skips only guaranteed matches. Shingles are
compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrow_text import (
    TokenizedTexts,
    split_batches_by_size,
    is_space,
    get_utf8_buffers,
    window_hashes,
)
from tallyhouse.llm.cliques import find_cliques, count_intra_clique_links
from tallyhouse.llm.corpus import read_documents, row_key, temp_column_name
from tallyhouse.llm.divide_skip import InvertedIndex
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.operators.skew import HotKeys, skew_join, get_shuffle_partitions
from tallyhouse.storage.scratch import Scratch, materialize

# Step 2 samples only part of the hash range: the fraction of shingles a linked set may miss, plus this margin.
_SCREENING_MARGIN = 0.15
# Fixed per-set cost, added to the shingle count when sizing shards.
_SET_OVERHEAD = 100
_NO_CLIQUE = -1


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text, sorted ascending."""
    data, offsets = get_utf8_buffers(pc.ascii_lower(texts))
    words = TokenizedTexts.split(data, offsets, ~is_space(data))
    windows = window_hashes(words.hashes, width)
    for start, stop in itertools.pairwise(words.firsts.tolist()):
        if stop - start < width:
            yield window_hashes(words.hashes[start:stop], max(stop - start, 1))
        else:
            shingles = np.sort(windows[start : stop - width + 1])
            yield shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def _min_overlap(size: Column, ratio: Fraction) -> Column:
    """Compute `ceil(size * ratio)` using integer arithmetic."""
    return call_function(
        "div", size * ratio.numerator + (ratio.denominator - 1), lit(ratio.denominator)
    )


def _compute_set_metadata(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each document's shingle set `size`, `digest`, sampled shingles (`screened`) and unique `row` ID."""
    hash_cutoff = min(
        int((1 - threshold + _SCREENING_MARGIN) * 2**64) - 2**63, 2**63 - 1
    )

    def compute_metadata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            sets = list(shingle_sets(batch["text"], width))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "doc_id": batch["doc_id"],
                    "size": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in sets
                    ),
                    "screened": pa.array(
                        (shingles[shingles < hash_cutoff] for shingles in sets),
                        pa.list_(pa.int64()),
                    ),
                }
            )

    metadata = texts.mapInArrow(
        compute_metadata,
        "key string, doc_id long, size long, digest binary, screened array<long>",
    )
    return metadata.withColumn("row", monotonically_increasing_id())


def _deduplicate_sets(metadata: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its `node` ID, a representative `key`, `copies` and minimum document ID."""
    by_digest = metadata.filter(col("size") > 0).groupBy("digest", "size")
    return by_digest.agg(
        F.min("row").alias("node"),
        F.min("key").alias("key"),
        count("*").alias("copies"),
        F.min("doc_id").alias("first"),
    )


def _filter_candidate_sets(
    sets: DataFrame, metadata: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop sets with too many unshared shingles to reach `threshold`.

    Both counts are partially aggregated before their shuffles.
    """
    postings = metadata.select("row", explode("screened").alias("shingle"))
    doc_frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("row").alias("node")
    )
    unshared_counts = (
        doc_frequencies.filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    max_overlap = col("size") - coalesce("unshared", lit(0))
    candidates = sets.join(unshared_counts, "node", "left").filter(
        max_overlap >= _min_overlap(col("size"), threshold)
    )
    return candidates.select("key", "node", "size", "copies")


def _with_shingles(sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Recompute shingles for the given sets. Storing them for every document would take more space than the corpus."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingles = pa.array(
                shingle_sets(batch["text"], width), pa.list_(pa.int64())
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    sets_with_text = (
        texts.join(sets, "key")
        .dropDuplicates(["key"])
        .select("node", "size", "copies", "text")
    )
    return sets_with_text.mapInArrow(
        compute_shingles, "node long, size long, copies long, shingles array<long>"
    )


def _build_prefixes(
    sets: DataFrame, cliques: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Build each set's probe prefix (`seeks`) and index prefix (`offers`) from its rarest shared shingles.

    A set's probe prefix intersects the index prefix of every smaller set linked to it. The overlap is
    a larger fraction of the smaller set, so the index prefix can be shorter.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shingle_counts = scratch.materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    shared_postings = HotKeys.of(shingle_counts, ["shingle"], weight="count").join(
        postings, shingle_counts, spread_by="node"
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ].alias("shared")
    ordered_sets = shared_postings.groupBy("node", "size").agg(
        rarest_first, F.min("shingle").alias("anchor")
    )

    def slice_prefix(overlap_ratio: Fraction) -> Column:
        length = F.size("shared") - _min_overlap(col("size"), overlap_ratio) + 1
        return F.slice("shared", 1, greatest(length, lit(0)).cast("int"))

    probe_prefix = slice_prefix(threshold).alias("seeks")
    index_prefix = slice_prefix(2 * threshold / (1 + threshold)).alias("offers")
    prefixes = ordered_sets.select(
        "node", "size", "anchor", probe_prefix, index_prefix
    ).filter(F.size("seeks") > 0)
    return prefixes.join(cliques.select("node", "clique"), "node", "left").fillna(
        {"clique": _NO_CLIQUE}
    )


def _compute_salt_counts(df: DataFrame, key: str, capacity: int) -> DataFrame:
    """Compute how many salt buckets (`lanes`) each key needs to limit a bucket to about `capacity` shingles."""
    return df.groupBy(key).agg(
        ceil(F.sum(col("size") + _SET_OVERHEAD) / capacity).alias("lanes")
    )


def _salt() -> Column:
    return pmod(xxhash64("node"), "lanes")


def _assign_shards(prefixes: DataFrame, shard_shingles: int) -> DataFrame:
    """Assign a `shard` to each set with a non-empty index prefix.

    Near-duplicates usually have the same minimum shingle (`anchor`), so binning on it tends to colocate them.
    """
    indexable = prefixes.filter(F.size("offers") > 0)
    total_size = indexable.agg(F.sum(col("size") + _SET_OVERHEAD)).first()[0] or 1
    anchor_bin = pmod("anchor", lit(math.ceil(2 * total_size / shard_shingles)))
    # Each clique gets its own bin with a negative ID.
    clique_bin = when(col("clique") != _NO_CLIQUE, -1 - col("clique"))
    binned = indexable.withColumn("bin", coalesce(clique_bin, anchor_bin))
    with_salt_counts = skew_join(
        binned, _compute_salt_counts(binned, "bin", shard_shingles), ["bin"], "node"
    )
    return with_salt_counts.select(
        "node", "size", "clique", "offers", xxhash64("bin", _salt()).alias("shard")
    )


def _route_queries(
    prefixes: DataFrame, members: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Route each set to the shards that index one of its probe shingles for a set of compatible size.

    Shingles are joined to cliques before shards, so a set never fans out to its own clique's shards.
    """
    postings = members.select(
        "clique", "shard", "size", explode("offers").alias("shingle")
    )
    size_bounds = F.min("size").alias("smallest"), F.max("size").alias("largest")
    routing_table = scratch.materialize(
        postings.groupBy("shingle", "clique", "shard").agg(*size_bounds)
    )
    probes = prefixes.select(
        "node", "size", col("clique").alias("own"), explode("seeks").alias("shingle")
    )
    probes = skew_join(
        probes,
        routing_table.select("shingle", "clique").distinct(),
        ["shingle"],
        "node",
    )
    probes = scratch.materialize(
        probes.filter((col("own") == _NO_CLIQUE) | (col("own") != col("clique")))
    )
    is_size_compatible = (col("smallest") <= col("size")) & (
        col("largest") >= _min_overlap(col("size"), threshold)
    )
    routes = skew_join(probes, routing_table, ["shingle", "clique"], "node").filter(
        is_size_compatible
    )
    return routes.select("shard", "node", "size").distinct()


def search_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Match each query against the tile members that sort before it by size and node ID, so no pair is compared twice.

    Returns each linked set's count of linked documents and its component `root`, both local to this tile.
    """
    tile = tile.sort_by([("size", "ascending"), ("node", "ascending")])
    nodes, sizes, copies, sets = (
        tile[name].to_numpy() for name in ("node", "size", "copies", "shingles")
    )
    members, queries = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_member", "is_query")
    )
    index = InvertedIndex(sets[members])
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for query in queries:
        min_overlap = math.ceil(threshold * int(sizes[query]))
        start = np.searchsorted(sizes[members], min_overlap)
        stop = np.searchsorted(members, query)
        candidates, overlaps = index.search(sets[query], min_overlap, start, stop)
        union_sizes = sizes[members[candidates]] + sizes[query] - overlaps
        matches = members[candidates][
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        ]
        if len(matches):
            link_counts[query] += copies[matches].sum()
            link_counts[matches] += copies[query]
            roots_to_merge = np.append(roots[matches], roots[query])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _search(
    sets: DataFrame,
    members: DataFrame,
    routes: DataFrame,
    threshold: Fraction,
    capacity: int,
) -> DataFrame:
    """Run the similarity search on each tile: a shard paired with one salt bucket of its queries.

    Both are bounded in size, regardless of how many sets are similar to each other.
    """
    salt_counts = _compute_salt_counts(routes, "shard", capacity)
    queries = skew_join(routes, salt_counts, ["shard"], "node").withColumns(
        {"lane": _salt(), "role": lit("query")}
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    replicated_members = members.join(salt_counts, "shard").withColumns(
        {"lane": all_salts, "role": lit("member")}
    )
    role_flags = (
        F.max(col("role") == role).alias(f"is_{role}") for role in ("query", "member")
    )
    tiles = (
        union_by_name([queries, replicated_members])
        .groupBy("shard", "lane", "node")
        .agg(*role_flags)
        .join(sets, "node")
    )
    # A tile's compute cost isn't proportional to its byte size, so AQE must not coalesce small partitions.
    grouped_tiles = tiles.repartition(
        get_shuffle_partitions(sets.sparkSession), "shard", "lane"
    ).groupBy("shard", "lane")
    return grouped_tiles.applyInArrow(
        lambda tile: search_tile(tile, threshold), "node long, root long, links long"
    )


def _find_components(sets: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each set with its connected `component`, that component's minimum document ID and the link count per copy."""
    labels = connected_components(
        edges.select(col("node").alias("left"), col("root").alias("right"))
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = scratch.materialize(
        sets.join(labels.join(link_counts, "node"), "node", "left").select(
            *("digest", "first", "copies"),
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    return skew_join(labelled, component_ids, ["component"], "digest").drop(
        "first", "copies"
    )


def _cluster_documents(
    documents: DataFrame, width: int, similarity: float, shard_shingles: int
) -> DataFrame:
    """Cluster documents by Jaccard similarity.

    Returns `key`, `doc_id` and `size` per document, plus `component`, `component_id` and `n_links`,
    which are null for documents with no words.
    """
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "need a width of 1 or more, and a similarity above 0 and up to 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = documents.select(row_key().alias("key"), col("doc_id").cast("long"), "text")
    with Scratch(documents.sparkSession) as scratch:
        metadata = scratch.materialize(_compute_set_metadata(texts, width, threshold))
        sets = scratch.materialize(_deduplicate_sets(metadata))
        candidates = scratch.materialize(
            _filter_candidate_sets(sets, metadata, threshold)
        )
        candidates = scratch.materialize(_with_shingles(candidates, texts, width))
        cliques = scratch.materialize(
            find_cliques(candidates, threshold, shard_shingles, scratch)
        )
        prefixes = scratch.materialize(
            _build_prefixes(candidates, cliques, threshold, scratch)
        )
        members = scratch.materialize(_assign_shards(prefixes, shard_shingles))
        routes = scratch.materialize(
            _route_queries(prefixes, members, threshold, scratch)
        )
        search_results = _search(candidates, members, routes, threshold, shard_shingles)
        edges = scratch.materialize(
            union_by_name([search_results, count_intra_clique_links(cliques)])
        )
        doc_digests = metadata.select("key", "doc_id", "size", "digest")
        hot_digests = HotKeys.of(sets, ["digest"], "copies")
        return materialize(
            hot_digests.join(
                doc_digests, _find_components(sets, edges, scratch), "key", "left"
            ).drop("digest")
        )


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    shard_shingles: int = 100_000,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (its component's minimum ID) and `n_links`.

    Text is ASCII-lowercased and split on ASCII whitespace. A document's shingle set contains its
    distinct `width`-word sequences; shorter texts form a single shingle. Two documents are linked if
    their Jaccard similarity is at least `similarity`. Each task holds about `2 * shard_shingles` shingles.

    Documents with null text or no words have no links. Duplicate rows are linked to each other. Rows
    with a null ID are linked normally, but `component_id` is null only if the component has no other ID.
    All other columns are dropped.

    Exact duplicates add no search cost, and near-duplicates within half the distance threshold of
    their clique's centroid take one comparison each. Counting the links among g less similar
    near-duplicates takes O(g^2) work, distributed across tiles.
    """
    return _cluster_documents(documents, width, similarity, shard_shingles).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    shard_shingles: int = 100_000,
) -> DataFrame:
    """Return the document with the lowest ID in each `jaccard_components` component, unchanged.

    Null IDs sort last, and ties are broken by a hash of the text. Documents with no words are all
    kept, except that rows with the same ID and text are always deduplicated.
    """
    key_col = temp_column_name("key")
    clustered = _cluster_documents(documents, width, similarity, shard_shingles)
    groups = clustered.groupBy("component", when(col("component").isNull(), col("key")))
    keys_to_keep = groups.agg(
        F.min(struct(col("doc_id").isNull(), "doc_id", "key"))["key"].alias(key_col)
    )
    return (
        documents.withColumn(key_col, row_key())
        .join(keys_to_keep, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count, using three-word shingles and a Jaccard threshold of 0.9."""
    return jaccard_components(read_documents(spark, data_dir), width=3, similarity=0.9)
