"""Build a sharded training mix from raw documents: clean, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir). Its output is written to shared storage and read back as the
next stage's input, so losing an executor recomputes at most part of one stage. Every stage passes
extra columns through regardless of name, processes full texts, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_documents, read_table
from tallyhouse.llm.decontamination import drop_contaminated_documents
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.mixing import DEFAULT_MIX_CONFIG, mix_documents
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.sharding import DEFAULT_NUM_SHARDS, shard_documents
from tallyhouse.storage.scratch import Scratch, materialize, new_shared_folder


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, remove failing lines and recompute `n_chars`.

    Null and empty texts are dropped. Duplicate rows and nulls in other columns are kept.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Null ids sort last, and a text hash breaks ties. Duplicate rows are kept once; texts without words are kept.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; identical texts get the same result."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Null is a valid source and language. A null text has no words, and identical rows get the same number of copies.
    """
    return mix_documents(docs, **DEFAULT_MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position within it, overwriting any columns with the same names.

    Null text is treated as empty. Copies of a document get consecutive positions, and null ids sort first.
    """
    return shard_documents(
        docs, DEFAULT_NUM_SHARDS, new_shared_folder(spark, "slot-maps")
    )


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sharded training mix from the documents in `sf_dir`. Only the final stage's files are retained."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
