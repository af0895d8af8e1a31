"""Hash sharding with fixed virtual slots.

Each record is permanently hashed to one of a few thousand virtual slots. A small, versioned map
assigns slots to shards so that the shards are roughly equal in bytes. Rebalancing updates the map,
so only the records in reassigned slots move.
"""

from __future__ import annotations

import dataclasses
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import array_literal, read_table, unpack_row, text_or_empty
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import Scratch, freeing_shuffle_files, new_shared_folder

# Bounds driver memory, since planning holds a few numbers per slot.
MAX_SLOTS = 65_536
# Skewed slots are split into buckets so that several tasks can share them, this many per task's share of the bytes.
_BUCKETS_PER_TASK = 8
# Identical texts are co-located unless they would exceed this fraction of a shard.
_MAX_GROUP_SHARE = 1 / 2


@dataclass(frozen=True)
class SlotMap:
    version: int
    shards: int
    shard_of_slot: tuple[int, ...]
    # Hashes of texts with too many duplicates for one slot. Those records are salted with their id.
    spread_texts: tuple[int, ...] = ()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write this version to the folder. Raises `FileExistsError` if another writer saved it first."""
        Folder(spark, path).create_once(
            f"v{self.version}.json", json.dumps(dataclasses.asdict(self))
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version. By default, load the latest, or return None if the folder has none."""
        folder = Folder(spark, path)
        versions = (
            int(match[1])
            for name in folder.names()
            if (match := re.fullmatch(r"v(\d+)\.json", name))
        )
        if not (version := version or max(versions, default=None)):
            return None
        fields = json.loads(folder.read_text(f"v{version}.json"))
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }
        )

    def moved_slots(self, previous: SlotMap) -> list[int]:
        pairs = zip(previous.shard_of_slot, self.shard_of_slot, strict=True)
        return [
            slot
            for slot, (old_shard, new_shard) in enumerate(pairs)
            if old_shard != new_shard
        ]


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the record terminator."""
    return octet_length(text_or_empty()).cast("long") + 1


def _hash_documents(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    return documents.select(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash"), *extra_columns
    )


def _virtual_slot(num_slots: int, skewed_hashes: Sequence[int]) -> Column:
    salt = when(col("text_hash").isin(*skewed_hashes), col("doc_id"))
    return pmod(xxhash64("text_hash", salt), lit(num_slots)).cast("int")


def _compute_slot_sizes(
    sizes: DataFrame, num_slots: int, skewed_hashes: Sequence[int]
) -> np.ndarray:
    slot_bytes = np.zeros(num_slots)
    for slot, size in (
        sizes.groupBy(_virtual_slot(num_slots, skewed_hashes)).sum("size").collect()
    ):
        slot_bytes[slot] = size
    return slot_bytes


def _find_oversized_groups(sizes: DataFrame, num_shards: int) -> tuple[int, ...]:
    """Return the text hashes of groups too large to co-locate. There are fewer than `2 * num_shards`."""
    max_bytes = _MAX_GROUP_SHARE * sizes.agg(F.sum("size")).scalar() / num_shards
    groups = (
        sizes.groupBy("text_hash")
        .agg(F.sum("size").alias("size"))
        .where(col("size") > max_bytes)
    )
    return tuple(sorted(group["text_hash"] for group in groups.collect()))


def balance_slots(
    slot_bytes: np.ndarray,
    num_shards: int,
    previous: Sequence[int] | None,
    tolerance: float,
) -> np.ndarray:
    """Assign each slot to a shard, making few changes to the `previous` assignments.

    Unassigned slots go to the least-loaded shard, largest first. Slots then move greedily to the
    least-loaded shard until loads differ by at most `tolerance` times the mean or no move helps.
    """
    assignments = (
        np.full(len(slot_bytes), num_shards)
        if previous is None
        else np.minimum(previous, num_shards)
    )
    unassigned = np.flatnonzero(assignments == num_shards)
    loads = np.bincount(assignments, slot_bytes, num_shards + 1)[:num_shards]
    for slot in unassigned[np.argsort(-slot_bytes[unassigned], kind="stable")]:
        # Assign empty slots round-robin, since later records may fill them.
        assignments[slot] = loads.argmin() if slot_bytes[slot] else slot % num_shards
        loads[assignments[slot]] += slot_bytes[slot]

    while np.ptp(loads) > tolerance * loads.mean():
        least_loaded = loads.argmin()
        # Proportional to how much each move would reduce the sum of squared loads.
        gains = slot_bytes * (loads[assignments] - loads[least_loaded] - slot_bytes)
        slot = gains.argmax()
        if gains[slot] <= 0:
            break
        loads[assignments[slot]] -= slot_bytes[slot]
        loads[least_loaded] += slot_bytes[slot]
        assignments[slot] = least_loaded
    return assignments


def _plan_partitions(
    buckets: pd.DataFrame, slot_map: SlotMap, num_tasks: int
) -> pa.Table:
    """Split the shards into partitions of roughly equal bytes.

    Returns each bucket's `shard`, partition (`part`) and that partition's row offset in the shard (`first_place`).
    """
    buckets["shard"] = np.array(slot_map.shard_of_slot, np.int32)[
        buckets["virtual_slot"]
    ]
    buckets = buckets.sort_values(["shard", "virtual_slot", "lane"])
    by_shard = buckets.groupby("shard")
    start_fraction = (by_shard["bytes"].cumsum() - buckets["bytes"]) / by_shard[
        "bytes"
    ].transform("sum")
    partitions_per_shard = -(-num_tasks // slot_map.shards)
    buckets["part"] = buckets["shard"] * partitions_per_shard + (
        start_fraction * partitions_per_shard
    ).astype(np.int32)
    buckets["first_place"] = (
        (by_shard["rows"].cumsum() - buckets["rows"])
        .groupby(buckets["part"])
        .transform("min")
    )
    return pa.Table.from_pandas(
        buckets.drop(columns=["rows", "bytes"]), preserve_index=False
    )


def _place(
    documents: DataFrame, sizes: DataFrame, slot_map: SlotMap, slot_bytes: np.ndarray
) -> DataFrame:
    """Assign each document its shard and its position within that shard.

    The broadcast layout has one row per slot, plus at most `_BUCKETS_PER_TASK` per task.
    """
    spark = documents.sparkSession
    num_tasks = get_shuffle_partitions(documents.sparkSession)
    bucket_counts = 1 + (
        _BUCKETS_PER_TASK * num_tasks * slot_bytes / max(slot_bytes.sum(), 1)
    ).astype(int)
    slot = _virtual_slot(len(slot_bytes), slot_map.spread_texts)
    keys = {
        "virtual_slot": slot,
        "lane": pmod(
            F.hash("doc_id", "text_hash"), array_literal(bucket_counts, "int")[slot]
        ),
    }
    buckets = (
        sizes.withColumns(keys)
        .groupBy(*keys)
        .agg(count("*").alias("rows"), F.sum("size").alias("bytes"))
    )
    layout = _plan_partitions(buckets.toArrow().to_pandas(), slot_map, num_tasks)

    keyed = _hash_documents(documents, struct("*").alias("row")).withColumns(keys)
    joined = keyed.join(broadcast(spark.createDataFrame(layout)), list(keys))
    row_number = F.row_number().over(
        Window.partitionBy("part").orderBy(*keys, "doc_id", "text_hash")
    )
    shard_columns = {
        "virtual_slot": col("virtual_slot"),
        "shard": col("shard"),
        "place": col("first_place") + row_number - 1,
        "map_version": lit(slot_map.version),
    }
    return unpack_row(
        joined.repartitionById(max(layout["part"].to_pylist(), default=0) + 1, "part"),
        shard_columns,
    )


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    map_path: str,
    num_slots: int = 4096,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `virtual_slot`, `shard`, `place` (a contiguous 0-based index within the shard) and `map_version`.

    The first call creates a map of `num_slots` slots in `map_path`. Later calls keep every record in its
    slot and save an updated map if `num_shards` has changed or shard sizes differ by more than
    `tolerance`. Rows are shuffled once, into balanced partitions that each hold a range of one shard.

    Identical texts share a slot, and therefore a shard, unless they would exceed half a shard. Null
    text is treated as empty. Duplicate rows get adjacent positions, and null ids sort first. Records
    are never split, so one very long text can make its shard the largest.
    """
    spark = documents.sparkSession
    slot_map = SlotMap.load(spark, map_path)
    num_slots = len(slot_map.shard_of_slot) if slot_map else num_slots
    if not 1 <= num_shards <= num_slots <= MAX_SLOTS:
        raise ValueError(f"need 1 <= shards <= slots <= {MAX_SLOTS}")
    with Scratch(spark) as scratch:
        sizes = scratch.materialize(
            _hash_documents(documents, record_size().alias("size"))
        )
        skewed_hashes = (
            slot_map.spread_texts
            if slot_map
            else _find_oversized_groups(sizes, num_shards)
        )
        slot_bytes = _compute_slot_sizes(sizes, num_slots, skewed_hashes)
        assignments = tuple(
            balance_slots(
                slot_bytes, num_shards, slot_map and slot_map.shard_of_slot, tolerance
            ).tolist()
        )
        if not slot_map or (num_shards, assignments) != (
            slot_map.shards,
            slot_map.shard_of_slot,
        ):
            slot_map = SlotMap(
                slot_map.version + 1 if slot_map else 1,
                num_shards,
                assignments,
                skewed_hashes,
            )
            slot_map.save(spark, map_path)
        return _place(documents, sizes, slot_map, slot_bytes)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write sharded documents to a new folder, partitioned by `shard`, and read them back."""
    with freeing_shuffle_files(sharded.sparkSession):
        sharded.sortWithinPartitions("shard", "place").write.parquet(
            path, partitionBy="shard", compression="zstd"
        )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


DEFAULT_NUM_SHARDS = 8


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight shards of roughly equal bytes and return each stored document's shard and position (`slot`)."""
    folder = new_shared_folder(spark, "shards")
    sharded = shard_documents(
        read_table(spark, data_dir, "documents"), DEFAULT_NUM_SHARDS, f"{folder}/maps"
    )
    return write_shards(sharded, f"{folder}/data").select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("place").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )
