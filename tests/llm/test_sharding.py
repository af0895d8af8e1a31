from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.sharding import (
    SlotMap,
    balance_slots,
    document_shards,
    shard_documents,
    write_shards,
)
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.samples import largest_task_share, collect_sorted


def has_contiguous_positions(sharded_pdf, position_column: str = "place") -> bool:
    return all(
        sorted(positions) == list(range(len(positions)))
        for _, positions in sharded_pdf.groupby("shard")[position_column]
    )


def test_shards_preserve_texts_balance_bytes_and_colocate_duplicates(spark, data_root):
    stored_pdf = (
        document_shards(spark, str(data_root / "sf0.01"))
        .toPandas()
        .sort_values("doc_id")
    )
    source_table = pq.read_table(data_root / "sf0.01/documents.parquet").sort_by(
        "doc_id"
    )
    texts = [text.encode() for text in source_table["text"].to_pylist()]
    assert list(zip(stored_pdf["size"], stored_pdf.text_crc32)) == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    shard_sizes = stored_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and shard_sizes.max() < 1.01 * shard_sizes.min()
    )
    assert (
        has_contiguous_positions(stored_pdf, "slot")
        and stored_pdf.groupby("text_crc32").shard.nunique().max() == 1
    )


def test_hot_key_is_distributed_across_shards_and_tasks(spark, tmp_path):
    skewed_df = documents(
        spark,
        [(doc_id, generate_text(doc_id % 3 and doc_id, 10)) for doc_id in range(1500)],
    )
    sharded_df = shard_documents(skewed_df, 8, str(tmp_path))
    sharded_pdf = sharded_df.toPandas()
    shard_sizes = sharded_pdf.groupby("shard").n_chars.sum()
    assert (
        shard_sizes.max() < 1.02 * shard_sizes.min()
        and has_contiguous_positions(sharded_pdf)
        and largest_task_share(sharded_df) < 0.2
    )


def test_rebalancing_saves_new_version_and_moves_only_reassigned_slots(spark, tmp_path):
    docs_df = documents(
        spark,
        [(doc_id, generate_text(doc_id, 5 + doc_id % 40)) for doc_id in range(1000)],
    )
    path = str(tmp_path)
    assignments = (
        shard_documents(docs_df, num_shards, path).toPandas()
        for num_shards in (4, 4, 5)
    )
    initial_pdf, rerun_pdf, rebalanced_pdf = (
        pdf.set_index("doc_id").sort_index() for pdf in assignments
    )
    assert (
        initial_pdf.equals(rerun_pdf)
        and set(rebalanced_pdf.map_version) == {2}
        and initial_pdf.virtual_slot.equals(rebalanced_pdf.virtual_slot)
    )
    moved_pdf = rebalanced_pdf[rebalanced_pdf.shard != initial_pdf.shard]
    assert set(moved_pdf.shard) == {4} and moved_pdf.n_chars.sum() == pytest.approx(
        rebalanced_pdf.n_chars.sum() / 5, rel=0.03
    )
    initial_map = SlotMap.load(spark, path, 1)
    latest_map = SlotMap.load(spark, path)
    assert set(moved_pdf.virtual_slot) <= set(latest_map.moved_slots(initial_map))
    with pytest.raises(FileExistsError):
        latest_map.save(spark, path)


def test_removing_shard_reassigns_only_its_slots():
    slot_bytes = np.random.default_rng(1).lognormal(5, 1, 4096)
    old_assignments = balance_slots(slot_bytes, 8, None, 0.01)
    new_assignments = balance_slots(slot_bytes, 7, old_assignments, 0.01)
    shard_sizes = np.bincount(new_assignments, slot_bytes)
    assert (
        len(shard_sizes) == 7
        and np.ptp(shard_sizes) <= 0.01 * shard_sizes.mean()
        and ((new_assignments != old_assignments) == (old_assignments == 7)).all()
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_and_clashing_columns_round_trip(spark, tmp_path, rows):
    docs_df = with_clashing_columns(
        documents(spark, rows), "row lane part shard place text_hash"
    )
    stored_df = write_shards(
        shard_documents(docs_df, 3, str(tmp_path / "maps")), str(tmp_path / "data")
    )
    assert collect_sorted(
        stored_df, "doc_id", "text", "lang", "source", "part"
    ) == sort_rows((*row, "mine") for row in rows)
    assert has_contiguous_positions(stored_df.toPandas())
