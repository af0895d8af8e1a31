"""Store a corpus as one stream of token ids, compressed with a canonical, length-limited Huffman code.

Folder layout:

- `segments/`: Parquet rows, each with the packed token ids of a batch of whole documents, those documents'
  ids and lengths, and the bit offset of every block of `block_ids` tokens. Blocks decode independently.
- `manifest.json`, written last: the code lengths and each partition's start offset in the stream.

Parquet is only a container, used so that Spark's commit protocol protects the files against executor loss.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.llm.arrow_text import split_batches_by_size
from tallyhouse.llm.corpus import array_literal, read_table
from tallyhouse.llm.huffman import HuffmanCode, code_lengths
from tallyhouse.llm.tokenizing import TextEncoder
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import Scratch, freeing_shuffle_files, new_shared_folder

_SEGMENT_METADATA_SCHEMA = "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>"
_RAW_SEGMENT_SCHEMA = f"{_SEGMENT_METADATA_SCHEMA}, raw binary"
_SEGMENT_SCHEMA = f"{_SEGMENT_METADATA_SCHEMA}, checkpoints array<long>, packed binary"
_SEGMENT_TEXT_BYTES = 4 << 20


def _write_segments(segments: DataFrame, path: str) -> None:
    """Write segments as Parquet.

    Rows are large and unique, so the page size is checked after every row and dictionary encoding is disabled.
    """
    options = {"parquet.page.size.row.check.min": 1, "parquet.enable.dictionary": False}
    with freeing_shuffle_files(segments.sparkSession):
        segments.write.options(**options).parquet(path)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return itertools.chain.from_iterable(batch.to_struct_array() for batch in batches)


def _tokenize_to_segments(
    texts: DataFrame, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize texts into ordered segments, each storing its `raw` ids in the smallest integer type that fits."""
    # A broadcast value lives as long as the Python worker, so its tasks can share one encoder and its word cache.
    broadcast = texts.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        start = 0
        for batch in split_batches_by_size(batches, _SEGMENT_TEXT_BYTES):
            ids, end_offsets = broadcast.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, end_offsets, end_id)
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "start_in_part": [start],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "doc_tokens": [
                        np.diff(end_offsets, prepend=0).astype(np.int64) + 1
                    ],
                    "raw": [ids.astype(np.min_scalar_type(ids.max())).tobytes()],
                }
            )
            start += len(ids)

    sort_keys = (col("doc_id").asc_nulls_last(), xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_texts.withColumn("part", spark_partition_id()).mapInArrow(
        encode, _RAW_SEGMENT_SCHEMA
    )


def _decode_raw_ids(segment: pa.StructScalar) -> np.ndarray:
    raw = segment["raw"].as_buffer()
    return np.frombuffer(raw, f"u{len(raw) // segment['n_tokens'].as_py()}")


def _count_token_frequencies(raw_segments: DataFrame) -> np.ndarray:
    """Count each token id across all documents. Each task, and then the final aggregation, emits one row per id."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for segment in _rows(batches):
            segment_counts = np.bincount(
                _decode_raw_ids(segment), minlength=len(totals)
            )
            totals = segment_counts + np.pad(
                totals, (0, len(segment_counts) - len(totals))
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    frequencies = (
        raw_segments.select("n_tokens", "raw")
        .mapInArrow(count_tokens, "id long, count long")
        .groupBy("id")
        .sum("count")
    )
    ids, totals = (column.to_numpy() for column in frequencies.toArrow().columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _compress_segments(
    raw_segments: DataFrame, lengths: np.ndarray, block_ids: int
) -> DataFrame:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            packed, checkpoints = zip(
                *(
                    code.pack(_decode_raw_ids(segment), block_ids)
                    for segment in _rows([batch])
                )
            )
            metadata = batch.drop_columns("raw")
            yield metadata.append_column(
                "checkpoints", pa.array(checkpoints)
            ).append_column("packed", pa.array(packed))

    return raw_segments.mapInArrow(pack, _SEGMENT_SCHEMA)


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    max_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Write every document's token ids to a new folder in ascending `doc_id` order, with `end_id` after each document.

    `tokenizer_file` is a `tokenizers` definition that the driver can read. Texts are sorted, tokenized
    once and staged in the shared folder. The token frequencies determine the optimal code of at most
    `max_bits` bits, which is then used to compress the segments without another shuffle.

    Null or empty text produces only `end_id`. Null document ids sort last, ties are broken by text hash,
    and duplicate rows are kept. A very long text produces a larger segment. Other columns are dropped.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), "text")
    with Scratch(spark) as scratch:
        _write_segments(
            _tokenize_to_segments(texts, tokenizer_file, end_id), scratch.path
        )
        raw_segments = spark.read.schema(_RAW_SEGMENT_SCHEMA).parquet(scratch.path)
        lengths = code_lengths(_count_token_frequencies(raw_segments), max_bits)
        _write_segments(
            _compress_segments(raw_segments, lengths, block_ids), f"{path}/segments"
        )

    tokens_by_partition = dict(
        _read_segments(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    sizes = (
        tokens_by_partition.get(partition, 0)
        for partition in range(max(tokens_by_partition, default=0) + 1)
    )
    manifest = {
        "end_id": end_id,
        "block_ids": block_ids,
        "part_starts": list(itertools.accumulate(sizes, initial=0)),
        "code_lengths": lengths.tolist(),
    }
    Folder(spark, path).create_once("manifest.json", json.dumps(manifest))


def _open_token_files(
    spark: SparkSession, path: str
) -> tuple[DataFrame, np.ndarray, int]:
    """Return the segments with their stream offset (`start`), the code lengths, and the block size in tokens."""
    manifest = json.loads(Folder(spark, path).read_text("manifest.json"))
    start = array_literal(manifest["part_starts"], "long")[col("part")] + col(
        "start_in_part"
    )
    segments = _read_segments(spark, path).withColumn("start", start)
    return segments, np.array(manifest["code_lengths"], np.uint8), manifest["block_ids"]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, stream offset (`start`), `n_tokens`, and `ids` as little-endian uint32 bytes."""
    segments, lengths, block_ids = _open_token_files(spark, path)

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for segment in _rows(batches):
            ids = code.unpack(
                segment["packed"].as_py(),
                segment["checkpoints"].values.to_numpy(),
                block_ids,
            )
            doc_tokens = segment["doc_tokens"].values
            offsets = np.concatenate([[0], np.cumsum(doc_tokens)])
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(ids.astype("<u4", copy=False)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": doc_tokens,
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_tokens), buffers),
                }
            )

    return segments.mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in [`start`, `stop`) as (`start`, `ids`) rows, decoding only the overlapping blocks."""
    segments, lengths, block_ids = _open_token_files(spark, path)

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for segment in _rows(batches):
            offset = segment["start"].as_py()
            first = max(start - offset, 0)
            last = min(stop - offset, segment["n_tokens"].as_py()) - 1
            checkpoints = segment["checkpoints"].values.to_numpy()[
                first // block_ids : last // block_ids + 1
            ]
            ids = code.unpack(segment["packed"].as_py(), checkpoints, block_ids)[
                first % block_ids :
            ]
            yield pa.record_batch(
                {
                    "start": [offset + first],
                    "ids": [ids[: last + 1 - first].astype("<u4").tobytes()],
                }
            )

    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    return segments.filter(overlaps_range).mapInArrow(unpack, "start long, ids binary")


def document_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as byte-level BPE ids, then read back each one's offset, token count and checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    path = new_shared_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_file, end_id=2
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
