from __future__ import annotations

import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.huffman import HuffmanCode, code_lengths
from tallyhouse.llm.token_files import (
    document_token_ids,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tallyhouse.llm.tokenizing import TextEncoder
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    with_clashing_columns,
)
from tests.samples import collect_sorted

SPACES = [
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u1680",
    "\u2003",
    "\u205f",
    "\u3000",
]
PIECES = [
    "a",
    "Zo",
    "é",
    "à",
    "ß",
    "ж",
    "×",
    "!",
    "9",
    "'s",
    "'",
    ".",
    ",",
    "🎉",
    "<|endoftext|>",
    *SPACES,
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    min_total_bits = min(
        np.dot(counts, lengths)
        for lengths in candidates
        if sum(0.5**length for length in lengths) <= 1
    )
    lengths = code_lengths(np.array([0, *counts]), max_bits)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() == 1
    )
    assert np.dot(counts, lengths[1:]) == min_total_bits


def test_canonical_codes_are_ordered_by_length_then_id():
    packed, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2])).pack(
        np.array([1, 4, 0, 3]), block_ids=2
    )
    assert packed == bytes([0b0_10_110_11, 0b1_0000000]) and list(checkpoints) == [0, 3]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(1, 20),
    st.sampled_from([6, 12, 20]),
)
def test_blocks_decode_independently(ids, block_ids, max_bits):
    code = HuffmanCode(
        code_lengths(np.isin(np.arange(40), ids) * 2 ** np.arange(40), max_bits)
    )
    packed, checkpoints = code.pack(np.array(ids), block_ids)
    blocks = code.unpack(packed, checkpoints[::-1], block_ids).reshape(-1, block_ids)[
        ::-1
    ]
    assert blocks.ravel()[: len(ids)].tolist() == ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(Path(tokenizer_file(name)).read_text())

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(PIECES), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, end_offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])
        ] == expected

    assert_matches_tokenizer()


def test_sample_corpus_round_trips_in_order(spark, data_root, plain_ids):
    source_table = pq.read_table(data_root / "sf0.001/documents.parquet").sort_by(
        "doc_id"
    )
    encoded = [plain_ids(text) for text in source_table["text"].to_pylist()]
    lengths = [len(ids) // 4 for ids in encoded]
    start_offsets = itertools.accumulate(lengths, initial=0)
    expected = zip(
        source_table["doc_id"].to_pylist(),
        start_offsets,
        lengths,
        map(zlib.crc32, encoded),
    )
    assert collect_sorted(
        document_token_ids(spark, str(data_root / "sf0.001"))
    ) == list(expected)


def test_edge_case_stream_is_contiguous_across_partitions_and_supports_range_reads(
    untuned, tmp_path, plain_ids
):
    docs_df = with_clashing_columns(
        documents(untuned, edge_case_rows()), "part ids start"
    )
    write_token_files(docs_df, str(tmp_path), tokenizer_file(), end_id=2, block_ids=64)
    stored_rows = read_token_files(untuned, str(tmp_path)).orderBy("start").collect()
    expected = sort_rows((row[0], plain_ids(row[1])) for row in edge_case_rows())
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == expected
    assert [(row.doc_id,) for row in stored_rows] == sort_rows(
        row[:1] for row in edge_case_rows()
    )
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        itertools.accumulate(row.n_tokens for row in stored_rows)
    )

    stream = b"".join(row.ids for row in stored_rows)
    assert (
        sum(map(len, pq.read_table(tmp_path / "segments")["packed"].to_pylist()))
        < len(stream) / 4
    )
    for start, stop in ((1, 1500), (70_001, 70_003), (5, 5)):
        chunks = collect_sorted(read_token_range(untuned, str(tmp_path), start, stop))
        assert b"".join(ids for _, ids in chunks) == stream[4 * start : 4 * stop]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, None)], [(1, 0, 1)])],
    ids=["no rows", "one end id"],
)
def test_writes_corpus_with_no_text(spark, tmp_path, rows, expected):
    write_token_files(documents(spark, rows), str(tmp_path), tokenizer_file(), end_id=2)
    assert (
        collect_sorted(read_token_files(spark, str(tmp_path)).drop("ids")) == expected
    )
