"""Splitting and hashing the texts of an Arrow batch at once, for use inside tasks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, to about `max_bytes` of `text` each. That bounds a task's working arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        firsts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for first, stop in itertools.pairwise([*firsts, len(batch)]):
            yield batch.slice(first, stop - first)


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result: pa.DataType
) -> Callable[[str], Column]:
    """A column function that passes the texts to `compute` in bounded batches."""

    def in_batches(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays([compute(batch["text"]) for batch in batches])

    return arrow_udf(in_batches, from_arrow_type(result))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; the last offset is the end. Null is empty."""
    _, offsets, data = (texts := texts.fill_null("").cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Outside ASCII, all counts as a letter but U+0080 to U+00BF and U+2000 to U+2FFF, which hold most signs."""
    found = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    for first_byte, length in ((0xC2, 2), (0xE2, 3)):
        found[
            np.minimum(
                np.flatnonzero(data == first_byte)[:, None] + np.arange(length),
                len(data) - 1,
            )
        ] = False
    return found


def _mix64(values: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, summed from its eight-byte chunks and their places."""
    chunks = (ends - starts + 7) >> 3
    first_chunks = np.cumsum(chunks) - chunks
    within = 8 * (np.arange(chunks.sum()) - np.repeat(first_chunks, chunks))
    used = np.minimum(np.repeat(ends - starts, chunks) - within, 8)
    eight_bytes_at = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    own_bytes = eight_bytes_at[np.repeat(starts, chunks) + within] << (
        64 - 8 * used
    ).view(np.uint64)
    return np.add.reduceat(
        _mix64(_mix64(own_bytes) + (within + used).view(np.uint64)), first_chunks
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """As `np.unique`, whose hash table takes several times the time and memory of this sort."""
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A signed 64-bit hash of every run of `width` word hashes."""
    count = max(len(words) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(width):
        combined = (
            combined * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + count]
        )
    return _mix64(combined).view(np.int64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts: their byte spans and hashes. Text i has those from `firsts[i]` to `firsts[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(
        cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
    ) -> TokenizedTexts:
        """Words are the runs of bytes that are `in_word`, within one text."""
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = in_word[:-1] & in_word[1:]
        joined[offsets] = False
        starts = np.flatnonzero(in_word & ~joined[:-1])
        ends = np.flatnonzero(in_word & ~joined[1:]) + 1
        return cls(
            starts,
            ends,
            hash_spans(data, starts, ends),
            np.searchsorted(starts, offsets),
        )
