"""Canonical, length-limited Huffman coding for arrays of IDs."""

from __future__ import annotations

import numpy as np

# A code plus its bit offset within its first byte must fit in a 32-bit word.
MAX_CODE_BITS = 24
_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths, limited to `max_bits`. Unused IDs get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids can't be coded in {max_bits} bits; at most {MAX_CODE_BITS} are allowed"
        )
    rarest_first = used_ids[np.argsort(counts[used_ids], kind="stable")]
    packages, levels = np.empty(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[rarest_first], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[rarest_first[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths. Codes are assigned in order of length, then ID."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths = lengths.astype(np.int64)
        self._width = max(int(lengths.max(initial=0)), 1)
        ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        spans = 1 << (self._width - lengths[ids])
        # Each code is left-aligned in a 64-bit word.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[ids] = (np.cumsum(spans) - spans).astype(np.uint64) << (
            64 - self._width
        )
        # Decoding table: maps the next `_width` bits to the ID and length of the code they start with.
        self._table = np.repeat(
            (ids << _LENGTH_BITS | lengths[ids]).astype(np.uint32), spans
        )

    def pack(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode `ids`, returning an MSB-first bitstream and the bit offset of each block of `block_ids` IDs."""
        lengths = self._lengths[ids]
        if not lengths.all():
            raise ValueError(
                "an id has no code; did the texts change after they were counted?"
            )
        bit_ends = np.cumsum(lengths)
        bit_offsets = bit_ends - lengths
        # Sum the codes that start in the same 32-bit word. The low 32 bits of each sum overflow into the next word.
        word_starts = np.searchsorted(
            bit_offsets, np.arange(0, bit_offsets[-1] + 1, 32)
        )
        sums = np.add.reduceat(
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64), word_starts
        )
        words = np.append(sums >> 32, np.uint64(0))
        words[1:] |= sums & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (bit_ends[-1] + 7) // 8],
            bit_offsets[::block_ids].copy(),
        )

    def unpack(
        self, packed: bytes, checkpoints: np.ndarray, block_ids: int
    ) -> np.ndarray:
        """Decode `block_ids` IDs from each checkpoint, vectorized across blocks with one table lookup per ID.

        If the final block is partial, the values after its last ID are arbitrary.
        """
        words = np.ndarray(len(packed), ">u4", packed + bytes(3), strides=1).astype(
            np.uint32
        )
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((block_ids, len(bit_offsets)), np.uint32)
        for row in entries:
            lookahead = words.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            self._table.take(lookahead >> (32 - self._width), mode="clip", out=row)
            bit_offsets += row & ((1 << _LENGTH_BITS) - 1)
        return (entries.T >> _LENGTH_BITS).ravel()
