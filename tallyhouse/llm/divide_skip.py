"""T-occurrence search over a single shard's inverted index (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# The paper's coefficient for the cost of probing a posting list relative to merging it.
_PROBE_COST = 0.0085


def merge_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield `(value, count)` for each value that appears in at least `threshold` posting lists.

    Each list must be non-empty and sorted ascending.
    """
    # Each heap entry packs a list's current value and the list's index into one integer.
    num_lists = len(posting_lists)
    heap = [
        values[0] * num_lists + list_idx
        for list_idx, values in enumerate(posting_lists)
    ]
    heapify(heap)
    while len(heap) >= threshold:
        target = heap[0] // num_lists + 1
        popped, limit = [], target * num_lists
        while heap and heap[0] < limit:
            popped.append(heappop(heap) % num_lists)
        if len(popped) >= threshold:
            yield target - 1, len(popped)
        else:
            # No value below the new heap top can reach the threshold, so advance the popped lists to it.
            popped += [
                heappop(heap) % num_lists for _ in range(threshold - 1 - len(popped))
            ]
            target = heap[0] // num_lists
        for list_idx in popped:
            values = posting_lists[list_idx]
            if values[-1] >= target:
                heappush(
                    heap, values[bisect_left(values, target)] * num_lists + list_idx
                )


class InvertedIndex:
    """Maps each shingle to the sorted IDs of the sets containing it. All posting lists share one sorted array."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._set_count = len(sets)
        self._shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._postings = np.sort(
            shingle_ids * len(sets)
            + np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
        )

    def search(
        self, query: np.ndarray, min_overlap: int, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and overlap counts for sets in `[start, stop)` sharing at least `min_overlap` shingles with `query`.

        Uses DivideSkip: a matching set must appear in enough of the short posting lists, so those are
        merged to generate candidates. The longest lists are probed only for those candidates.
        """
        shingle_ids = np.searchsorted(self._shingles, query)
        bases = (
            shingle_ids[self._shingles.take(shingle_ids, mode="clip") == query]
            * self._set_count
        )
        offsets = np.searchsorted(self._postings, bases + start)
        lengths = np.searchsorted(self._postings, bases + stop) - offsets
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths > 0)]
        if len(longest_first) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)

        num_long = min(
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
            min_overlap - 1,
        )
        long_indices = np.sort(longest_first[:num_long])
        short_indices = longest_first[num_long:]
        spans = zip(
            offsets[short_indices].tolist(),
            lengths[short_indices].tolist(),
            bases[short_indices].tolist(),
        )
        short_lists = [
            (self._postings[offset : offset + length] - base).tolist()
            for offset, length, base in spans
        ]
        candidates, counts = (
            np.array(list(merge_skip(short_lists, min_overlap - num_long)), np.int64)
            .reshape(-1, 2)
            .T
        )

        probes = bases[long_indices, None] + candidates
        counts = counts + (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        ).sum(0)
        return candidates[counts >= min_overlap], counts[counts >= min_overlap]
