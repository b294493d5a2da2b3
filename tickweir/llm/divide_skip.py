"""T-occurrence search: find the records that appear in at least T of a query's posting lists.

DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches") splits off the L longest lists. A match must then appear in T - L of the short lists,
which are merged with a heap. Only those candidates are probed in the long lists, by binary search.
"""

import bisect
import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np

# The paper's cost of a binary search probe relative to a heap operation, used to derive L.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to the sorted IDs of the ``records`` (sets of tokens) that contain it."""

    def __init__(self, records: Sequence[np.ndarray]):
        self._size = len(records)
        record_ids = np.repeat(
            np.arange(self._size), [len(record) for record in records]
        )
        self._tokens, list_ids, self._lengths = np.unique(
            np.concatenate(records), return_inverse=True, return_counts=True
        )
        self._ends = np.cumsum(self._lengths)
        # Store all posting lists in one sorted array so that a single call can probe many of them.
        self._postings = np.sort(list_ids * self._size + record_ids)
        self._owners = self._postings % self._size

    def search(self, query: np.ndarray, min_overlap: np.ndarray) -> list[int]:
        """Return the IDs of records that share at least their ``min_overlap`` tokens with ``query``.

        Records whose ``min_overlap`` is 0 are skipped.
        """
        candidates = np.flatnonzero(min_overlap)
        if not len(candidates):
            return []
        threshold = int(min_overlap[candidates].min())
        list_ids = self._lists_of(query)
        if len(list_ids) < threshold:
            return []

        max_length = self._lengths[list_ids[-1]]
        num_long = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(max_length) + 1))
        )
        short_ids, long_ids = np.split(list_ids, [len(list_ids) - num_long])
        postings = (
            self._owners[self._ends[n] - self._lengths[n] : self._ends[n]]
            for n in short_ids
        )
        short_lists = [
            record_ids[min_overlap[record_ids] > 0].tolist() for record_ids in postings
        ]
        matches = []
        for record_id, count in merge_skip(short_lists, threshold - num_long):
            missing = min_overlap.item(record_id) - count
            if missing <= 0 or (
                missing <= num_long and self._probe(long_ids, record_id) >= missing
            ):
                matches.append(record_id)
        return matches

    def _lists_of(self, query: np.ndarray) -> np.ndarray:
        """Return the IDs of the query's posting lists, shortest first."""
        positions = np.searchsorted(self._tokens, query)
        in_bounds = positions < len(self._tokens)
        list_ids = positions[in_bounds][
            self._tokens[positions[in_bounds]] == query[in_bounds]
        ]
        return list_ids[np.argsort(self._lengths[list_ids], kind="stable")]

    def _probe(self, list_ids: np.ndarray, record_id: int) -> int:
        """Count how many of the given posting lists contain the record, using binary search."""
        keys = list_ids * self._size + record_id
        found = self._postings.take(np.searchsorted(self._postings, keys), mode="clip")
        return np.count_nonzero(found == keys)


def merge_skip(
    posting_lists: Sequence[list[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (record ID, count) for each record in at least ``threshold`` of the sorted lists."""
    heap = [
        (record_ids[0], list_id, 0)
        for list_id, record_ids in enumerate(posting_lists)
        if record_ids
    ]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        record_id, popped = heap[0][0], []
        while heap and heap[0][0] == record_id:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            yield record_id, len(popped)
            next_id = record_id + 1
        else:
            # No ID smaller than the head of the threshold-th list can appear in enough lists.
            while len(popped) < threshold - 1:
                popped.append(heapq.heappop(heap))
            next_id = heap[0][0]
        for _, list_id, position in popped:
            record_ids = posting_lists[list_id]
            position = bisect.bisect_left(record_ids, next_id, position)
            if position < len(record_ids):
                heapq.heappush(heap, (record_ids[position], list_id, position))
