"""T-occurrence search over posting lists using DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_left
from itertools import pairwise

import numpy as np

from martkit.llm.ragged import RaggedArray

# Cost of a binary search probe relative to a heap step (mu in the paper). Determines how many
# posting lists are treated as long.
_PROBE_COST = 0.002


class InvertedIndex:
    """Map each token to a sorted posting list of the sets that contain it."""

    def __init__(self, sets: RaggedArray) -> None:
        self._size = len(sets)
        self._tokens, token_ids = np.unique(sets.values, return_inverse=True)
        self._postings = np.sort(token_ids * self._size + sets.owners())
        self._lengths = np.bincount(token_ids)
        self._starts = np.cumsum(self._lengths) - self._lengths

    def search(
        self, tokens: np.ndarray, min_overlaps: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Return each eligible set ``i`` containing at least ``min_overlaps[i]`` of the distinct tokens.

        Let T be the smallest required overlap. Up to T - 1 of the longest posting lists are
        excluded from the merge. A match must then occur often enough in the short lists, which are
        merged with a heap, and only those few candidates are looked up in the long lists by binary
        search.
        """
        positions = self._tokens.searchsorted(tokens)
        token_ids = positions[self._tokens.take(positions, mode="clip") == tokens]
        threshold = int(min_overlaps.min(where=eligible, initial=len(token_ids) + 1))
        if len(token_ids) < threshold:
            return np.empty(0, np.int64)
        token_ids = token_ids[np.argsort(-self._lengths[token_ids], kind="stable")]
        max_length = self._lengths[token_ids[0]]
        num_long = min(
            int(threshold / (_PROBE_COST * math.log2(max_length) + 1)), threshold - 1
        )

        short_list_matches = merge_skip(
            self._read(token_ids[num_long:], eligible), threshold - num_long
        )
        candidates, counts = np.array(short_list_matches, np.int64).reshape(-1, 2).T
        probes = token_ids[:num_long, None] * self._size + candidates
        hits = (
            self._postings.take(self._postings.searchsorted(probes), mode="clip")
            == probes
        )
        return candidates[counts + hits.sum(axis=0) >= min_overlaps[candidates]]

    def _read(self, token_ids: np.ndarray, eligible: np.ndarray) -> list[list[int]]:
        entries = RaggedArray.counting(self._lengths[token_ids])
        set_ids = (
            self._postings[self._starts[token_ids][entries.owners()] + entries.values]
            % self._size
        )
        entries = entries.holding(set_ids).where(eligible[set_ids])
        flat_ids = entries.values.tolist()
        return [
            flat_ids[start:end] for start, end in pairwise(entries.offsets.tolist())
        ]


def merge_skip(lists: list[list[int]], threshold: int) -> list[tuple[int, int]]:
    """Return ``(entry, count)`` for entries that occur in at least ``threshold`` sorted lists.

    If the smallest entry occurs too few times, the ``threshold - 1`` lists with the smallest heads
    cannot produce a match on their own, so they all skip to the smallest head of the other lists.
    """
    heap = [
        (entries[0], list_idx, 0) for list_idx, entries in enumerate(lists) if entries
    ]
    heapq.heapify(heap)
    matches = []
    while len(heap) >= threshold:
        min_entry, popped = heap[0][0], []
        while heap and heap[0][0] == min_entry:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            matches.append((min_entry, len(popped)))
            target = min_entry + 1
        else:
            popped += [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_idx, position in popped:
            position = bisect_left(lists[list_idx], target, position)
            if position < len(lists[list_idx]):
                heapq.heappush(heap, (lists[list_idx][position], list_idx, position))
    return matches
