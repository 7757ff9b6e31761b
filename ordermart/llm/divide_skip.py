"""T-occurrence search over an inverted index of a block of sets (Li, Lu and Lu, 2008).

A set that shares T elements with a query appears in T of the query's posting lists. DivideSkip
splits off the L longest lists, heap-merges the short ones to find candidates that appear in at least
T - L of them, and probes the long lists for only those candidates using binary search.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from math import log2

import numpy as np

from ordermart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
)

# Cost of a binary search probe relative to merging, as measured in the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element to a sorted posting list of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(elements) for elements in sets])
        offsets = lengths_to_offsets(self.sizes)
        _, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._lists_of = np.split(list_ids, offsets[1:-1])
        self._postings = np.sort(
            list_ids * len(sets) + offsets_to_parent_indices(offsets)
        )
        self._borders = find_run_offsets(self._postings // len(sets))
        self._members = memoryview(self._postings % len(sets))

    def search(
        self, query: int, required_overlaps: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[int]:
        """Yield, in order, the candidates that have the required overlap with the set at `query`.

        The caller may clear entries of `candidate_mask` during iteration to skip those sets.
        """
        if not candidate_mask.any():
            return
        min_overlap = int(required_overlaps[candidate_mask].min())
        list_ids = self._lists_of[query]
        lengths = self._borders[list_ids + 1] - self._borders[list_ids]
        longest_first = list_ids[np.argsort(-lengths, kind="stable")][
            : np.count_nonzero(lengths > 1)
        ]
        long_count = min(
            int(min_overlap / (_PROBE_COST * log2(lengths.max()) + 1)), min_overlap - 1
        )
        long_lists = longest_first[:long_count]
        short_lists = longest_first[long_count:]
        for candidate, occurrences in self._merge_skip(
            short_lists, min_overlap - long_count, candidate_mask
        ):
            if (
                occurrences + self._probe(long_lists, candidate)
                >= required_overlaps[candidate]
            ):
                yield candidate

    def _probe(self, list_ids: np.ndarray, candidate: int) -> int:
        postings = list_ids * len(self.sizes) + candidate
        found = self._postings[np.searchsorted(self._postings[:-1], postings)]
        return np.count_nonzero(found == postings)

    def _merge_skip(
        self, list_ids: np.ndarray, min_occurrences: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set index, occurrence count) for candidates in at least `min_occurrences` lists."""
        members, heap = self._members, []
        starts = self._borders[list_ids].tolist()
        ends = self._borders[list_ids + 1].tolist()
        pending_cursors = [
            (-1, start, end) for start, end in zip(starts, ends, strict=True)
        ]
        target = 0
        while candidate_mask[target:].any():
            target += int(candidate_mask[target:].argmax())
            while heap and heap[0][0] < target:
                pending_cursors.append(heappop(heap))
            for _, position, end in pending_cursors:
                position = bisect_left(members, target, position, end)
                if position < end:
                    heappush(heap, (members[position], position, end))
            if len(heap) < min_occurrences:
                return

            # Sets below the k-th smallest list head (k = `min_occurrences`) are in too few lists.
            pending_cursors = [heappop(heap) for _ in range(min_occurrences - 1)]
            if heap[0][0] > target:
                target = heap[0][0]
                continue
            while heap and heap[0][0] == target:
                pending_cursors.append(heappop(heap))
            yield target, len(pending_cursors)
            target += 1


def all_links(
    sets: Sequence[np.ndarray], names: np.ndarray, query_count: int, percent: int
) -> list[tuple[int, int]]:
    """Return the `names` of all similar pairs between the first `query_count` sets and the rest.

    Only sets whose name is greater than the query's are candidates.
    """
    index, edges = InvertedIndex(sets), []
    for query in range(query_count):
        required_overlaps, passes_size_filter = _required_overlaps(
            index.sizes, query, percent
        )
        candidate_mask = passes_size_filter & (names > names[query])
        candidate_mask[:query_count] = False
        edges += [
            (names[query], names[match])
            for match in index.search(query, required_overlaps, candidate_mask)
        ]
    return edges


def find_spanning_edges(
    sets: Sequence[np.ndarray],
    group_ids: np.ndarray,
    query_count: int,
    candidate_start: int,
    percent: int,
) -> list[tuple[int, int]]:
    """Return edges between `group_ids` that transitively connect all groups with similar sets.

    Each of the first `query_count` sets is matched against the later sets from `candidate_start`
    on. Sets already in the query's component are skipped, so n near-duplicates take about n
    comparisons and produce n - 1 edges.
    """
    index = InvertedIndex(sets)
    component_ids = group_ids.copy()
    edges = []
    for query in range(query_count):
        required_overlaps, passes_size_filter = _required_overlaps(
            index.sizes, query, percent
        )
        candidate_mask = passes_size_filter & (component_ids != component_ids[query])
        candidate_mask[: max(query + 1, candidate_start)] = False
        for match in index.search(query, required_overlaps, candidate_mask):
            edges.append((group_ids[query], group_ids[match]))
            merge_mask = component_ids == component_ids[match]
            component_ids[merge_mask], candidate_mask[merge_mask] = (
                component_ids[query],
                False,
            )
    return edges


def _required_overlaps(
    sizes: np.ndarray, query: int, percent: int
) -> tuple[np.ndarray, ...]:
    """Return the overlap each set needs to match the query, and whether their sizes allow it."""
    # With overlap o, the Jaccard similarity of sets of sizes a and b is o / (a + b - o).
    required_overlaps = -(-percent * (sizes + sizes[query]) // (100 + percent))
    return required_overlaps, required_overlaps <= np.minimum(sizes, sizes[query])
