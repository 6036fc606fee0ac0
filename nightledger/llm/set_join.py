"""Exact Jaccard similarity join, with set-relation skipping, for two collections that fit in one task.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017). Sets are represented as arrays sorted in a common global order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from nightledger.llm.arrays import RaggedArray, concat_ranges

_UNKNOWN = -1
_ITEMS_PER_SPARE = 40


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity and its derived bounds, computed in exact integer arithmetic."""

    percent: int

    def smallest_partner(self, size):
        """Return the minimum size of a set that can match a set of the given size."""
        return -(-size * self.percent // 100)

    def largest_partner(self, size, overlap):
        """Return the maximum size of a set that matches a set of the given size with this overlap."""
        return overlap * (100 + self.percent) // self.percent - size

    def overlap_needed(self, size, other_size):
        """Return the minimum overlap for sets of the given sizes to meet the threshold."""
        return -(-(size + other_size) * self.percent // (100 + self.percent))

    def prefix_length(self, size):
        """Return the prefix length within which matching sets are guaranteed to share an item."""
        return size - self.smallest_partner(size) + 1

    def spare(self, size: int) -> int:
        """Return how many arbitrary items can be skipped in a set's extended prefix."""
        return min(
            1 + size // _ITEMS_PER_SPARE, max(self.smallest_partner(size) - 1, 0) // 2
        )

    def long_prefix_length(self, size: int) -> int:
        """Return the extended prefix length, in which matching sets share more items than both can skip."""
        max_match_size = self.largest_partner(size, overlap=size)
        return self.prefix_length(size) + self.spare(size) + self.spare(max_match_size)

    def least_shared(self, size: int) -> int:
        """Return the minimum overlap between the extended prefixes of a set and any matching set."""
        return 1 + self.spare(size) + self.spare(self.smallest_partner(size))

    def is_linked(self, items: np.ndarray, other_items: np.ndarray) -> bool:
        """Return whether two sets meet the similarity threshold."""
        overlap = len(np.intersect1d(items, other_items, assume_unique=True))
        return overlap >= self.overlap_needed(len(items), len(other_items))

    def is_close(self, items: np.ndarray, centre: np.ndarray) -> bool:
        """Return whether a set is similar enough to a cluster centre to match every other such set.

        The overlap of two sets is at least the sum of their overlaps with the centre minus its size.
        """
        overlap = len(np.intersect1d(items, centre, assume_unique=True))
        return 2 * overlap - len(centre) >= self.overlap_needed(len(items), len(items))


class InvertedIndex:
    """An index from each item to the rows that contain it."""

    def __init__(self, rows: RaggedArray) -> None:
        order = np.argsort(rows.values)
        self._items = rows.values[order]
        self._holders = rows.owners()[order]

    def locate(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each item's posting list."""
        starts = self._items.searchsorted(items)
        return starts, self._items.searchsorted(items, "right") - starts

    def holders(self, items: np.ndarray) -> np.ndarray:
        """Return the IDs of the rows that contain the items, once per matching item."""
        return self._holders[concat_ranges(*self.locate(items))]


class PrefixIndex:
    """Posting lists of prefix items, partitioned into blocks by set size and sorted by position.

    All sets in a block require the same overlap with a probe. Once an item occurs too late in a
    set to reach that overlap, the rest of the block is skipped.
    """

    def __init__(self, sets: RaggedArray, threshold: JaccardThreshold) -> None:
        self._threshold = threshold
        self._stride = int(sets.lengths.max()) + 1
        prefix_lengths = threshold.prefix_length(sets.lengths)
        set_ids = np.repeat(np.arange(len(sets)), prefix_lengths)
        flat_indices = concat_ranges(sets.offsets[:-1], prefix_lengths)
        item_and_size = sets.values[flat_indices] * self._stride + sets.lengths[set_ids]
        self._blocks, block_ids = np.unique(item_and_size, return_inverse=True)
        block_and_position = (
            block_ids * self._stride + flat_indices - sets.offsets[set_ids]
        )
        order = np.argsort(block_and_position)
        self._entries = block_and_position[order]
        self._holders = set_ids[order]
        self._block_starts = self._entries.searchsorted(
            np.arange(len(self._blocks)) * self._stride
        )

    def candidates(self, probe: np.ndarray) -> np.ndarray:
        """Return the IDs of sets that pass the size, prefix and position filters; IDs may repeat."""
        threshold = self._threshold
        stride = self._stride
        size = len(probe)
        base_keys = probe[: threshold.prefix_length(size)] * stride
        max_sizes = threshold.largest_partner(
            size, overlap=size - np.arange(len(base_keys))
        )
        first_blocks = self._blocks.searchsorted(
            base_keys + threshold.smallest_partner(size)
        )
        stop_blocks = self._blocks.searchsorted(
            base_keys + np.minimum(max_sizes, stride - 1), "right"
        )
        block_ids = concat_ranges(
            first_blocks, np.maximum(stop_blocks - first_blocks, 0)
        )
        sizes = self._blocks[block_ids] % stride
        last_positions = sizes - threshold.overlap_needed(size, sizes)
        starts = self._block_starts[block_ids]
        ends = self._entries.searchsorted(block_ids * stride + last_positions, "right")
        return self._holders[concat_ranges(starts, ends - starts)]


class OverlapCounter:
    """Computes exact overlaps between successive probes and the indexed sets.

    When a probe is similar to the previous one, cached overlaps are updated incrementally: only
    the posting lists of the added and removed items are scanned, not the sets themselves.
    """

    def __init__(self, sets: RaggedArray, item_count: int) -> None:
        self._sets = sets
        self._probe = np.empty(0, np.int64)
        self._in_probe = np.zeros(item_count, bool)
        self._overlaps = np.full(len(sets), _UNKNOWN)

    def of(self, probe: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the number of items that each candidate shares with the probe."""
        previous_probe, self._probe = self._probe, probe
        added = probe[~self._in_probe[probe]]
        self._in_probe[previous_probe] = False
        self._in_probe[probe] = True
        removed = previous_probe[~self._in_probe[previous_probe]]

        is_cached = self._overlaps != _UNKNOWN
        recount_cost = self._sets.lengths[candidates[is_cached[candidates]]].sum()
        if (
            recount_cost
            and self._reading_cost(added) + self._reading_cost(removed) < recount_cost
        ):
            self._overlaps[is_cached] += (self._held(added) - self._held(removed))[
                is_cached
            ]
        else:
            self._overlaps[:] = _UNKNOWN
        self._count(candidates[self._overlaps[candidates] == _UNKNOWN])
        return self._overlaps[candidates]

    @cached_property
    def _lists(self) -> InvertedIndex:
        return InvertedIndex(self._sets)

    def _reading_cost(self, items: np.ndarray) -> int:
        return self._lists.locate(items)[1].sum()

    def _held(self, items: np.ndarray) -> np.ndarray:
        return np.bincount(self._lists.holders(items), minlength=len(self._sets))

    def _count(self, set_ids: np.ndarray) -> None:
        if len(set_ids):
            sets = self._sets.take(set_ids)
            self._overlaps[set_ids] = np.add.reduceat(
                self._in_probe[sets.values], sets.offsets[:-1]
            )


def find_similar_sets(
    sets: RaggedArray,
    probe_count: int,
    resolved_groups: RaggedArray,
    threshold: JaccardThreshold,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matching pair of non-empty sets once, as a probe ID and the IDs of its matches.

    The first ``probe_count`` sets are joined with the remaining sets, or self-joined if none
    remain. Pairs whose rows in ``resolved_groups`` share a value are skipped.
    """
    items, ranks = np.unique(sets.values, return_inverse=True)
    ranked_sets = RaggedArray(ranks, sets.offsets)
    first_indexed_id = probe_count % len(sets)
    indexed_ids = np.arange(first_indexed_id, len(sets))
    indexed_sets = ranked_sets.take(indexed_ids)
    prefix_index = PrefixIndex(indexed_sets, threshold)
    overlap_counter = OverlapCounter(indexed_sets, len(items))
    resolved_index = InvertedIndex(resolved_groups.take(indexed_ids))
    for probe_id in range(probe_count):
        is_eligible = indexed_ids > probe_id
        is_eligible[resolved_index.holders(resolved_groups[probe_id])] = False
        if not is_eligible.any():
            continue
        probe = ranked_sets[probe_id]
        is_candidate = np.zeros(len(indexed_sets), bool)
        is_candidate[prefix_index.candidates(probe)] = True
        candidates = np.flatnonzero(is_candidate & is_eligible)
        if len(candidates):
            min_overlaps = threshold.overlap_needed(
                len(probe), indexed_sets.lengths[candidates]
            )
            yield probe_id, first_indexed_id + candidates[
                overlap_counter.of(probe, candidates) >= min_overlaps
            ]
