"""Task-local part of the Jaccard similarity join, comparing one block of sets against another.

Sets are ascending arrays of small integers. One block is indexed in a trie, and all sets in the
other block probe it in a single traversal. The overlap with a prefix is therefore computed once for
all sets that share it, and a probe is pruned as soon as the remaining lengths show that it cannot
reach the threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from alluvia.llm.words import group_indices


def _bit_mask(items: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (items & 63).astype(np.uint64)


def _meets_jaccard_threshold(
    threshold: Fraction, overlaps: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    return (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )


class ProbeSets:
    """The probe side of the join, stored as bitmaps so each step is vectorized across all sets.

    ``sizes`` may exceed the lengths of ``sets``, which can omit items that occur in no other set.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, universe_size: int
    ):
        self.sizes = sizes
        items = np.concatenate(sets)
        set_indices = group_indices(np.array([len(item_set) for item_set in sets]))
        self._bits = np.zeros((universe_size // 64 + 1, len(sets)), np.uint64)
        np.add.at(
            self._bits.reshape(-1),
            (items >> 6) * len(sets) + set_indices,
            _bit_mask(items),
        )
        cumulative_counts = np.cumsum(
            np.bitwise_count(self._bits), axis=0, dtype=np.int32
        )
        self._in_later_words = cumulative_counts[-1] - cumulative_counts

    def _common(
        self, items: np.ndarray, set_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = items >> 6
        word_starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
        words = words[word_starts]
        masks = np.add.reduceat(_bit_mask(items), word_starts)
        return words, self._bits[words[:, None], set_indices] & masks[:, None]

    def overlap(self, items: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self._common(items, set_indices)[1]).sum(
            axis=0, dtype=np.int64
        )

    def remaining(self, item: int, set_indices: np.ndarray) -> np.ndarray:
        """Count the items greater than ``item`` in each selected set."""
        word, bit_offset = divmod(item, 64)
        higher_bits = self._bits[word, set_indices] >> bit_offset >> 1
        return self._in_later_words[word, set_indices] + np.bitwise_count(higher_bits)

    def first_common(self, items: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        """Return the smallest of ``items`` in each selected set. Each must contain at least one."""
        words, common = self._common(items, set_indices)
        first_nonzero = (common != 0).argmax(axis=0)
        bits = common[first_nonzero, np.arange(len(set_indices))]
        return words[first_nonzero] * 64 + np.bitwise_count(~bits & (bits - 1))


@dataclass
class _Node:
    edge: np.ndarray
    """Items on the edge from the parent. Non-branching paths are compressed into one edge."""
    ending: list[int]
    """Indices of the sets that end at this node."""
    longest_rest: int
    smallest_size: int
    children: list["_Node"] = field(default_factory=list)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length


class PrefixTree:
    """A compressed trie of one or more sets. See :class:`ProbeSets` for the meaning of ``sizes``."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._sizes = sizes
        order = np.array(
            sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        )
        lengths = np.array([len(sets[i]) for i in order])
        prefix_lengths = np.array(
            [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(order)], int
        )

        # In sorted order, a subtree's sets form a contiguous range and its children are subranges.
        self._roots: list[_Node] = []
        stack = [(self._roots, 0, len(sets), 0)]
        while stack:
            siblings, low, high, parent_depth = stack.pop()
            subtree_indices = order[low:high]
            subtree_prefix_lengths = prefix_lengths[low : high - 1]
            depth = subtree_prefix_lengths.min(initial=lengths[low])
            node = _Node(
                edge=sets[subtree_indices[0]][parent_depth:depth],
                ending=subtree_indices[lengths[low:high] == depth].tolist(),
                longest_rest=lengths[low:high].max() - depth,
                smallest_size=sizes[subtree_indices].min(),
            )
            siblings.append(node)
            child_ranges = pairwise(
                [
                    low,
                    *(low + 1 + np.flatnonzero(subtree_prefix_lengths == depth)),
                    high,
                ]
            )
            stack += [
                (node.children, a, b, depth)
                for a, b in child_ranges
                if lengths[a] > depth
            ]

    def matches(
        self, probes: ProbeSets, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, matching probe indices, overlaps) for each indexed set with a match."""
        all_probes = np.arange(len(probes.sizes))
        stack = [(root, all_probes, np.zeros_like(all_probes)) for root in self._roots]
        while stack:
            node, candidates, overlaps = stack.pop()
            if len(node.edge):
                overlaps = overlaps + probes.overlap(node.edge, candidates)
                max_remaining = np.minimum(
                    probes.remaining(int(node.edge[-1]), candidates), node.longest_rest
                )
                can_match = _meets_jaccard_threshold(
                    threshold,
                    overlaps + max_remaining,
                    probes.sizes[candidates] + node.smallest_size,
                )
                candidates, overlaps = candidates[can_match], overlaps[can_match]
            if not len(candidates):
                continue
            for set_index in node.ending:
                is_match = _meets_jaccard_threshold(
                    threshold,
                    overlaps,
                    probes.sizes[candidates] + self._sizes[set_index],
                )
                if is_match.any():
                    yield set_index, candidates[is_match], overlaps[is_match]
            stack += [(child, candidates, overlaps) for child in node.children]
