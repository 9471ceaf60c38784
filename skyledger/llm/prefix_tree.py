"""Prefix tree (trie) over ordered sets for batched Jaccard similarity search.

With a threshold of p percent, sets x and y are similar if (100 + p) * overlap >= p * (|x| + |y|). The search
traverses the tree with a running overlap for each probe, which is shared by all sets below a node, and prunes a
subtree as soon as its remaining tokens cannot reach the threshold.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from skyledger.llm.batches import run_start_mask


class Node(NamedTuple):
    """A tree node. The tokens on its incoming edge are stored as ``masks`` for the 64-bit ``words`` of a bitset.

    ``promise`` is an upper bound on what any set in the subtree can add to the score (left side minus right side
    of the similarity inequality), assuming all its remaining tokens match. ``last`` is the highest member index in
    the subtree; a leaf holds only that member.
    """

    words: np.ndarray
    masks: np.ndarray
    promise: int
    last: int
    children: list


class Probes(NamedTuple):
    """A batch of query sets, stored as a bit matrix with one column per member starting at index ``first``."""

    first: int
    bits: np.ndarray

    @classmethod
    def of(
        cls, paths: Sequence[np.ndarray], members: range, vocab_size: int
    ) -> "Probes":
        """Build probes for the given members, whose paths must contain token ids below ``vocab_size``."""
        bits = np.zeros((vocab_size // 64 + 1, len(members)), np.uint64)
        for column, member in enumerate(members):
            words, masks = _to_bitset(paths[member])
            bits[words, column] = masks
        return cls(members.start, bits)


class PrefixTree:
    """Indexes a range of ``members``, whose ``paths`` (ascending token arrays) must be in lexicographic order.

    A path may omit tokens that occur in no other set; ``sizes`` holds the full set sizes.
    """

    def __init__(
        self,
        paths: Sequence[np.ndarray],
        sizes: np.ndarray,
        members: range,
        percent: int,
    ) -> None:
        self._sizes = sizes
        self._percent = percent
        self._top = []
        member_paths = [paths[member] for member in members]
        prefix_lengths = np.array(
            [_common_prefix_length(*pair) for pair in itertools.pairwise(member_paths)],
            np.int64,
        )
        upper_bounds = (100 + percent) * np.array(
            list(map(len, member_paths))
        ) - percent * sizes[members.start : members.stop]
        stack = [(self._top, 0, len(member_paths), 0)]
        while stack:
            siblings, low, high, parent_depth = stack.pop()
            depth = prefix_lengths[low : high - 1].min(initial=len(member_paths[low]))
            upper_bound = upper_bounds[low:high].max() - (100 + percent) * depth
            siblings.append(
                node := Node(
                    *_to_bitset(member_paths[low][parent_depth:depth]),
                    upper_bound,
                    members[high - 1],
                    [],
                )
            )
            if high - low > 1:
                split_points = (
                    low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == depth)
                ).tolist()
                stack += [
                    (node.children, *branch, depth)
                    for branch in itertools.pairwise([low, *split_points, high])
                ]

    def search(
        self, probes: Probes, probe_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed member with the lower-index probes that match it. ``probe_indices`` must be ascending."""
        stack = [
            (self._top[0], probe_indices, -self._percent * self._sizes[probe_indices])
        ]
        while stack:
            node, candidates, scores = stack.pop()
            num_preceding = np.searchsorted(candidates, node.last)
            candidates, scores = candidates[:num_preceding], scores[:num_preceding]
            if len(node.words):
                matched_bits = (
                    probes.bits[node.words[:, None], candidates - probes.first]
                    & node.masks[:, None]
                )
                scores = scores + (100 + self._percent) * np.bitwise_count(
                    matched_bits
                ).sum(axis=0, dtype=np.int64)
            can_match = scores >= -node.promise
            candidates, scores = candidates[can_match], scores[can_match]
            if len(candidates) and node.children:
                stack += [(child, candidates, scores) for child in node.children]
            elif len(candidates):
                yield node.last, candidates


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _to_bitset(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ascending tokens as a sparse bitset: the indices of the non-zero words and the bit mask of each."""
    words = tokens >> 6
    starts = np.flatnonzero(run_start_mask(words))
    return words[starts], np.bitwise_or.reduceat(
        np.uint64(1) << (tokens & 63).astype(np.uint64), starts
    )
