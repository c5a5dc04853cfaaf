"""Jaccard similarity join of two bounded collections of sets, using signature trees.

Sets are sorted by size and paired up into a binary tree. Each node stores the bitwise OR of its
sets' token bitmaps and bounds on their sizes. Two trees are traversed together, and a node pair is
pruned as soon as the upper bound on its overlap is too small to meet the threshold.

Only tokens that occur in at least two sets are assigned a bit, and no two tokens share one. This
keeps the bitmaps short and makes the bound exact at the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillhouse.llm.batches import offsets_to_parent_indices

# Node pairs are tested in batches, limited by both pair count and total bitmap words.
_PAIRS_PER_BATCH = 1 << 11
_WORDS_PER_BATCH = 1 << 19
_MIXED_GROUP = -1


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree level. The children of node `i` are `2 * i` and `2 * i + 1`."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_shared: np.ndarray
    min_unshared: np.ndarray

    def __len__(self) -> int:
        return len(self.min_size)

    def parents(self) -> _Level:
        left, right = _sibling_indices(len(self))
        return _Level(
            self.bitmaps[left] | self.bitmaps[right],
            np.minimum(self.min_size[left], self.min_size[right]),
            np.maximum(self.max_shared[left], self.max_shared[right]),
            np.minimum(self.min_unshared[left], self.min_unshared[right]),
        )


class _Tree:
    """A signature tree stored as levels from the leaves up, with a group id for each node."""

    def __init__(
        self, set_ids: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray, height: int
    ):
        n_shared = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.sets = set_ids = set_ids[np.lexsort((sizes[set_ids], n_shared[set_ids]))]
        self.levels = [
            _Level(
                bitmaps[set_ids],
                sizes[set_ids],
                n_shared[set_ids],
                (sizes - n_shared)[set_ids],
            )
        ]
        for _ in range(height):
            self.levels.append(self.levels[-1].parents())
        self.groups: list[np.ndarray] = []

    def regroup(self, group_of: np.ndarray) -> None:
        self.groups = [group_of[self.sets]]
        for level in self.levels[:-1]:
            left, right = (
                self.groups[-1][indices] for indices in _sibling_indices(len(level))
            )
            self.groups.append(np.where(left == right, left, _MIXED_GROUP))


def find_similar_sets(
    tokens: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
    on_left: np.ndarray | None = None,
    group_of: np.ndarray | None = None,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (left id, right id, overlap, union size) for pairs that meet the Jaccard threshold.

    Set `i` is `tokens[offsets[i]:offsets[i + 1]]` and must be non-empty. If the `on_left` mask is
    given, the sets it selects are joined to the rest; otherwise this is a self-join.

    `group_of` maps each set to its connected component and is updated in place on every match.
    Pairs within a component are skipped, so n near-duplicates cost about O(n) rather than O(n^2).
    """
    sizes = np.diff(offsets)
    bitmaps = _build_bitmaps(tokens, offsets)
    side_masks = [np.ones(len(sizes), bool)] if on_left is None else [on_left, ~on_left]
    if not all(mask.any() for mask in side_masks):
        return
    height = (len(sizes) - 1).bit_length()
    trees = [_Tree(np.flatnonzero(mask), bitmaps, sizes, height) for mask in side_masks]
    left, right = trees[0], trees[-1]
    batch_size = max(min(_PAIRS_PER_BATCH, _WORDS_PER_BATCH // bitmaps.shape[1]), 1)

    stack = [(height, np.zeros(1, int), np.zeros(1, int))]
    needs_regroup = group_of is not None
    while stack:
        level, a, b = stack.pop()
        if needs_regroup:
            for tree in trees:
                tree.regroup(group_of)
            needs_regroup = False
        if group_of is not None:
            left_groups = left.groups[level][a]
            is_candidate = (left_groups == _MIXED_GROUP) | (
                left_groups != right.groups[level][b]
            )
            a, b = a[is_candidate], b[is_candidate]
        overlap, union = _best_case(left.levels[level], a, right.levels[level], b)
        meets_threshold = overlap * threshold.denominator >= union * threshold.numerator
        a, b = a[meets_threshold], b[meets_threshold]
        if level:
            a, b = _expand_child_pairs(left, a, right, b, level)
            for start in range(0, len(a), batch_size):
                stack.append(
                    (
                        level - 1,
                        a[start : start + batch_size],
                        b[start : start + batch_size],
                    )
                )
            continue
        matches = np.stack(
            [
                left.sets[a],
                right.sets[b],
                overlap[meets_threshold],
                union[meets_threshold],
            ],
            axis=1,
        )
        for left_id, right_id, overlap_size, union_size in matches[
            matches[:, 0] != matches[:, 1]
        ].tolist():
            if group_of is not None:
                if group_of[left_id] == group_of[right_id]:
                    continue
                group_of[group_of == group_of[right_id]] = group_of[left_id]
                needs_regroup = True
            yield left_id, right_id, overlap_size, union_size


def _build_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    _, token_indices, counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[token_indices]
    bit_indices = (np.cumsum(counts > 1) - 1)[token_indices[is_shared]]
    bitmaps = np.zeros(
        (len(offsets) - 1, np.count_nonzero(counts > 1) // 64 + 1), np.uint64
    )
    word_indices = (
        offsets_to_parent_indices(offsets)[is_shared] * bitmaps.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitmaps.ravel(),
        word_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps


def _sibling_indices(n_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each parent's left and right child indices. An unpaired last node is used for both."""
    left = np.arange(0, n_nodes, 2)
    return left, np.minimum(left + 1, n_nodes - 1)


def _best_case(
    left: _Level, a: np.ndarray, right: _Level, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node pair's overlap upper bound and the minimum union size at that overlap."""
    n_common = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(n_common, np.minimum(left.max_shared[a], right.max_shared[b]))
    n_left_only = np.maximum(left.min_size[a] - overlap, left.min_unshared[a])
    n_right_only = np.maximum(right.min_size[b] - overlap, right.min_unshared[b])
    return overlap, overlap + n_left_only + n_right_only


def _expand_child_pairs(
    left: _Tree, a: np.ndarray, right: _Tree, b: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
    b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
    is_valid = (a < len(left.levels[level - 1])) & (b < len(right.levels[level - 1]))
    if left is right:
        is_valid &= a <= b
    return a[is_valid], b[is_valid]
