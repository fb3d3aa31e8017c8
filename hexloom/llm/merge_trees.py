"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Each piece has a tree with one leaf per byte. A leaf holds the rank of the pair that starts there, with
the leaf's position in the low bits, and an internal node holds the minimum of its children. The root therefore
identifies the leftmost pair with the lowest rank. A merge updates three leaves, and each update propagates to
the root in logarithmic time. Trees for pieces of similar length are batched into a forest and updated with
vectorised operations, unless there are too few to justify the overhead, as with a very long run of one character.
"""

from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pandas as pd

from hexloom.llm.arrays import concat_ranges

ABSORBED = -1

_NO_RANK = 2**31 - 1
_POSITION_MASK = 2**32 - 1
_LEAVES_PER_CHUNK = 1 << 16
_MIN_FOREST_SIZE = 8


@dataclass(frozen=True)
class Merges:
    """BPE merge rules in rank order: token id pairs (packed as ``left << 32 | right``) and their merged token ids."""

    pairs: pd.Index
    results: np.ndarray

    @cached_property
    def ranks(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), count()))


def _merge_tree(tokens: np.ndarray, height: int, merges: Merges) -> array:
    """Apply merges to a single piece. Node ``n`` of its tree has children ``2n`` and ``2n + 1``."""
    size = len(tokens)
    first_leaf = 1 << height
    ranks = merges.ranks
    symbols = array("i", [*tokens.tolist(), ABSORBED])
    prev_pos = array("i", range(-1, size))
    next_pos = array("i", range(1, size + 1))
    tree = array("q", [_NO_RANK << 32]) * (2 * first_leaf)

    def update_leaf(left: int) -> None:
        pair = symbols[left] << 32 | symbols[next_pos[left]]
        node = first_leaf + left
        value = ranks.get(pair, _NO_RANK) << 32 | left
        while node and tree[node] != value:
            tree[node], value = value, min(value, tree[node ^ 1])
            node >>= 1

    for position in range(size):
        update_leaf(position)
    while (rank := tree[1] >> 32) != _NO_RANK:
        left = tree[1] & _POSITION_MASK
        right = next_pos[left]
        symbols[left], symbols[right] = merges.results[rank], ABSORBED
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for changed in (right, max(prev_pos[left], 0), left):
            update_leaf(changed)
    return symbols[:size]


def _merge_forest(
    tokens: np.ndarray, lengths: np.ndarray, height: int, merges: Merges
) -> np.ndarray:
    """Apply merges to pieces of at most ``2 ** height`` tokens. An extra, empty tree is the no-neighbour sentinel."""
    active_trees = np.arange(len(lengths))
    starts = active_trees << height
    sentinel = len(lengths) << height
    leaves = concat_ranges(starts, lengths)
    positions = np.arange(sentinel + (1 << height))
    symbols = np.full(len(positions), ABSORBED)
    symbols[leaves] = tokens
    prev_pos, next_pos = positions - 1, positions + 1
    prev_pos[starts] = next_pos[starts + lengths - 1] = sentinel

    def compute_leaf_values(left_positions: np.ndarray) -> np.ndarray:
        ranks = merges.pairs.get_indexer(
            symbols[left_positions] << 32 | symbols[next_pos[left_positions]]
        )
        return (ranks & _NO_RANK) << 32 | left_positions

    levels = [np.full(len(positions), _NO_RANK << 32)]
    levels[0][leaves] = compute_leaf_values(leaves)
    for _ in range(height):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

    while len(active_trees := active_trees[levels[-1][active_trees] < _NO_RANK << 32]):
        root_values = levels[-1][active_trees]
        left = root_values & _POSITION_MASK
        right = next_pos[left]
        after_right = next_pos[right]
        symbols[left], symbols[right] = merges.results[root_values >> 32], ABSORBED
        next_pos[left], prev_pos[after_right] = after_right, left

        changed = np.concatenate([prev_pos[left], left, right])
        values = levels[0][changed] = compute_leaf_values(changed)
        for child_level, parent_level in pairwise(levels):
            values = np.minimum(values, child_level[changed ^ 1])
            changed >>= 1
            parent_level[changed] = values
    return symbols[leaves]


def merge_pieces(tokens: np.ndarray, offsets: np.ndarray, merges: Merges) -> None:
    """Merge tokens in place within each piece until no rule applies. The right token of a merge becomes ``ABSORBED``."""
    lengths = np.diff(offsets)
    heights = np.frexp(lengths - 1)[1]
    for height in np.unique(heights[lengths > 1]).tolist():
        pieces = np.flatnonzero(heights == height)
        chunk_size = _LEAVES_PER_CHUNK >> height
        if min(len(pieces), chunk_size) < _MIN_FOREST_SIZE:
            for start, stop in zip(offsets[pieces], offsets[pieces + 1]):
                tokens[start:stop] = _merge_tree(tokens[start:stop], height, merges)
            continue
        for chunk in np.split(pieces, range(chunk_size, len(pieces), chunk_size)):
            positions = concat_ranges(offsets[chunk], lengths[chunk])
            tokens[positions] = _merge_forest(
                tokens[positions], lengths[chunk], height, merges
            )
