"""BPE merging, using a segment tree over the ranks of a word's adjacent pairs to select each merge.

Each leaf packs the rank of the pair starting at its symbol with that symbol's position. Each internal node holds the
minimum of its children, so the root is the leftmost lowest-rank pair. A merge updates three leaves and their paths
to the root. Words of similar length are merged in vectorized batches, with one tree per word.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from vaultwright.llm.batches import sizes_to_offsets, ranges

# Sentinel for padding and removed symbols. It never forms a pair, and all token ids must be below it.
REMOVED_ID = (1 << 24) - 1

LEAF_BATCH_SIZE = 1 << 17

# Below this many words, the overhead of vectorization outweighs the speedup.
MIN_VECTORIZED_BATCH = 24


class MergeTable:
    """A BPE merge table. Row ``rank`` of ``rules`` holds a left id, a right id and their merged id."""

    def __init__(self, rules: np.ndarray):
        self.pairs = _pair_key(rules[:, 0], rules[:, 1])
        self.results = rules[:, 2].copy()
        self.no_rank = len(rules)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each word delimited by ``offsets`` until no rule applies. Return the ids and new offsets."""
        merged = symbols.astype(np.int64)
        sizes = np.diff(offsets)
        heights = np.frexp(sizes)[1]
        for height in np.unique(heights[sizes > 1]).tolist():
            word_indices = np.flatnonzero(heights == height)
            batch_size = max(MIN_VECTORIZED_BATCH, LEAF_BATCH_SIZE >> height)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                source_positions = ranges(offsets[batch], sizes[batch])
                padded_positions = ranges(np.arange(len(batch)) << height, sizes[batch])
                padded_words = np.full((len(batch), 1 << height), REMOVED_ID)
                padded_words.ravel()[padded_positions] = merged[source_positions]
                if len(batch) >= MIN_VECTORIZED_BATCH:
                    self._merge_side_by_side(padded_words)
                else:
                    padded_words = np.array(
                        [self._merge_one(word) for word in padded_words.tolist()]
                    )
                merged[source_positions] = padded_words.ravel()[padded_positions]
        keep_mask = merged != REMOVED_ID
        return merged[keep_mask].astype(np.int32), sizes_to_offsets(keep_mask)[offsets]

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge a single word, which must be padded to a power-of-two length with at least one ``REMOVED_ID``."""
        num_leaves = len(symbols)
        rank_by_pair = self._rank_by_pair
        next_pos = [*range(1, num_leaves), 0]
        prev_pos = [num_leaves - 1, *range(num_leaves - 1)]

        def compute_leaf(pos: int) -> int:
            return (
                rank_by_pair.get(
                    _pair_key(symbols[pos], symbols[next_pos[pos]]), self.no_rank
                )
                * num_leaves
                + pos
            )

        tree = [0] * num_leaves + [compute_leaf(pos) for pos in range(num_leaves)]
        for node in range(num_leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < self.no_rank * num_leaves:
            rank, left = divmod(tree[1], num_leaves)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self.results[rank]), REMOVED_ID
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                node = num_leaves + pos
                tree[node] = compute_leaf(pos)
                while node := node >> 1:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return symbols

    def _merge_side_by_side(self, padded_words: np.ndarray) -> None:
        """Vectorized, in-place :meth:`_merge_one` for a batch. ``levels[h]`` holds every tree's nodes at height ``h``."""
        symbols = padded_words.ravel()
        height = padded_words.shape[1].bit_length() - 1
        positions = np.arange(padded_words.size)
        next_pos, prev_pos = (
            np.roll(positions.reshape(padded_words.shape), shift, axis=1).ravel()
            for shift in (-1, 1)
        )
        position_bits = padded_words.size.bit_length()
        unranked = self.no_rank << position_bits

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            ranks = self._rank_index.get_indexer(
                _pair_key(symbols[pos], symbols[next_pos[pos]])
            )
            return np.where(ranks < 0, unranked, ranks << position_bits | pos)

        levels = [np.full(padded_words.size, unranked)]
        pair_starts = np.flatnonzero(symbols[1:] != REMOVED_ID)
        levels[0][pair_starts] = compute_leaves(pair_starts)
        for _ in range(height):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        while len(roots := levels[-1][levels[-1] < unranked]):
            left = roots & ((1 << position_bits) - 1)
            right = next_pos[left]
            symbols[left], symbols[right] = (
                self.results[roots >> position_bits],
                REMOVED_ID,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            new_pair_starts = np.concatenate([prev_pos[left], left])
            levels[0][new_pair_starts], levels[0][right] = (
                compute_leaves(new_pair_starts),
                unranked,
            )
            nodes = np.concatenate([new_pair_starts, right])
            for child_level, parent_level in pairwise(levels):
                min_values = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = min_values

    @cached_property
    def _rank_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Combine two ids into a unique key. The odd multiplier exceeds any id and spreads keys across hash buckets."""
    return left * 0x9E3779B1 + right
