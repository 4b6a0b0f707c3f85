"""Byte-pair encoding (BPE) merges, ordered by a segment tree over byte positions.

Leaf `i` stores `rank * width + i`, where `rank` is the merge rank of the token starting at byte `i` and its current
right neighbour. Each internal node stores the minimum of its children, so the root gives the lowest rank, with ties
broken by leftmost position. A merge updates three leaves (the merged token, the removed token and the left
neighbour), each in logarithmic time. A token's id equals its rank.
"""

from __future__ import annotations

from array import array
from functools import cached_property

import numpy as np
import pandas as pd

NO_RANK = 2**31 - 1


class PairMerger:
    """Apply BPE merges from `pairs`, a table of (left id, right id, merged id) rows.

    Both methods take single-byte token ids, padded with `blank` to a power-of-two length so that the last position
    is always padding. They return each final token at its start position, and `blank` elsewhere.
    """

    def __init__(self, pairs: np.ndarray, n_tokens: int):
        self.blank = n_tokens
        self._keys = pd.Index(self._key(pairs[:, 0], pairs[:, 1]))
        self._ranks = np.append(pairs[:, 2], NO_RANK)

    def merge_many(self, ids: np.ndarray) -> np.ndarray:
        """Merge a batch of short pieces, one per row. Each has its own tree and advances one merge per iteration."""
        n_pieces, width = ids.shape
        tree = self._build_trees(ids).ravel()
        tokens = ids.flatten()
        next_pos = np.arange(1, tokens.size + 1)
        prev_pos = np.arange(-1, tokens.size - 1)
        prev_pos[::width] += width

        def update_leaves(flat_indices: np.ndarray, ranks: np.ndarray | int) -> None:
            position = flat_indices & (width - 1)
            tree_offset = 2 * (flat_indices - position)
            node = width + position
            min_value = ranks * width + position
            for _ in range(width.bit_length() - 1):
                slot = tree_offset + node
                tree[slot] = min_value
                min_value = np.minimum(min_value, tree[slot ^ 1])
                node = node >> 1
            tree[tree_offset + 1] = min_value

        starts = np.arange(n_pieces) * width
        while len(starts := starts[tree[2 * starts + 1] < NO_RANK * width]):
            rank, position = np.divmod(tree[2 * starts + 1], width)
            current = starts + position
            removed = next_pos[current]
            left = prev_pos[current]
            right = next_pos[removed]
            tokens[current], tokens[removed], next_pos[current], prev_pos[right] = (
                rank,
                self.blank,
                right,
                current,
            )
            update_leaves(removed, NO_RANK)
            update_leaves(current, self._rank(rank, tokens[right]))
            update_leaves(left, self._rank(tokens[left], rank))
        return tokens.reshape(ids.shape)

    def merge_one(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece with scalar operations, since vectorising over a single tree only adds overhead."""
        width = len(ids)
        tree = array("q", self._build_trees(ids[None]).tobytes())
        tokens = array("q", ids.tobytes())
        next_pos = array("q", range(1, width + 1))
        prev_pos = array("q", range(-1, width - 1))
        prev_pos[0] = width - 1

        def update_leaf(position: int, left_id: int, right_id: int) -> None:
            node = width + position
            min_value = (
                self._rank_by_key.get(self._key(left_id, right_id), NO_RANK) * width
                + position
            )
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node = node >> 1

        while tree[1] < NO_RANK * width:
            rank, current = divmod(tree[1], width)
            removed = next_pos[current]
            left = prev_pos[current]
            right = next_pos[removed]
            tokens[current], tokens[removed], next_pos[current], prev_pos[right] = (
                rank,
                self.blank,
                right,
                current,
            )
            update_leaf(removed, self.blank, self.blank)
            update_leaf(left, tokens[left], rank)
            update_leaf(current, rank, tokens[right])
        return np.frombuffer(tokens, np.int64)

    def _build_trees(self, ids: np.ndarray) -> np.ndarray:
        level_size = width = ids.shape[1]
        trees = np.zeros((len(ids), 2 * width), np.int64)
        ranks = self._rank(ids.ravel(), np.roll(ids.ravel(), -1))
        trees[:, width:] = ranks.reshape(ids.shape) * width + np.arange(width)
        while level_size > 1:
            children = trees[:, level_size : 2 * level_size]
            trees[:, level_size // 2 : level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            level_size //= 2
        return trees

    def _key(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        return left * (self.blank + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._keys.get_indexer(self._key(left, right))]

    @cached_property
    def _rank_by_key(self) -> dict[int, int]:
        return dict(zip(self._keys.tolist(), self._ranks.tolist()))
