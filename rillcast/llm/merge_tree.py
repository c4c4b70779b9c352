"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf i of a word's tree holds ``rank * width + i`` for the pair that starts at symbol i, and each internal node holds
the minimum of its children. The root therefore identifies the leftmost pair with the lowest rank. A merge updates three
leaves and their paths to the root, so a word of n bytes takes O(n log n). Words of similar length are merged in a
vectorised batch, one tree per array row; length buckets with few words fall back to merging one word at a time.
"""

from functools import cached_property

import numpy as np

from rillcast.llm.ragged import lengths_to_offsets, concat_ranges

_TOMBSTONE = -1
# Below this many words, NumPy's per-call overhead outweighs the benefit of vectorisation.
_MIN_VECTORIZED_WORDS = 24


class MergeTable:
    """Lookup table of BPE merge rules, given in rank order as rows of (left id, right id, merged id)."""

    def __init__(self, merges: np.ndarray):
        self.no_rank = len(merges)
        self.results = merges[:, 2].astype(np.int32)
        keys = merges[:, 0].astype(np.int64) << 32 | merges[:, 1]
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self.no_rank)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``no_rank`` if it has no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], self.no_rank)

    def rank(self, left: int, right: int) -> int:
        """Return the rank of one pair."""
        return self._rank_by_key.get(left << 32 | right, self.no_rank)

    @cached_property
    def _rank_by_key(self) -> dict[int, int]:
        return dict(zip(self._keys.tolist(), self._ranks.tolist()))


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word's symbols until no mergeable pair remains, and return the token ids and their offsets."""
    lengths = np.diff(offsets)
    merged = symbols.astype(np.int32)
    # Reserve an extra leaf per tree, so that a word's last symbol is always followed by padding.
    depths = np.ceil(np.log2(lengths + 1)).astype(int)
    for depth in np.unique(depths[lengths > 1]).tolist():
        words = np.flatnonzero(depths == depth)
        symbol_indices = concat_ranges(offsets[words], lengths[words])
        batch_indices = concat_ranges(np.arange(len(words)) << depth, lengths[words])
        batch = np.full(len(words) << depth, _TOMBSTONE, np.int32)
        batch[batch_indices] = merged[symbol_indices]
        if len(words) >= _MIN_VECTORIZED_WORDS:
            _merge_word_batch(batch, depth, table)
        else:
            batch = np.concatenate(
                [
                    _merge_single_word(row, depth, table)
                    for row in batch.reshape(len(words), -1).tolist()
                ]
            )
        merged[symbol_indices] = batch[batch_indices]
    is_token = merged != _TOMBSTONE
    return merged[is_token], lengths_to_offsets(is_token)[offsets]


class _MinSegmentTrees:
    """A batch of minimum segment trees, one for every ``2 ** depth`` consecutive positions."""

    def __init__(self, ranks: np.ndarray, depth: int):
        self._depth, self._width = depth, 1 << depth
        nodes = np.empty((len(ranks) >> depth, 2 * self._width), np.int64)
        nodes[:, self._width :] = ranks.reshape(-1, self._width) << depth | np.arange(
            self._width
        )
        for level_start in (1 << level for level in reversed(range(depth))):
            children = nodes[:, 2 * level_start : 4 * level_start]
            nodes[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()
        self._levels = np.arange(depth + 1)[:, None]

    def roots(self, tree_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each tree's minimum rank and the leftmost position with that rank."""
        root_values = self._nodes[(tree_indices << (self._depth + 1)) + 1]
        return root_values >> self._depth, tree_indices << self._depth | root_values & (
            self._width - 1
        )

    def update(self, positions: np.ndarray, ranks: np.ndarray | int) -> None:
        """Set at most one leaf per tree and propagate the changes to the roots."""
        leaf_indices = positions & (self._width - 1)
        paths = ((leaf_indices + self._width) >> self._levels) + 2 * (
            positions - leaf_indices
        )
        values = np.empty_like(paths)
        values[0] = ranks << self._depth | leaf_indices
        values[1:] = self._nodes[paths[:-1] ^ 1]
        self._nodes[paths] = np.minimum.accumulate(values)


def _merge_word_batch(symbols: np.ndarray, depth: int, table: MergeTable) -> None:
    """Merge a batch of words in place. Each merge overwrites the left symbol, and tombstones and unlinks the right."""
    next_links = np.arange(1, len(symbols) + 1)
    prev_links = np.arange(-1, len(symbols) - 1)
    pair_starts = np.flatnonzero(
        (symbols[:-1] != _TOMBSTONE) & (symbols[1:] != _TOMBSTONE)
    )
    ranks = np.full(len(symbols), table.no_rank)
    ranks[pair_starts] = table.ranks(symbols[pair_starts], symbols[pair_starts + 1])
    trees = _MinSegmentTrees(ranks, depth)

    active_trees = np.arange(len(symbols) >> depth)
    while len(active_trees):
        ranks, left_pos = trees.roots(active_trees)
        mergeable = ranks != table.no_rank
        active_trees = active_trees[mergeable]
        left_pos = left_pos[mergeable]
        merged = table.results[ranks[mergeable]]
        prev_pos = prev_links[left_pos]
        right_pos = next_links[left_pos]
        next_pos = next_links[right_pos]
        symbols[left_pos], symbols[right_pos] = merged, _TOMBSTONE
        next_links[left_pos], prev_links[next_pos] = next_pos, left_pos

        trees.update(right_pos, table.no_rank)
        trees.update(left_pos, table.ranks(merged, symbols[next_pos]))
        has_prev = symbols[prev_pos] != _TOMBSTONE
        trees.update(
            prev_pos[has_prev],
            table.ranks(symbols[prev_pos[has_prev]], merged[has_prev]),
        )


def _merge_single_word(symbols: list[int], depth: int, table: MergeTable) -> list[int]:
    """Merge the symbols of one word. Scalar equivalent of :func:`_merge_word_batch`."""
    width = len(symbols)
    next_links = list(range(1, width + 1))
    prev_links = list(range(-1, width - 1))
    ranks = map(table.rank, symbols, [*symbols[1:], _TOMBSTONE])
    tree = [0] * width + [rank << depth | pos for pos, rank in enumerate(ranks)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(pos: int, rank: int) -> None:
        node, value = width + pos, rank << depth | pos
        while node and tree[node] != value:
            tree[node] = value
            node, value = node >> 1, min(value, tree[node ^ 1])

    while (rank := tree[1] >> depth) != table.no_rank:
        left_pos = tree[1] & (width - 1)
        prev_pos = prev_links[left_pos]
        right_pos = next_links[left_pos]
        next_pos = next_links[right_pos]
        symbols[left_pos], symbols[right_pos] = int(table.results[rank]), _TOMBSTONE
        next_links[left_pos], prev_links[next_pos] = next_pos, left_pos
        update(right_pos, table.no_rank)
        update(left_pos, table.rank(symbols[left_pos], symbols[next_pos]))
        if prev_pos >= 0:
            update(prev_pos, table.rank(symbols[prev_pos], symbols[left_pos]))
    return symbols
