"""T-occurrence search over one shard's inverted index, using DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
import math

import numpy as np

from rillcast.llm.ragged import segment_ids, concat_ranges

# DivideSkip treats T / (mu * log2(longest list) + 1) lists as long; a larger mu merges more lists and probes fewer.
_MU = 0.05
# Number of documents counted in one vectorized operation, starting at each candidate found by the heap merge.
_STRIDE = 1024


class InvertedIndex:
    """Inverted index over documents numbered from 0, given as flattened token sets with offsets.

    All posting lists are stored in one sorted array of ``list_id * n_documents + doc_id``, so a single binary search
    can seek within any list. Adjacent identical lists, which near duplicates produce by the hundred, are stored once.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self._size = len(offsets) - 1
        token_order = np.argsort(tokens, kind="stable")
        doc_ids = segment_ids(offsets)[token_order]
        self._tokens, starts, lengths = np.unique(
            tokens[token_order], return_index=True, return_counts=True
        )

        # Sort by a cheap signature to make identical posting lists adjacent, then compare them in full.
        list_order = np.lexsort(
            (np.add.reduceat(doc_ids * doc_ids, starts), doc_ids[starts], lengths)
        )
        lengths = lengths[list_order]
        doc_ids = doc_ids[concat_ranges(starts[list_order], lengths)]
        starts = np.cumsum(lengths) - lengths
        differs = (
            doc_ids != doc_ids[np.arange(len(doc_ids)) - np.repeat(lengths, lengths)]
        )
        is_new = np.logical_or.reduceat(differs, starts) | (
            np.diff(lengths, prepend=0) != 0
        )

        self._list_of_token = np.empty(len(list_order), np.int64)
        self._list_of_token[list_order] = np.cumsum(is_new) - 1
        list_ids = np.repeat(np.arange(is_new.sum()), lengths[is_new])
        postings = list_ids * self._size + doc_ids[np.repeat(is_new, lengths)]
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def search(
        self, tokens: np.ndarray, required: int, first: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of documents in ``range(first, stop)`` matching at least ``required`` tokens."""
        indices = np.minimum(
            np.searchsorted(self._tokens, tokens), len(self._tokens) - 1
        )
        list_ids, weights = np.unique(
            self._list_of_token[indices[self._tokens[indices] == tokens]],
            return_counts=True,
        )
        bases = list_ids * self._size
        lengths = self._seek(bases + stop) - self._seek(bases + first)
        longest_first = np.argsort(-lengths, kind="stable")[
            : np.count_nonzero(lengths > 0)
        ]
        bases = bases[longest_first]
        weights = weights[longest_first]
        if weights.sum() < required:
            return np.empty(0, np.int64), np.empty(0, np.int64)

        max_long_weight = min(
            required - 1, required / (_MU * math.log2(lengths.max()) + 1)
        )
        n_long = np.searchsorted(np.cumsum(weights), max_long_weight, side="right")
        required_in_short = required - int(weights[:n_long].sum())
        doc_ids, counts = self._merge_skip(
            bases[n_long:], weights[n_long:], required_in_short, first, stop
        )
        counts += self._probe(bases[:n_long], weights[:n_long], doc_ids)
        return doc_ids[counts >= required], counts[counts >= required]

    def _seek(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._postings, keys)

    def _probe(
        self, bases: np.ndarray, weights: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Count each document's matching tokens in the long posting lists by binary search."""
        keys = bases[:, None] + doc_ids
        return weights @ (self._postings[self._seek(keys)] == keys)

    def _merge_skip(
        self,
        bases: np.ndarray,
        weights: np.ndarray,
        required: int,
        first: int,
        stop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the short posting lists with a min-heap, skipping documents that cannot reach ``required`` matches."""
        list_weights = weights.tolist()
        heap: list[tuple[int, int]] = []

        def push_heads(list_ids: np.ndarray, min_doc_id: int) -> None:
            heads = (
                self._postings[self._seek(bases[list_ids] + min_doc_id)]
                - bases[list_ids]
            )
            for entry in zip(
                heads[heads < stop].tolist(), list_ids[heads < stop].tolist()
            ):
                heapq.heappush(heap, entry)

        doc_ids = [np.empty(0, np.int64)]
        counts = [np.empty(0, np.int64)]
        push_heads(np.arange(len(bases)), first)
        while True:
            # The pivot is the first head where cumulative weight reaches the threshold; no earlier document can match.
            popped, total_weight = [], 0
            while heap and total_weight < required:
                pivot, list_id = heapq.heappop(heap)
                popped.append(list_id)
                total_weight += list_weights[list_id]
            if total_weight < required:
                return np.concatenate(doc_ids), np.concatenate(counts)
            end = min(pivot + _STRIDE, stop)
            while heap and heap[0][0] < end:
                popped.append(heapq.heappop(heap)[1])

            list_ids = np.array(popped)
            starts = self._seek(bases[list_ids] + pivot)
            lengths = self._seek(bases[list_ids] + end) - starts
            doc_offsets = self._postings[concat_ranges(starts, lengths)] - np.repeat(
                bases[list_ids] + pivot, lengths
            )
            totals = np.bincount(
                doc_offsets, np.repeat(weights[list_ids], lengths)
            ).astype(np.int64)
            match_offsets = np.flatnonzero(totals >= required)
            doc_ids.append(match_offsets + pivot)
            counts.append(totals[match_offsets])
            push_heads(list_ids, end)
