"""Word probabilities under a unigram subword model, marginalised over all segmentations."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from rillcast.llm.ragged import concat_ranges, flatten_strings
from rillcast.llm.tokenizer_files import read_tokenizer_file

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
END = 0
_ROOT, _NO_NODE = 0, -1
# Finite substitute for log(0), so that subtracting log-probabilities never produces NaN.
_LOG_ZERO = -1e30


@dataclass(frozen=True)
class Pieces:
    """A subword vocabulary stored as a trie over UTF-8 bytes. Piece ids are node ids, and the root represents ``END``.

    ``edges`` holds ``parent * 256 + byte`` for each non-root node, in ascending order. ``prior`` holds each node's
    probability according to the vocabulary scores, or 0 for a prefix that is not itself a piece.
    """

    edges: np.ndarray
    prior: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> "Pieces":
        """Build a vocabulary in which a space starts a word. ``END`` and missing bytes get the minimum weight."""
        min_weight = min(weights.values())
        weights = (
            {b"": min_weight}
            | {bytes([byte]): min_weight for byte in range(256)}
            | weights
        )
        prefixes = {
            piece[:length] for piece in weights for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        prior = np.array([weights.get(prefix, 0.0) for prefix in nodes])
        return cls(
            np.array(
                [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
            ),
            prior / prior.sum(),
        )

    @classmethod
    def from_file(cls, path: str = DEFAULT_VOCABULARY) -> "Pieces":
        """Load the vocabulary from a SentencePiece model.

        Unigram scores are log-probabilities. BPE scores are negated ranks, converted to weights using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_proto=read_tokenizer_file(path)
        )
        ids = [
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        scores = np.array(model.get_score(ids))
        scores_are_ranks = np.array_equal(scores, scores.round())
        weights = (
            1 / (1 + np.minimum(-scores, len(ids)))
            if scores_are_ranks
            else np.exp(scores)
        )
        encoded_pieces = (
            piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)
        )
        return cls.from_weights(dict(zip(encoded_pieces, weights)))

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte, or ``_NO_NODE`` if there is none."""
        keys = nodes * 256 + next_bytes
        indices = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
        return np.where(self.edges[indices] == keys, indices + 1, _NO_NODE)


class Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space.

    Each word has a vertex before every byte and one after the last. Vertices that no piece spans are cut vertices
    (``_is_joint``): every path passes through them. The segments between them are therefore independent, and the
    forward and backward passes are vectorised across segments. This keeps scoring fast for writing systems without
    spaces, where an entire text is a single word.
    """

    def __init__(self, words: pa.Array, pieces: Pieces, probabilities: np.ndarray):
        word_bytes, offsets = flatten_strings(words)
        self._offsets = offsets + 2 * np.arange(len(offsets))
        next_bytes = np.full(self._offsets[-1], -1, np.int16)
        next_bytes[self._offsets[:-1]] = ord(" ")
        next_bytes[concat_ranges(self._offsets[:-1] + 1, np.diff(offsets))] = word_bytes

        # arcs[k][v] is the trie node matching the k + 1 bytes before vertex v.
        arcs = []
        vertices = np.flatnonzero(next_bytes >= 0)
        nodes = np.full(len(vertices), _ROOT)
        while len(vertices):
            nodes = pieces.children(nodes, next_bytes[vertices])
            vertices = vertices + 1
            arcs.append(np.full(len(next_bytes), _NO_NODE, np.int32))
            arcs[-1][vertices] = nodes
            can_extend = (nodes != _NO_NODE) & (next_bytes[vertices] >= 0)
            nodes = nodes[can_extend]
            vertices = vertices[can_extend]
        self._arcs = np.stack(arcs)
        # Append a zero-probability sentinel for _NO_NODE (-1) to index.
        padded_probs = np.append(probabilities, 0.0)
        self._log_weights = np.log(
            padded_probs,
            out=np.full(len(padded_probs), _LOG_ZERO),
            where=padded_probs > 0,
        )

        max_arc_lengths = np.zeros(len(next_bytes), np.int64)
        for length, nodes in enumerate(self._arcs, 1):
            max_arc_lengths[padded_probs[nodes] > 0] = length
        vertices = np.arange(len(next_bytes))
        earliest_source = np.minimum.accumulate((vertices - max_arc_lengths)[::-1])[
            ::-1
        ]
        self._is_joint = np.append(earliest_source[1:] >= vertices[:-1], True)
        cut_vertices = np.flatnonzero(self._is_joint)
        within_word = next_bytes[cut_vertices[:-1]] >= 0
        self._firsts = cut_vertices[:-1][within_word]
        self._lengths = np.diff(cut_vertices)[within_word]

        # Forward pass: log of the total weight of all paths to each vertex from the preceding cut vertex.
        self._forward = np.zeros(len(next_bytes))
        for vertices, _, _, log_probs in self._steps(range(1, self._lengths.max() + 1)):
            max_log_probs = log_probs.max(axis=0)
            self._forward[vertices] = max_log_probs + np.log(
                np.exp(log_probs - max_log_probs).sum(axis=0)
            )

    def _steps(
        self, depths: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the vertices at each depth, with their incoming arcs' sources, trie nodes and path log-weights."""
        length_order = np.argsort(self._lengths)
        starts = self._firsts[length_order]
        lengths = self._lengths[length_order]
        for depth in depths:
            vertices = starts[np.searchsorted(lengths, depth) :] + depth
            nodes = self._arcs[:depth, vertices]
            sources = vertices - np.arange(1, len(nodes) + 1)[:, None]
            log_probs = self._log_weights[nodes]
            log_probs[: depth - 1] += self._forward[sources[: depth - 1]]
            yield vertices, sources, nodes, log_probs

    def log_probabilities(self) -> np.ndarray:
        """Return the natural logarithm of each word's marginal probability."""
        return np.add.reduceat(self._forward * self._is_joint, self._offsets[:-1])

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        flow = np.where(
            self._is_joint, np.repeat(word_counts, np.diff(self._offsets)), 0.0
        )
        arc_counts = np.zeros(self._arcs.shape)
        for vertices, sources, _, log_probs in self._steps(
            range(self._lengths.max(), 0, -1)
        ):
            incoming_counts = flow[vertices] * np.exp(
                log_probs - self._forward[vertices]
            )
            flow[sources] += incoming_counts * ~self._is_joint[sources]
            arc_counts[: len(incoming_counts), vertices] = incoming_counts
        is_used = arc_counts > 0
        return np.bincount(
            self._arcs[is_used], arc_counts[is_used], len(self._log_weights) - 1
        )
