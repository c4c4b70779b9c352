"""The gap-weighted subsequence kernel (Lodhi et al., 2002) on short strings, and a support vector machine that uses it.

Similarity is based on shared three-character subsequences. Each occurrence is weighted by ``decay`` raised to the
number of skipped characters, so "idxiot" stays close to "idiot". Strings are padded with a boundary marker at both
ends, and the kernel is normalized to 1 for identical strings.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillcast.llm.ragged import decode_code_points, lengths_to_offsets, flatten_strings

# The most frequent characters get their own symbol, and all others share one. This bounds the subsequence table size.
MAX_ALPHABET = 126
_MARK, _RARE = 0, 1
_BLOCK_CELLS = 2**17
_NEWTON_STEPS = 20


@cache
def _index_triples(length: int) -> np.ndarray:
    return np.array(list(combinations(range(length), 3))).T


class SubsequenceKernel:
    """A subsequence kernel whose alphabet is built from example strings. All strings must be non-empty."""

    def __init__(self, examples: Sequence[str], decay: float):
        frequencies = Counter("".join(examples))
        alphabet = sorted(
            frequencies, key=lambda character: (-frequencies[character], character)
        )[:MAX_ALPHABET]
        self._points = np.array([*sorted(map(ord, alphabet)), 2**31], np.uint32)
        self._base = len(alphabet) + 2
        self._decay = decay

    def _blocks(
        self, strings: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield indices, subsequences (one column per string), gap weights and norms per block of equal-length strings."""
        lengths = pc.utf8_length(strings).to_numpy()
        code_points = decode_code_points(flatten_strings(strings)[0])
        offsets = lengths_to_offsets(lengths)
        alphabet_indices = np.searchsorted(self._points, code_points)
        symbol_ids = np.where(
            self._points[alphabet_indices] == code_points, alphabet_indices + 2, _RARE
        )
        for length in np.unique(lengths).tolist():
            first, second, third = _index_triples(length + 2)
            weights = (self._decay ** (third - first - 2)).astype(np.float32)
            indices = np.flatnonzero(lengths == length)
            for block in np.array_split(
                indices, -(-len(indices) * len(weights) // _BLOCK_CELLS)
            ):
                symbols = np.full((length + 2, len(block)), _MARK, np.int32)
                symbols[1:-1] = symbol_ids[offsets[block] + np.arange(length)[:, None]]
                subsequences = (
                    (symbols * self._base**2)[first]
                    + (symbols * self._base)[second]
                    + symbols[third]
                )
                yield block, subsequences, weights, self._norms(
                    symbols.T.astype(np.uint8, order="C")
                )

    def _norms(self, symbols: np.ndarray) -> np.ndarray:
        """Return sqrt(K(s, s)) for each string, summing over matches of the subsequence's middle character."""
        positions = np.arange(symbols.shape[1])
        gaps = np.triu(self._decay ** (positions - positions[:, None] - 1.0), 1).astype(
            np.float32
        )
        matches = (symbols[:, :, None] == symbols[:, None, :]).astype(np.float32)
        return np.sqrt(
            np.einsum(
                "sij,sij,sij->s",
                matches,
                gaps.T @ matches @ gaps,
                gaps @ matches @ gaps.T,
            )
        )

    def _features(
        self, strings: pa.Array, column_index: np.ndarray, n_features: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield string indices and their unit-norm feature vectors, truncated to the first ``n_features`` columns."""
        for block, subsequences, weights, norms in self._blocks(strings):
            for chunk in np.array_split(
                np.arange(len(block)), -(-len(block) * n_features // (8 * _BLOCK_CELLS))
            ):
                flat_indices = column_index[subsequences[:, chunk]] + np.arange(
                    len(chunk)
                ) * (n_features + 1)
                sums = np.bincount(
                    flat_indices.ravel(),
                    (weights[:, None] / norms[chunk]).ravel(),
                    len(chunk) * (n_features + 1),
                )
                yield block[chunk], sums.reshape(len(chunk), n_features + 1)[
                    :, :n_features
                ].astype(np.float32)

    def matrix(self, strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Return the kernel matrix between ``strings`` (rows) and ``landmarks`` (columns)."""
        feature_ids = np.unique(
            np.concatenate(
                [
                    subsequences.ravel()
                    for _, subsequences, _, _ in self._blocks(landmarks)
                ]
            )
        )
        column_index = np.full(self._base**3, len(feature_ids))
        column_index[feature_ids] = np.arange(len(feature_ids))
        basis = np.empty((len(landmarks), len(feature_ids)), np.float32)
        for indices, features in self._features(
            landmarks, column_index, len(feature_ids)
        ):
            basis[indices] = features
        result = np.empty((len(strings), len(landmarks)), np.float32)
        for indices, features in self._features(
            strings, column_index, len(feature_ids)
        ):
            result[indices] = features @ basis.T
        return result

    def fold(self, landmarks: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Sum weighted landmarks into a subsequence lookup table, so :meth:`evaluate` does not scale with their count."""
        table = np.zeros(self._base**3)
        for block, subsequences, weights, norms in self._blocks(landmarks):
            np.add.at(
                table, subsequences, weights[:, None] * coefficients[block] / norms
            )
        return table.astype(np.float32)

    def evaluate(self, table: np.ndarray, strings: pa.Array) -> np.ndarray:
        """Return each string's weighted sum of kernel values against the landmarks, using a table from :meth:`fold`."""
        result = np.empty(len(strings))
        for block, subsequences, weights, norms in self._blocks(strings):
            result[block] = weights @ table.take(subsequences) / norms
        return result


class KernelSVM:
    """A support vector machine with squared hinge loss, fitted on Nyström features from landmark strings."""

    def __init__(
        self,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        strings: pa.Array,
        signed_weights: np.ndarray,
    ):
        """Fit to ``strings``. In ``signed_weights``, the sign is the class label and the magnitude is the sample weight."""
        similarities = kernel.matrix(pa.concat_arrays([landmarks, strings]), landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(
            similarities[: len(landmarks)].astype(np.float64)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        features = np.column_stack(
            [similarities[len(landmarks) :] @ whitening, np.ones(len(strings))]
        )
        solution = _minimise_squared_hinge(
            features * np.sign(signed_weights)[:, None], np.abs(signed_weights)
        )
        self._kernel, self._bias = kernel, solution[-1]
        self._table = kernel.fold(landmarks, whitening @ solution[:-1])

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return the decision function values. A positive value predicts the positive class."""
        return self._kernel.evaluate(self._table, strings) + self._bias


def _minimise_squared_hinge(
    signed_features: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Minimize |w|² + sum of weight * max(0, 1 - row·w)² by damped Newton steps on the rows inside the margin."""

    def objective(solution: np.ndarray) -> float:
        return (
            solution @ solution
            + sample_weights @ np.maximum(1 - signed_features @ solution, 0) ** 2
        )

    solution = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        violates_margin = signed_features @ solution < 1
        rows = signed_features[violates_margin] * np.sqrt(
            sample_weights[violates_margin, None]
        )
        target = np.linalg.solve(
            rows.T @ rows + np.eye(len(solution)),
            rows.T @ np.sqrt(sample_weights[violates_margin]),
        )
        previous_loss = objective(solution)
        solution = min(
            (solution + step * (target - solution) for step in (1, 0.5, 0.25, 0.1)),
            key=objective,
        )
        if objective(solution) > previous_loss * (1 - 1e-3):
            break
    return solution
