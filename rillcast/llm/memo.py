"""Caching of expensive per-word computations across batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class BatchCache:
    """Memoises a function over arrays of distinct strings. Above ``max_bytes``, evicts all but the current batch."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 16 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys: pa.Array | None = None
        self._values: pa.Array | None = None

    def __call__(self, keys: pa.Array) -> pa.Array:
        if self._keys is None:
            self._keys, self._values = keys, self._compute(keys)
            return self._values
        batch_indices = pc.index_in(self._keys, keys).fill_null(-1).to_numpy()
        cache_indices = np.full(len(keys), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        missing_keys = keys.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
            len(missing_keys)
        )

        self._values = pa.concat_arrays([self._values, self._compute(missing_keys)])
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        values = self._values.take(cache_indices)
        if self._keys.nbytes + self._values.nbytes > self._max_bytes:
            self._keys, self._values = keys, values
        return values
