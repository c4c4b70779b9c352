"""Word shingle sets for a batch of texts, represented as sorted 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rillcast.llm.ragged import Words

# The multipliers of the SplitMix64 finalizer.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words forms a single shingle, and a text without words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    # ngram_hashes[k][i] is the hash of the k + 1 words starting at position i.
    ngram_hashes = [word_hashes]
    for offset in range(1, shingle_size):
        ngram_hashes.append(_mix_hash(ngram_hashes[-1][:-1]) + word_hashes[offset:])

    result = []
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        width = max(1, min(shingle_size, count))
        shingles = np.sort(
            ngram_hashes[width - 1][start : start + count - width + 1].view(np.int64)
        )
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        result.append(shingles[is_first])
    return result
