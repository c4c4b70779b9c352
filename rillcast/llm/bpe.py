"""Byte-level BPE encoding and decoding that produces the same token ids as the tokenizers library."""

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rillcast.llm.expressions import text_or_empty
from rillcast.llm.memo import BatchCache
from rillcast.llm.merge_tree import MergeTable, merge_words
from rillcast.llm.pretokens import piece_offsets
from rillcast.llm.ragged import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    flatten_strings,
)
from rillcast.llm.tokenizer_files import read_tokenizer_file
from rillcast.llm.workers import make_batch_udf

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise the next code point from U+0100."""
    unprintable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    core_settings = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return core_settings == ("BPE", "ByteLevel", True) and not any(unsupported_options)


class Tokenizer:
    """A byte-level BPE tokenizer loaded from ``tokenizer.json``. Ignores truncation, padding and post-processing."""

    def __init__(self, path: str = DEFAULT_TOKENIZER):
        spec = json.loads(read_tokenizer_file(path))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        self._merges = MergeTable(
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
            ).reshape(-1, 3)
        )
        self._byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }

        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        base_vocab = {
            token: id_
            for token, id_ in vocab.items()
            if token.encode() not in self._added
        }
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in base_vocab.items()
        }
        id_to_bytes |= {id_: content for content, id_ in self._added.items()}
        # Unknown ids map to the empty sentinel entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self._merged = BatchCache(self._merge)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts, running BPE merges only for pre-tokens that are not cached."""
        data, offsets = flatten_strings(texts)
        added_starts, added_ends, added_ids = self._find_added(data, offsets)
        bounds = piece_offsets(
            data, np.concatenate([offsets, added_starts, added_ends])
        )
        if len(added_ids):
            bounds = np.setdiff1d(
                bounds,
                concat_ranges(added_starts + 1, added_ends - added_starts - 1),
                assume_unique=True,
            )

        pretokens = to_binary_array(data, bounds).dictionary_encode()
        ids, id_offsets = flatten_lists(self._merged(pretokens.dictionary))

        dict_indices = pretokens.indices.to_numpy()
        starts = id_offsets[dict_indices]
        lengths = np.diff(id_offsets)[dict_indices]
        added_indices = np.searchsorted(bounds, added_starts)
        starts[added_indices], lengths[added_indices] = (
            len(ids) + np.arange(len(added_indices)),
            1,
        )
        token_ids = np.append(ids, added_ids.astype(np.int32))[
            concat_ranges(starts, lengths)
        ]
        return to_list_array(
            token_ids, lengths_to_offsets(lengths)[np.searchsorted(bounds, offsets)]
        )

    def decode(self, token_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to text, including added tokens."""
        ids, offsets = flatten_lists(token_lists)
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, byte_offsets = flatten_strings(self._spellings.take(lookup_ids))
        texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _merge(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = flatten_strings(pretokens)
        return to_list_array(*merge_words(self._byte_ids[data], offsets, self._merges))

    def _find_added(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offsets, end offsets and ids of added tokens, using leftmost-longest matching."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or b"(?!)"
        )
        matches = (
            match
            for span in zip(offsets[:-1], offsets[1:])
            for match in pattern.finditer(data.data, *span)
        )
        return (
            np.array(
                [(*match.span(), self._added[match[0]]) for match in matches], np.int64
            )
            .reshape(-1, 3)
            .T
        )


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode ``text`` without truncation, adding or replacing the ``token_ids`` column.

    Null or empty text produces no tokens. Added tokens found in the text map to their own ids. Rows are encoded
    independently, and other columns are preserved.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    encode_udf = make_batch_udf(
        docs.sparkSession, lambda texts: tokenizer_bc.value.encode(texts), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def decode_tokens(
    docs: DataFrame, tokenizer: Tokenizer, output_col: str = "decoded"
) -> DataFrame:
    """Decode ``token_ids`` to text, adding or replacing the column named by ``output_col``.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    decode_udf = make_batch_udf(
        docs.sparkSession,
        lambda ids: tokenizer_bc.value.decode(ids),
        "string",
        cheap=True,
    )
    return docs.withColumn(output_col, decode_udf("token_ids"))
