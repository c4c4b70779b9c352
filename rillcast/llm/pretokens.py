r"""Pre-tokenization of UTF-8 text for byte-level BPE. Merges never cross pre-token boundaries.

The splits match the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``,
but are computed per batch with vectorised operations, which is several times faster than a regular expression.
"""

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from rillcast.llm.ragged import decode_code_points

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            kind
            for kind, example in examples.items()
            if len(split(example + chr(code_point))) == 1
        ),
        _SPACE,
    )


def piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all pre-tokens in ``data``. The result includes every offset in ``text_offsets``."""
    code_points = decode_code_points(data)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[distinct_code_points] = [
        _classify_code_point(cp) for cp in distinct_code_points.tolist()
    ]
    char_classes = class_lookup[code_points]

    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a plain space, attach it to the word.
    is_leading_whitespace = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_boundary[:-2] |= is_leading_whitespace
    is_boundary[1:-1] &= ~(is_leading_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            match_starts = match_starts[~is_text_start[match_starts + offset]]
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        is_boundary[match_starts + 1] = False
        is_boundary[match_starts + 1 + len(suffix)] = True
    return byte_offsets[is_boundary]
