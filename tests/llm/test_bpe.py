"""Tests for byte-pair encoding, using the tokenizers library as the reference implementation."""

import hashlib
import random
import struct

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rillcast.llm.bpe import DEFAULT_TOKENIZER, Tokenizer, decode_tokens
from rillcast.llm.memo import BatchCache
from rillcast.llm.queries import bpe_round_trip
from rillcast.llm.tokenizer_files import read_tokenizer_file
from tests.builders import frame
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    [*"'stdv  \n\t\x1c\x85\u00a0a1!é\u0558😀", "re", "ll", "<|endoftext|>", "<|", "aaa"]
)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_buffer(read_tokenizer_file(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@settings(deadline=None, max_examples=200, database=None)
@given(texts=st.lists(st.lists(FRAGMENTS).map("".join) | st.text(), min_size=1))
def test_encoding_matches_reference_and_round_trips(tokenizer, library, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(encoded).to_pylist() == texts


def test_round_trip_report_hashes_full_texts_and_encodes_once(
    spark, tmp_path, library, capsys
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 500_000),
        "a<|endoftext|> b",
        "twice",
        "twice",
    ]
    with_conflicting_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def compute_count_and_digests(text: str) -> tuple:
        token_ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            library.decode(token_ids, skip_special_tokens=False).encode(),
        )
        return len(token_ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )

    report_df = bpe_round_trip(spark, str(tmp_path))
    assert_rows_equal(
        report_df,
        [
            (doc_id, *compute_count_and_digests(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )
    report_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("makeValid") == 1
        and plan.count("ArrowEvalPython") == 2
        and "Exchange" not in plan
    )


def test_decode_handles_null_invalid_and_truncated_token_ids(spark, tokenizer, library):
    truncated_emoji_ids = library.encode("😀").ids[:1]
    tokens_df = frame(
        spark,
        [(None,), ([],), ([64, -1, None, 10**6, 65],), (truncated_emoji_ids,)],
        "token_ids array<int>",
    )
    assert_rows_equal(
        decode_tokens(tokens_df, tokenizer).select("decoded"),
        [("",), ("",), ("ab",), ("\ufffd",)],
    )


@pytest.mark.parametrize("copies", [1, 60], ids=["one by one", "side by side"])
def test_merge_ties_resolve_to_leftmost_pair_for_any_word_length(library, copies):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aaaeln", k=length))
        for length in (3, 7, 8, 31, 300)
        for _ in range(copies)
    ]
    text = " ".join([*words, "a" * 50_001])
    assert Tokenizer().encode(pa.array([text])).to_pylist() == [
        library.encode(text).ids
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer("word_bpe_49k.json")


def test_batch_cache_computes_only_misses_and_resets_when_full():
    cache_misses = []
    cache = BatchCache(
        lambda keys: cache_misses.append(keys.to_pylist()) or pc.utf8_upper(keys),
        max_bytes=35,
    )
    for batch in ("ab", "cb", "da", "ab"):
        assert cache(pa.array(list(batch))).to_pylist() == list(batch.upper())
    assert cache_misses == [["a", "b"], ["c"], ["d"], ["b"]]
