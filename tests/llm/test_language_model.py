"""Test lattice likelihoods against brute-force enumeration of all segmentations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillcast.llm.language_model import score_documents
from rillcast.llm.lattice import END, Lattice, Pieces
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

WEIGHTS = {
    b" a": 50.0,
    b"a": 30.0,
    b"ab": 20.0,
    b"bab": 9.0,
    b" abab": 5.0,
    "é".encode(): 2.0,
}
TOTAL_WEIGHT = sum(WEIGHTS.values()) + 2.0 * 256


def iter_segmentations(word: bytes):
    """Yield every segmentation of a word into subword pieces, with its probability."""
    if not word:
        yield [], 1.0
    for end in range(1, len(word) + 1):
        if weight := WEIGHTS.get(word[:end], 2.0 * (end == 1)):
            yield from (
                ([word[:end], *rest], prob * weight / TOTAL_WEIGHT)
                for rest, prob in iter_segmentations(word[end:])
            )


def test_forward_and_backward_sums_cover_all_segmentations():
    pieces = Pieces.from_weights(WEIGHTS)
    words = ["ababab", "a", "bébabxab", "😀", "abab"]
    lattice = Lattice(pa.array(words), pieces, pieces.prior)
    expected_counts = Counter()
    for count, (word, log_prob) in enumerate(
        zip(words, lattice.log_probabilities()), 1
    ):
        segmentations = list(iter_segmentations(f" {word}".encode()))
        assert log_prob == pytest.approx(
            math.log(sum(prob for _, prob in segmentations))
        )
        for segmentation, prob in segmentations:
            for piece in segmentation:
                expected_counts[piece] += count * prob / math.exp(log_prob)
    actual_counts = lattice.expected_uses(np.arange(1, 6))
    assert sorted(actual_counts[actual_counts > 0]) == pytest.approx(
        sorted(expected_counts.values())
    )


@pytest.mark.parametrize(
    "frequent_words", [5, 10_000], ids=["mostly joined", "mostly broadcast"]
)
def test_document_scores_sum_token_log_probabilities(spark, frequent_words):
    texts = [
        *(generate_prose(seed) for seed in range(20)),
        *EDGE_CASE_TEXTS,
        generate_prose(20, 20_000),
        generate_prose(1),
        "no id",
    ]
    ids = [*range(len(texts) - 2), 1, None]
    held_out = [doc_id is not None and doc_id % 3 == 0 for doc_id in ids]
    tokenized = [[*split_words(text, lower=True), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized, held_out)
        if not is_held_out
        for token in tokens
    )
    pieces = Pieces.from_weights(WEIGHTS)
    words = list({token for tokens in tokenized for token in tokens[:-1]})
    log_probs = dict(
        zip(words, Lattice(pa.array(words), pieces, pieces.prior).log_probabilities())
    )
    log_probs[None] = math.log(pieces.prior[END])

    def expected_metrics(tokens: list) -> tuple:
        baseline = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        score = sum(map(log_probs.get, tokens)) / math.log(10)
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            baseline,
            score,
        )

    docs = with_conflicting_columns(documents(spark, texts, ids))
    scored = score_documents(
        docs,
        pieces,
        F.col("doc_id") % 3 == 0,
        em_steps=0,
        frequent_words=frequent_words,
    )
    assert_rows_equal(
        scored,
        [
            (*metadata, *expected_metrics(tokens))
            for *metadata, tokens in zip(ids, held_out, tokenized)
        ],
    )


def test_adapting_pretrained_vocabulary_improves_held_out_scores_without_leakage(spark):
    def compute_scores(last_text: str, em_steps: int) -> list[float]:
        docs = documents(
            spark, [*(generate_prose(seed, 500) for seed in range(41)), last_text]
        )
        scored = score_documents(
            docs, Pieces.from_file(), F.col("doc_id") >= 40, em_steps
        )
        return [row.score for row in sorted(scored.collect())]

    adapted_scores = compute_scores(generate_prose(40, 500)[::-1], 1)
    assert 0 > adapted_scores[40] > max(compute_scores("", 0)[40], adapted_scores[41])
    assert compute_scores("zzz " * 5000, 1)[:41] == pytest.approx(adapted_scores[:41])
