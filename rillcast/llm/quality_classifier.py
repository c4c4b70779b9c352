"""A quality classifier: an additive model with pairwise interactions over document-level text statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rillcast.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from rillcast.llm.expressions import text_or_empty
from rillcast.llm.labels import stratified_sample
from rillcast.llm.ragged import (
    Words,
    to_list_array,
    flatten_lists,
    segment_ids,
    reduce_segments,
    flatten_strings,
)
from rillcast.llm.steps import frees_intermediates
from rillcast.llm.workers import make_batch_udf

ROWS_PER_CLASS = 10_000


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute features of non-null texts without language-specific vocabulary. Ratios with a zero denominator are 0."""
    words = Words.of(texts)
    vocabulary = words.vocabulary
    codes = words.codes.astype(np.int64)
    word_text_ids = segment_ids(words.offsets)
    vocab_bytes, vocab_offsets = flatten_strings(vocabulary)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    last_bytes = vocab_bytes[vocab_offsets[1:] - 1]
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(words.total(lengths), 1)

    def word_ratio(vocab_mask: np.ndarray | pa.Array) -> np.ndarray:
        return words.total(np.asarray(vocab_mask)) / n_words

    def char_ratio(characters: bytes) -> np.ndarray:
        return (
            words.total(
                reduce_segments(
                    np.add, np.isin(vocab_bytes, list(characters)), vocab_offsets
                )
            )
            / n_chars
        )

    def duplicate_ratio(keys: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's keys that duplicate an earlier key. Keys must be below 2 ** 40."""
        sorted_keys = np.sort(text_ids << 40 | keys)
        n_duplicates = np.bincount(
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40,
            minlength=len(texts),
        )
        return n_duplicates / np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)

    same_text = word_text_ids[1:] == word_text_ids[:-1]
    first = codes[:-1][same_text]
    second = codes[1:][same_text]
    bigram_text_ids = word_text_ids[1:][same_text]
    lines = pc.split_pattern(texts, "\n")
    line_offsets = lines.offsets.to_numpy()
    return {
        "words": words.counts,
        "word_length": n_chars / n_words,
        "words_per_line": words.counts / np.diff(line_offsets),
        "short_words": word_ratio(lengths <= 3),
        "long_words": word_ratio(lengths >= 15),
        "alphabetic_words": word_ratio(pc.utf8_is_alpha(vocabulary)),
        "upper_case_words": word_ratio(pc.utf8_is_upper(vocabulary)),
        "capitalised_words": word_ratio(pc.utf8_is_title(vocabulary)),
        "sentence_ends": word_ratio(np.isin(last_bytes, list(b".?"))),
        "clause_ends": word_ratio(np.isin(last_bytes, list(b",;:"))),
        "digits": char_ratio(b"0123456789"),
        "exclamation_marks": char_ratio(b"!"),
        "symbols": char_ratio(b"#$%&*+<=>@[\\]^_`{|}~"),
        "doubled_words": np.bincount(
            bigram_text_ids[first == second], minlength=len(texts)
        )
        / n_words,
        "repeated_words": duplicate_ratio(codes, word_text_ids),
        "repeated_pairs": duplicate_ratio(
            (first * len(vocabulary) + second) % 2**40, bigram_text_ids
        ),
        "repeated_lines": duplicate_ratio(
            lines.flatten().dictionary_encode().indices.to_numpy(),
            segment_ids(line_offsets),
        ),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts).values()))


@frees_intermediates
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a quality model on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), where 1 is good and 0 is bad.

    Executors extract features from a sample of at most ``rows_per_class`` texts per label, so the texts themselves are
    never collected to the driver. With fewer than two classes, every text scores the smoothed positive rate.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(texts)
        return to_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    features_udf = make_batch_udf(docs.sparkSession, extract_features, "array<double>")
    sample = stratified_sample(docs, labels, rows_per_class).withColumn(
        "features", features_udf("text")
    )
    examples = sample.drop("text").toArrow().sort_by("doc_id")
    feature_matrix = flatten_lists(examples["features"])[0].reshape(
        max(len(examples), 1), -1
    )
    return fit_additive_model(
        feature_matrix,
        examples["label"].to_numpy(),
        examples["weight"].to_numpy(),
        boosting,
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace ``score``, the probability that ``text`` as a whole is of good quality.

    Null text is treated as empty. Rows are scored independently, and all other columns are preserved.
    """

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    score_udf = make_batch_udf(docs.sparkSession, predict_probabilities, "double")
    return docs.withColumn("score", score_udf(text_or_empty()))
