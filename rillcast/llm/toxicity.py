"""Toxicity scoring using an SVM with a subsequence string kernel and the Nystroem approximation.

The SVM scores individual words, and a text's score is driven by its most toxic words. Labels apply to sentences or
longer texts rather than words, so training alternates between selecting examples and refitting, as in multiple-instance
SVMs (Andrews et al., 2002): the top candidate words from toxic texts are the positives, and the highest-scoring words
from clean texts are the hard negatives. Logistic regression then calibrates a text's top margins into a probability.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillcast.llm.additive_model import sigmoid
from rillcast.llm.expressions import text_or_empty
from rillcast.llm.labels import stratified_sample
from rillcast.llm.memo import BatchCache
from rillcast.llm.ragged import (
    Words,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)
from rillcast.llm.steps import frees_intermediates, stored
from rillcast.llm.string_kernel import KernelSVM, SubsequenceKernel
from rillcast.llm.workers import make_batch_udf, map_batches

# Longer words are scored in overlapping windows of this many characters.
_WINDOW_CHARS = 20
_STEM_LENGTH = 5
_SPELLED_OUT_LETTERS = 4
_TOP_MARGINS = 3
_LOWEST_MARGIN = -1.0
# Per toxic text: the maximum number of candidate words, and the number of words per positive example selected.
_SUSPECTS_PER_TEXT, _WORDS_PER_EXAMPLE = 24, 60


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for :func:`fit_toxicity_model`.

    Training uses at most ``rows_per_class`` texts per label. The ``clean_words`` words with the highest document
    frequency in clean texts form the negative pool, from which each pass mines ``negatives_per_pass`` hard negatives.
    """

    rows_per_class: int = 4000
    clean_words: int = 200_000
    negatives_per_pass: int = 1500
    max_positives: int = 2000
    landmarks: int = 512
    passes: int = 4
    decay: float = 0.5
    cost: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Picklable model holding cached SVM word ``margins`` and the logistic coefficients for :func:`_pooled_margins`."""

    margins: BatchCache | None
    coefficients: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text. Texts must be non-null."""
        features = (
            np.ones((len(texts), 1))
            if self.margins is None
            else _pooled_margins(self.margins, texts)
        )
        return sigmoid(features @ self.coefficients)


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric words, normalizing obfuscations like "i.d.i.o.t" and "i d i o t"."""
    words = Words.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\p{L}\p{N}]+", ""
    )
    lengths = pc.utf8_length(normalized).to_numpy()

    # Each word maps to a range of tokens: none if empty after normalization, its windows if long, otherwise itself.
    extra_tokens: list[str] = []
    starts = np.arange(len(normalized))
    counts = (lengths > 0).astype(np.int64)
    for code in np.flatnonzero(lengths > _WINDOW_CHARS).tolist():
        windows = _char_windows(normalized[code].as_py())
        starts[code], counts[code] = len(normalized) + len(extra_tokens), len(windows)
        extra_tokens += windows
    starts = starts[words.codes]
    counts = counts[words.codes]

    for start, stop in _find_single_letter_runs(
        lengths[words.codes] == 1, words.offsets
    ):
        windows = _char_windows(
            "".join(
                normalized.take(words.codes[start:stop]).to_numpy(zero_copy_only=False)
            )
        )
        starts[start : start + len(windows)] = (
            len(normalized) + len(extra_tokens) + np.arange(len(windows))
        )
        extra_tokens += windows

    token_ids = concat_ranges(starts, counts)
    is_used = np.bincount(token_ids, minlength=len(normalized) + len(extra_tokens)) > 0
    tokens = (
        pa.concat_arrays([normalized, pa.array(extra_tokens, normalized.type)])
        .filter(is_used)
        .dictionary_encode()
    )
    codes = tokens.indices.to_numpy()[lengths_to_offsets(is_used)[token_ids]]
    return Words(tokens.dictionary, codes, lengths_to_offsets(counts)[words.offsets])


def _char_windows(word: str) -> list[str]:
    return [
        word[start : start + _WINDOW_CHARS]
        for start in range(
            0, max(len(word) - _WINDOW_CHARS // 2, 1), _WINDOW_CHARS // 2
        )
    ]


def _find_single_letter_runs(
    is_letter: np.ndarray, offsets: np.ndarray
) -> list[tuple[int, int]]:
    """Return the (start, stop) spans of consecutive one-letter words, without crossing text boundaries."""
    pattern = re.compile(b"\x01" * _SPELLED_OUT_LETTERS + b"\x01*")
    flags = is_letter.tobytes()
    return [
        run.span()
        for bounds in zip(offsets[:-1], offsets[1:])
        for run in pattern.finditer(flags, *bounds)
    ]


def _compute_margins(machine: KernelSVM, words: pa.Array) -> pa.Array:
    return pa.array(machine.margins(words))


def _pooled_margins(margin_cache: BatchCache, texts: pa.Array) -> np.ndarray:
    """Build per-text features: an intercept, top word margins, and the square root of the positive-margin share."""
    words = extract_normalized_words(texts)
    margins = margin_cache(words.vocabulary).to_numpy()
    positions = np.flatnonzero((margins > _LOWEST_MARGIN)[words.codes])
    values = margins[words.codes[positions]]
    text_ids = np.searchsorted(words.offsets, positions, side="right") - 1
    values = values[np.lexsort((-values, text_ids))]
    ranks = np.arange(len(values)) - np.searchsorted(text_ids, text_ids)
    top_margins = np.full((len(texts), _TOP_MARGINS), _LOWEST_MARGIN)
    top_margins[text_ids[ranks < _TOP_MARGINS], ranks[ranks < _TOP_MARGINS]] = values[
        ranks < _TOP_MARGINS
    ]
    positive_pct = (
        100 * words.total(np.clip(margins, 0, 1)) / np.maximum(words.counts, 1)
    )
    return np.column_stack(
        [np.ones(len(texts)), np.minimum(top_margins, 1), np.sqrt(positive_pct)]
    )


@frees_intermediates
def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the sentences or longer texts in ``docs`` (doc_id, text) labelled in ``labels`` (doc_id, label).

    Label 1 is toxic and 0 is clean. If no word distinguishes the toxic texts, for example when one class is missing,
    the model predicts the smoothed toxic class prior for every text.
    """
    sample = stratified_sample(docs, labels, training.rows_per_class)
    toxic_candidates, clean_words = _select_training_words(sample, training)
    if not len(toxic_candidates) or not len(clean_words):
        toxic_weight, total_weight = sample.selectExpr(
            "nvl(sum(weight * label), 0)", "nvl(sum(weight), 0)"
        ).first()
        return ToxicityModel(
            None, np.log([(toxic_weight + 0.5) / (total_weight - toxic_weight + 1)])
        )
    svm = _fit_svm(toxic_candidates, clean_words, training)
    margin_cache = BatchCache(partial(_compute_margins, svm))

    def extract_features(texts: pa.Array) -> pa.Array:
        features = _pooled_margins(margin_cache, texts)
        return to_list_array(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )

    features_col = make_batch_udf(docs.sparkSession, extract_features, "array<double>")(
        "text"
    )
    examples = (
        sample.withColumn("evidence", features_col)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    features = flatten_lists(examples["evidence"])[0].reshape(len(examples), -1)
    return ToxicityModel(
        margin_cache,
        _fit_logistic(
            features, examples["label"].to_numpy(), examples["weight"].to_numpy()
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the whole ``text`` is toxic.

    Null text is treated as an empty string. Rows are scored independently, and other columns are preserved.
    """
    score_udf = make_batch_udf(
        docs.sparkSession, lambda texts: pa.array(model.probabilities(texts)), "double"
    )
    return docs.withColumn("score", score_udf(text_or_empty()))


def _select_training_words(
    sample: DataFrame, training: TrainingConfig
) -> tuple[pa.Table, pa.Array]:
    """Return the top candidate words per toxic text, and the clean words with the highest document frequency."""

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        words = extract_normalized_words(batch["text"])
        word_lists = to_list_array(words.vocabulary.take(words.codes), words.offsets)
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "n_words": words.counts,
            "words": word_lists,
        }

    schema = "doc_id long, label int, n_words long, words array<string>"
    tokenized = map_batches(
        sample.withColumn("doc_id", F.xxhash64("doc_id")),
        tokenize_batch,
        schema,
        "text",
    )
    tokenized = stored(
        tokenized.withColumn("words", F.array_distinct("words")), "words"
    )
    base_rate = (
        tokenized.selectExpr(
            "(sum(label * size(words)) + 1) / (sum(size(words)) + 2)"
        ).first()[0]
        or 0.5
    )

    def compute_term_stats(terms: Column, name: str) -> DataFrame:
        """Compute each term's document frequency per label and its toxicity log-likelihood ratio."""
        counts = tokenized.select("label", F.explode(terms).alias(name)).groupBy(name)
        counts = counts.agg(
            F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
        )
        toxic, clean = F.col("toxic"), F.col("clean")
        toxic_rate = 1 - (1 - base_rate) / 20
        llr = (
            toxic * np.log(toxic_rate / base_rate).item()
            + clean * np.log((1 - toxic_rate) / (1 - base_rate)).item()
        )
        return counts.withColumn(f"{name}_lean", llr)

    word_stats = stored(compute_term_stats(F.col("words"), "word"), "spread")
    stem_stats = compute_term_stats(
        F.array_distinct(
            F.transform("words", lambda word: F.left(word, F.lit(_STEM_LENGTH)))
        ),
        "stem",
    )
    toxic_stems = stored(
        stem_stats.filter("stem_lean > 0").select("stem", "stem_lean"), "stems"
    )
    toxic_candidates = (
        tokenized.filter("label = 1")
        .select("doc_id", "n_words", F.explode("words").alias("word"))
        .join(word_stats.filter("word_lean > 0"), "word")
        .join(toxic_stems, F.left("word", F.lit(_STEM_LENGTH)) == F.col("stem"), "left")
        .select(
            "doc_id",
            "n_words",
            "word",
            F.greatest("word_lean", "stem_lean").alias("lean"),
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("doc_id").orderBy(F.desc("lean"), "word")
            ),
        )
        .filter(F.col("rank") <= _SUSPECTS_PER_TEXT)
    )
    clean_words = (
        word_stats.filter("word_lean <= 0")
        .orderBy(F.desc("clean"), F.xxhash64("word"))
        .limit(training.clean_words)
    )
    sorted_candidates = toxic_candidates.toArrow().sort_by(
        [("doc_id", "ascending"), ("rank", "ascending")]
    )
    return (
        sorted_candidates,
        clean_words.select("word").toArrow()["word"].combine_chunks(),
    )


def _fit_svm(
    toxic_candidates: pa.Table, clean_words: pa.Array, training: TrainingConfig
) -> KernelSVM:
    rng = np.random.default_rng(training.seed)
    encoded = toxic_candidates["word"].combine_chunks().dictionary_encode()
    candidate_words = encoded.dictionary
    codes = encoded.indices.to_numpy()
    text_ids = np.cumsum(toxic_candidates["rank"].to_numpy() == 1)
    top_k_mask = (
        toxic_candidates["rank"].to_numpy()
        <= 1 + toxic_candidates["n_words"].to_numpy() // _WORDS_PER_EXAMPLE
    )
    llr = toxic_candidates["lean"].to_numpy()
    kernel = SubsequenceKernel(
        candidate_words.to_pylist() + clean_words.to_pylist(), training.decay
    )

    candidate_margins = np.zeros(len(candidate_words))
    negatives = np.arange(min(len(clean_words), training.negatives_per_pass))
    negatives = np.union1d(
        negatives, rng.integers(len(clean_words), size=training.negatives_per_pass)
    )
    for remaining_passes in reversed(range(training.passes)):
        # Sorting only reorders words within each text, so ``top_k_mask`` still selects that text's top k.
        selected = np.lexsort((-np.log(llr) - candidate_margins[codes], text_ids))[
            top_k_mask
        ]
        votes = np.bincount(codes[selected], minlength=len(candidate_words))
        positives = np.argsort(-votes, kind="stable")[
            : min(np.count_nonzero(votes), training.max_positives)
        ]
        toxic = candidate_words.take(positives)
        clean = clean_words.take(negatives)
        n_toxic = min(len(toxic), training.landmarks // 2)
        landmarks = pa.concat_arrays(
            [toxic[:n_toxic], clean[: training.landmarks - n_toxic]]
        )
        costs = training.cost * np.append(
            np.sqrt(votes[positives]), np.full(len(clean), -1.0)
        )
        svm = KernelSVM(kernel, landmarks, pa.concat_arrays([toxic, clean]), costs)
        if remaining_passes:
            candidate_margins = svm.margins(candidate_words)
            clean_margins = svm.margins(clean_words)
            negatives = np.union1d(
                negatives, np.argsort(-clean_margins)[: training.negatives_per_pass]
            )
            negatives = negatives[np.argsort(-clean_margins[negatives], kind="stable")]
    return svm


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_iter: int = 25
) -> np.ndarray:
    """Fit a logistic regression with a unit ridge penalty by Newton's method."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(n_iter):
        predicted = sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian, features.T @ (weights * (labels - predicted)) - coefficients
        )
    return coefficients
