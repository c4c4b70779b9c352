"""Document scoring by marginal likelihood under a unigram subword language model.

The subword pieces and their initial weights come from an existing vocabulary, and the weights are then fitted to the
training documents by expectation-maximisation (EM). Pieces never cross word boundaries, so a document's lattice is the
concatenation of its word lattices, and each distinct word in the corpus is scored only once.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillcast.llm.expressions import text_or_empty
from rillcast.llm.lattice import END, Lattice, Pieces
from rillcast.llm.ragged import Words, to_list_array, lengths_to_offsets
from rillcast.llm.steps import frees_intermediates, stored
from rillcast.llm.workers import make_batch_udf, map_batches

FREQUENT_WORDS = 200_000
_MAX_FREQUENT_WORD_BYTES = 40
# Strength of the vocabulary prior, as a pseudo-count of training pieces.
_PRIOR_PIECES = 10_000
_LATTICE_BYTES = 2**17
# The end-of-document token is represented by the empty string.
_END_WORD = ""
_SUM_COLUMNS = ("n_known", "base_score", "score")


@frees_intermediates
def score_documents(
    docs: DataFrame,
    pieces: Pieces,
    held_out: Column,
    em_steps: int = 1,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) that are not ``held_out``, then score every row.

    Each text is tokenized into words, with A-Z lower-cased, plus an end-of-document token. The output columns are
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score and score. ``score`` is the
    log10 probability of the tokens, marginalised over all segmentations; with ``em_steps=0`` it uses the vocabulary
    prior. ``base_score`` is a baseline: the log10 probability under a word-level unigram model with add-one smoothing.

    Null text is treated as empty and has only the end-of-document token. Duplicate rows are counted and scored
    separately, regardless of doc_id. Other columns are ignored, and empty input gives empty output. Scores for the
    ``frequent_words`` most frequent short words are broadcast to avoid shuffling hot keys, and the rest are joined.
    This limit does not affect the result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    word_counts = stored(_count_words(texts), "words")
    train_docs_expr = f"nvl(sum(trained) FILTER (WHERE word = '{_END_WORD}'), 0)"
    total_exprs = "nvl(sum(trained), 0)", "count_if(trained > 0)", train_docs_expr
    train_tokens, distinct_tokens, train_docs = word_counts.selectExpr(
        *total_exprs
    ).first()

    probabilities = pieces.prior
    for _ in range(em_steps):
        probabilities = _run_em_step(word_counts, pieces, probabilities, train_docs)

    def score_words(words: pa.Array) -> pa.Array:
        log_probs = Lattice(words, pieces, probabilities).log_probabilities()
        return pa.array(
            np.where(
                pc.equal(words, _END_WORD), math.log(probabilities[END]), log_probs
            )
            / math.log(10)
        )

    lexicon = word_counts.select(
        "word",
        "seen",
        (F.col("trained") > 0).cast("long").alias("n_known"),
        F.log10((F.col("trained") + 1) / (train_tokens + distinct_tokens + 1)).alias(
            "base_score"
        ),
        make_batch_udf(docs.sparkSession, score_words, "double", _LATTICE_BYTES)(
            "word"
        ).alias("score"),
    )
    scored = _sum_over_tokens(texts, stored(lexicon, "lexicon"), frequent_words)
    train_tokens_col = F.lit(train_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens_col,
        "base_score",
        "score",
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each word's occurrences in all texts (``seen``) and in the training texts (``trained``)."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = Words.of(pc.ascii_lower(batch["text"]))
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        vocab_size = len(words.vocabulary)
        train_counts = np.bincount(
            words.codes[np.repeat(is_train, words.counts)], minlength=vocab_size
        )
        return {
            "word": pa.concat_arrays(
                [words.vocabulary, pa.array([_END_WORD], words.vocabulary.type)]
            ),
            "seen": np.append(
                np.bincount(words.codes, minlength=vocab_size), len(batch)
            ),
            "trained": np.append(train_counts, is_train.sum()),
        }

    partial_counts = map_batches(
        texts.drop("doc_id"),
        count_batch,
        "word string, seen long, trained long",
        "text",
    )
    return partial_counts.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def _run_em_step(
    word_counts: DataFrame, pieces: Pieces, probabilities: np.ndarray, train_docs: int
) -> np.ndarray:
    """Run one EM iteration over all training words and return the updated piece probabilities."""

    def run_e_step(batch: pa.RecordBatch) -> dict:
        batch_counts = Lattice(batch["word"], pieces, probabilities).expected_uses(
            batch["trained"].to_numpy()
        )
        return {
            "piece": np.flatnonzero(batch_counts),
            "uses": batch_counts[batch_counts != 0],
        }

    train_words = word_counts.filter(
        (F.col("trained") > 0) & (F.col("word") != _END_WORD)
    ).select("word", "trained")
    expected_counts = map_batches(
        train_words, run_e_step, "piece long, uses double", "word", _LATTICE_BYTES
    )
    # Safe to collect: there is at most one row per vocabulary piece.
    totals = expected_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = _PRIOR_PIECES * pieces.prior
    piece_counts[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
    piece_counts[END] += train_docs
    return piece_counts / piece_counts.sum()


def _sum_over_tokens(
    texts: DataFrame, lexicon: DataFrame, frequent_words: int
) -> DataFrame:
    """Sum the lexicon's per-word values over the tokens of each text."""
    frequent_lexicon = (
        lexicon.filter(F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
        .filter(
            (F.col("seen") > _find_frequency_threshold(lexicon, frequent_words))
            | (F.col("word") == _END_WORD)
        )
        .toArrow()
    )
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(
        frequent_lexicon.drop_columns("seen").combine_chunks()
    )

    def sum_frequent(batch: pa.RecordBatch) -> dict:
        lookup = lexicon_bc.value
        words = Words.of(pc.ascii_lower(batch["text"]))
        vocab_indices = (
            pc.index_in(lookup["word"], words.vocabulary).fill_null(-1).to_numpy()
        )
        end_word_index = pc.index(lookup["word"], _END_WORD).as_py()
        in_batch = vocab_indices >= 0
        is_rare = np.ones(len(words.vocabulary), bool)
        is_rare[vocab_indices[in_batch]] = False

        def sum_column(name: str) -> np.ndarray:
            values = lookup[name].to_numpy()
            word_values = np.zeros(len(words.vocabulary), values.dtype)
            word_values[vocab_indices[in_batch]] = values[in_batch]
            return words.total(word_values) + values[end_word_index]

        rare_mask = is_rare[words.codes]
        rare_words = to_list_array(
            words.vocabulary.take(words.codes[rare_mask]),
            lengths_to_offsets(rare_mask)[words.offsets],
        )
        doc_columns = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": words.counts + 1,
        }
        return (
            doc_columns
            | {name: sum_column(name) for name in _SUM_COLUMNS}
            | {"rare": rare_words}
        )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
        "rare array<string>"
    )
    partial_sums = map_batches(texts, sum_frequent, schema, "text").withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_sums = stored(partial_sums, "sums")
    rare_sums = (
        partial_sums.select("row", F.explode("rare").alias("word"))
        .join(lexicon, "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
        for name in _SUM_COLUMNS
    }
    return partial_sums.join(rare_sums, "row", "left").withColumns(totals)


def _find_frequency_threshold(lexicon: DataFrame, limit: int) -> int:
    """Find the lowest frequency that at most ``limit`` words exceed."""
    # N tokens have fewer than sqrt(2 N) distinct frequencies, and only the top limit + 1 are needed.
    cumulative_words = 0
    for frequency, n_words in (
        lexicon.groupBy("seen")
        .count()
        .orderBy(F.desc("seen"))
        .limit(limit + 1)
        .collect()
    ):
        cumulative_words += n_words
        if cumulative_words > limit:
            return frequency
    return 0
