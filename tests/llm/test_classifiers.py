"""Test the quality and toxicity classifiers on held-out data. The toxic and low-quality samples are synthetic."""

import pickle
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rillcast.llm import queries
from rillcast.llm.additive_model import BoostingConfig, fit_additive_model
from rillcast.llm.labels import stratified_sample
from rillcast.llm.string_kernel import SubsequenceKernel
from rillcast.llm.toxicity import (
    TrainingConfig,
    fit_toxicity_model,
    extract_normalized_words,
    score_toxicity,
)
from tests.builders import frame
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "worthless", "pathetic"]


def test_kernel_weights_shared_subsequences_by_gap_length():
    def subsequence_features(word: str) -> dict:
        padded, weights = f"^{word}^", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i], padded[j], padded[k]] += 0.6 ** (k - i - 2)
        return {
            key: value / np.linalg.norm(list(weights.values()))
            for key, value in weights.items()
        }

    words = ["idiot", "idxiot", "a", "aaaa", "été", "mississippi"]
    vectors = list(map(subsequence_features, words))
    expected = np.array(
        [
            [sum(a[key] * b.get(key, 0) for key in a) for b in vectors[:4]]
            for a in vectors
        ]
    )
    kernel = SubsequenceKernel(words, 0.6)
    strings = pa.array(words)
    coefficients = np.array([1.0, -2.0, 3.0, 0.5])
    assert kernel.matrix(strings, strings[:4]) == pytest.approx(expected, abs=1e-5)
    folded_scores = kernel.evaluate(kernel.fold(strings[:4], coefficients), strings)
    assert folded_scores == pytest.approx(expected @ coefficients, abs=1e-5)


def test_normalization_deobfuscates_per_text_and_chunks_long_words():
    words = extract_normalized_words(
        pa.array(["I.d.I.o.T !!! a b", "c d", "", "f o o l", "x" * 25 + "end"])
    )
    decoded = [
        words.vocabulary.take(words.codes[a:b]).to_pylist()
        for a, b in zip(words.offsets, words.offsets[1:])
    ]
    assert decoded == [
        ["idiot", "a", "b"],
        ["c", "d"],
        [],
        ["fool", "o", "o", "l"],
        ["x" * 20, "x" * 15 + "end"],
    ]


def test_toxicity_model_detects_obfuscated_insults(spark):
    def make_sentence(seed: int, *insults: str) -> str:
        return " ".join([generate_prose(seed, 5), *insults, generate_prose(-seed, 4)])

    rng = random.Random(0)
    train_texts = [make_sentence(n, *rng.sample(INSULTS, n % 2)) for n in range(400)]
    labels = frame(spark, [(n, n % 2) for n in range(400)], "doc_id bigint, label int")
    model = fit_toxicity_model(
        documents(spark, train_texts), labels, TrainingConfig(landmarks=128, passes=2)
    )
    model = pickle.loads(pickle.dumps(model))

    obfuscated = [
        "IDIOT!",
        "s.t.u.p.i.d",
        "i d i o t",
        "stuupid",
        "worthlxess",
        "pa7thetic",
    ]
    toxic = [make_sentence(500 + n, insult) for n, insult in enumerate(obfuscated)]
    clean = [*(make_sentence(seed) for seed in range(600, 650)), *EDGE_CASE_TEXTS]
    long_texts = [generate_prose(0, 50_000) + suffix for suffix in ("", " idiot")]
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, toxic + clean + long_texts)), model
    )
    scores = {row.text: row.score for row in scored.collect()}
    assert (
        min(map(scores.get, toxic)) > 0.5 > max(map(scores.get, clean))
        and scores[None] == scores[""] >= 0
    )
    assert scores[long_texts[1]] > scores[long_texts[0]]


def test_additive_model_needs_pairwise_term_to_learn_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    for pairs, low, high in [(0, 0.4, 0.6), (1, 0.93, 1)]:
        model = fit_additive_model(
            features[:3000], labels[:3000], np.ones(3000), BoostingConfig(pairs=pairs)
        )
        assert (
            low
            <= np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
            <= high
        )
    assert model.terms[-1].features == (1, 3)


def test_stratified_sample_caps_and_weights_each_class(spark):
    docs = with_conflicting_columns(
        documents(spark, ["text"] * 24, [*range(22), 21, None])
    )
    labels = [
        *((n, 0) for n in range(20)),
        (20, None),
        (21, 0),
        (21, 1),
        (None, 1),
        (99, 1),
        (0, 7),
    ]
    sample = stratified_sample(
        docs, frame(spark, labels, "doc_id bigint, label int"), rows_per_class=5
    )
    assert_rows_equal(sample.select("label", "weight"), [(0, 4.0)] * 5 + [(1, 1.0)])


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_classifier, "quality"), (queries.toxicity, "toxic")],
)
def test_classifies_held_out_documents_without_label_leakage(
    spark, tables_root, tmp_path, query, label
):
    source_dir = tables_root / "sf0.01"
    edge_case_docs = documents(
        spark, EDGE_CASE_TEXTS * 2, [-1 - n for n in range(len(EDGE_CASE_TEXTS))] * 2
    )
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").union(edge_case_docs)
    with_conflicting_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    # Invert the held-out labels so that a model trained on them would misclassify those documents.
    labels.selectExpr(
        "doc_id",
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality",
        "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic",
    ).write.parquet(f"{tmp_path}/labels.parquet")

    scored = query(spark, str(tmp_path)).toPandas()
    assert len(scored) == docs.count() and scored.score.between(0, 1).all()
    held_out = scored[scored.held_out].merge(labels.toPandas())
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() >= 0.95
        and is_correct.groupby(held_out[label]).mean().min() >= 0.8
    )


@pytest.mark.parametrize("query", [queries.quality_classifier, queries.toxicity])
@pytest.mark.parametrize("label", [None, 1])
def test_scores_are_constant_with_fewer_than_two_classes(spark, tmp_path, query, label):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = frame(
        spark,
        [(n, label, label) for n in range(8)],
        "doc_id bigint, quality int, toxic int",
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (score,) = {row.score for row in query(spark, str(tmp_path)).collect()}
    assert (score > 0.7) == (label == 1)
