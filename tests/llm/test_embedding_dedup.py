"""Test near-duplicate embedding detection against brute-force cosine similarity."""

import numpy as np
import pytest

from rillcast.llm import embedding_dedup
from rillcast.llm.embedding_dedup import (
    Search,
    quantize_vectors,
    estimate_cosines,
    near_duplicate_vectors,
)
from tests.builders import frame
from tests.compare import assert_rows_equal
from tests.llm.corpus import find_min_reachable_ids, with_conflicting_columns

EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_with_similarity(
    cosine: float, vectors: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_cosine_estimate_is_unbiased_over_rotations():
    rng = np.random.default_rng(0)
    vector = np.eye(48)[:1]
    query = make_vectors_with_similarity(0.8, vector, rng)
    estimates = [
        estimate_cosines(*quantize_vectors(vector, seed), query, seed).item()
        for seed in range(1, 400)
    ]
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.01)
        and 0.04 < np.std(estimates) < 0.07
    )


def test_links_and_components_match_brute_force_with_skewed_cell(spark):
    rng = np.random.default_rng(1)
    centres = unit(rng.normal(size=(40, 24)))
    vectors = centres[[0] * 100 + list(range(40)) * 5] + rng.normal(
        scale=0.03, size=(300, 24)
    )
    rows = [
        (1000 - n, vector.tolist(), n % 7 // 6)
        for n, vector in enumerate(vectors.astype(np.float32))
    ]
    rows += [
        rows[0],
        (2000, rows[1][1], 0),
        (None, rows[2][1], 0),
        (1, [1.0, 2.0], 0),
        (2, [2.0, 4.0], 0),
    ]
    n_valid = len(rows)
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows += [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors)] + [
        (3, [1.0], None),
        (4, [1.0], None),
    ]

    normalized = [unit(np.array(vector)) for _, vector, _ in rows[:n_valid]]
    groups = [(label, len(vector)) for _, vector, label in rows[:n_valid]]
    links = {
        i: {
            j
            for j in range(n_valid)
            if j != i < n_valid
            and groups[i] == groups[j]
            and normalized[i] @ normalized[j] >= 0.98
        }
        for i in range(len(rows))
    }
    ids = [row[0] for row in rows]
    roots = find_min_reachable_ids(ids, links)
    expected = [
        (vec_id, len(neighbours), root, vec_id == root)
        for vec_id, neighbours, root in zip(ids, links.values(), roots)
    ]
    search = Search(recall=1 - 1e-6, cell_size=64, tile_size=40)
    assert_rows_equal(
        near_duplicate_vectors(
            with_conflicting_columns(frame(spark, rows, EMBEDDINGS)), search
        ),
        expected,
    )


def test_dense_clusters_keep_all_links_without_intra_cluster_comparisons(
    spark, monkeypatch
):
    original_compare = embedding_dedup._compare_cells
    link_counts = []

    def compare_spy(quantized, search):
        forests = original_compare(quantized, search)
        link_counts.append(forests.groupBy().sum("n_links").first()[0])
        return forests

    monkeypatch.setattr(embedding_dedup, "_compare_cells", compare_spy)
    rng = np.random.default_rng(3)
    base, distant = unit(rng.normal(size=(2, 1, 24)))
    neighbour = make_vectors_with_similarity(0.975, base, rng)
    clusters = [
        (base, 0.998, 300),
        (neighbour, 0.998, 100),
        (base, 0.98, 20),
        (distant, 0.997, 300),
    ]
    vectors = np.vstack(
        [
            make_vectors_with_similarity(cosine, centre.repeat(size, axis=0), rng)
            for centre, cosine, size in clusters
        ]
    )
    adjacency = (vectors @ vectors.T >= 0.98) & ~np.eye(len(vectors), dtype=bool)
    roots = find_min_reachable_ids(
        range(len(vectors)),
        {n: set(np.flatnonzero(r).tolist()) for n, r in enumerate(adjacency)},
    )

    rows = [
        (n, (vector * 10.0 ** (n % 5 * 100 - 200)).tolist(), 0)
        for n, vector in enumerate(vectors)
    ]
    search = Search(recall=1 - 1e-9, cell_size=16, tile_size=64)
    actual = near_duplicate_vectors(
        frame(spark, rows, EMBEDDINGS.replace("float", "double")), search
    )
    assert_rows_equal(
        actual,
        [(n, int(adjacency[n].sum()), root, n == root) for n, root in enumerate(roots)],
    )
    assert 0 < link_counts[0] < adjacency.sum() / 5


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(2)
    bases = unit(rng.normal(size=(4000, 64)))
    vectors = np.vstack(
        [
            bases,
            make_vectors_with_similarity(0.9801, bases[:3000], rng),
            make_vectors_with_similarity(0.9799, bases[3000:], rng),
        ]
    )
    actual = near_duplicate_vectors(
        frame(spark, [(n, v.tolist(), 0) for n, v in enumerate(vectors)], EMBEDDINGS)
    )
    duplicates = actual.filter("NOT kept").collect()
    assert (
        all(row.component_id == row.vec_id - 4000 < 3000 for row in duplicates)
        and len(duplicates) / 3000 >= 0.995
    )
