"""Test the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillcast.llm import divide_skip, jaccard
from rillcast.llm.components import connected_components
from rillcast.llm.jaccard import drop_near_duplicates, jaccard_classes
from rillcast.llm.ragged import lengths_to_offsets
from tests.builders import frame
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    find_min_reachable_ids,
    with_conflicting_columns,
    split_words,
)

TOKEN_SETS = st.sets(st.integers(-12, 12), min_size=1)
SHARDS = st.lists(TOKEN_SETS, min_size=1, max_size=30)


def brute_force_clusters(ids: list, texts: list) -> list[tuple]:
    sequences = [split_words(text, lower=True) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in sequences
    ]
    links = {
        i: {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
        }
        for i, a in enumerate(shingle_sets)
    }
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            find_min_reachable_ids(ids, links),
            map(len, links.values()),
        )
    )


@settings(deadline=None, max_examples=300, database=None)
@given(SHARDS, TOKEN_SETS, st.integers(1, 6), st.integers(0, 3), st.integers(1, 5))
def test_divide_skip_matches_brute_force_overlap_search(
    sets, query, min_overlap, start, stride
):
    index = divide_skip.InvertedIndex(
        np.concatenate(list(map(sorted, sets))),
        lengths_to_offsets(list(map(len, sets))),
    )
    start, stop = min(start, len(sets) - 1), len(sets) - len(sets) // 5
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(divide_skip, "_STRIDE", stride)
        actual = dict(
            zip(*index.search(np.array(sorted(query)), min_overlap, start, stop))
        )
    assert actual == {
        n: len(sets[n] & query)
        for n in range(start, stop)
        if len(sets[n] & query) >= min_overlap
    }


def test_clusters_and_links_are_exact_across_many_small_shards(spark):
    base = generate_prose(0, 120)
    passage = generate_prose(1, 60)
    unique_words = [f"w{n}" for n in range(20_000)]
    texts = [
        *(replace_random_words(base, seed, seed % 5) for seed in range(70)),
        *(f"{passage} {generate_prose(seed, seed % 25)}" for seed in range(100, 150)),
        *(generate_prose(seed) for seed in range(200, 220)),
        # A chain of texts with similarity exactly 0.8 between neighbours, and a pair just below that threshold.
        *(" ".join(unique_words[start : start + 49]) for start in range(0, 50, 5)),
        *(" ".join(unique_words[500 : 500 + length]) for length in (83, 104)),
        " ".join(unique_words),
        " ".join(unique_words[1000:]).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    ids = [*ids, ids[125], ids[126], None]
    texts = [*texts, texts[125], generate_prose(999), base]
    clusters = jaccard_classes(
        with_conflicting_columns(documents(spark, texts, ids)), shard_shingles=1500
    )
    assert_rows_equal(clusters, brute_force_clusters(ids, texts))


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_clusters_keep_links_to_each_other_and_to_outliers(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(jaccard, "_PAGE_SHARDS", 2)
    base = generate_prose(0, 200)
    shifted = f"{' '.join(base.split()[20:])} {generate_prose(1, 20)}"
    texts = [
        *(replace_random_words(base, seed, seed % 8) for seed in range(120)),
        *(replace_random_words(shifted, seed, seed % 3) for seed in range(40)),
        *(
            replace_random_words(generate_prose(2, 200), seed // 2, 1)
            for seed in range(40)
        ),
    ]
    expected = [
        row if count_links else row[:3]
        for row in brute_force_clusters(list(range(len(texts))), texts)
    ]
    assert_rows_equal(
        jaccard_classes(
            documents(spark, texts), shard_shingles=1500, count_links=count_links
        ),
        expected,
    )


def test_links_are_counted_once_when_core_and_outliers_share_shard_ids(spark):
    base = generate_prose(0, 200)
    # The cluster core and the full corpus both need three shards, so the core uses every shard ID.
    texts = [
        *(replace_random_words(base, seed, 1) for seed in range(60)),
        *(replace_random_words(base, seed, 3) for seed in range(60, 68)),
    ]
    clusters = jaccard_classes(documents(spark, texts), shard_shingles=5000)
    assert_rows_equal(clusters, brute_force_clusters(list(range(len(texts))), texts))


@pytest.mark.parametrize(("edits", "count_links"), [(2, True), (4, False)])
def test_skips_pairwise_search_within_dense_cluster(
    spark, monkeypatch, edits, count_links
):
    original_search = jaccard._search
    query_counts = []

    def search_spy(shingle_sets, shard_assignments, queries, *args):
        query_counts.append(queries.count())
        return original_search(shingle_sets, shard_assignments, queries, *args)

    monkeypatch.setattr(jaccard, "_search", search_spy)
    base = generate_prose(0, 200)
    docs = documents(
        spark, [base, *(replace_random_words(base, seed, edits) for seed in range(400))]
    )
    clusters = jaccard_classes(docs, shard_shingles=1500, count_links=count_links)
    assert_rows_equal(
        clusters.drop("doc_id", "n_shingles").distinct(),
        [(0, 400) if count_links else (0,)],
    )
    assert query_counts == [0]


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    first = generate_prose(0, 200)
    second = generate_prose(1)
    rows = [
        (5, first),
        (3, replace_random_words(first, 0, 1)),
        (7, second),
        (7, second),
        (8, None),
        (9, None),
        (None, generate_prose(2)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated.select("doc_id"), [(3,), (7,), (8,), (9,), (None,)])


def test_finds_connected_components_split_across_tasks(spark):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 110)),
        (500, 500),
    ]
    actual = connected_components(
        frame(spark, edges, "node long, parent long"), edges_per_task=12
    )
    assert_rows_equal(
        actual,
        [
            *((node, 0) for node in range(1, 24)),
            *((node, 100) for node in [*range(101, 110), 999]),
        ],
    )
