"""Test temperature-based source mixing: exponent selection, token quotas and output order."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillcast.llm.mixing import MixtureConfig, choose_exponent, mix_sources
from tests.builders import frame
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns

SIZES = np.array([100.0, 10_000.0])
COUNTS = np.array([3.0, 1.0])


def weights(config: MixtureConfig) -> np.ndarray:
    powers = np.repeat(SIZES, [3, 1]) ** choose_exponent(SIZES, COUNTS, 10_300, config)
    return powers / powers.sum()


def test_exponent_meets_entropy_target():
    actual = weights(MixtureConfig(target_entropy=0.9, max_passes=100))
    assert -actual @ np.log(actual) == pytest.approx(0.9 * math.log(4))


def test_max_passes_takes_precedence_over_entropy_target():
    assert weights(MixtureConfig(target_entropy=0.9, max_passes=3))[
        0
    ] * 10_300 == pytest.approx(3 * 100)


def test_corpus_meeting_entropy_target_is_not_reweighted():
    assert (
        choose_exponent(SIZES, COUNTS, 10_300, MixtureConfig(target_entropy=0.05)) == 1
    )


def test_rejects_token_budget_exceeding_max_passes():
    with pytest.raises(ValueError, match="passes"):
        choose_exponent(SIZES, COUNTS, 50_000, MixtureConfig())


def test_sources_fill_quotas_in_epoch_order_regardless_of_partitioning(spark):
    sources = ["hot"] * 900 + ["small"] * 60 + [None] * 40
    rows = [
        (n, "word " * (1 + n % 20), None, source, None)
        for n, source in enumerate(sources)
    ]
    rows += [(1000, None, None, "silent", None), (None, "no id", None, "small", None)]
    docs = with_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
    config = MixtureConfig(target_entropy=0.9, token_budget=9000, block_tokens=100)
    columns = [
        "doc.source",
        "doc.doc_id",
        "n_tokens",
        "weight",
        "epoch",
        "block",
        "position",
    ]
    mixed_rows = mix_sources(docs, config).select(columns).collect()
    assert_rows_equal(
        mix_sources(docs.repartition(5), config).select(columns), mixed_rows
    )

    by_source = defaultdict(list)
    for row in sorted(mixed_rows, key=lambda row: row.position):
        by_source[row.source].append(row)
    assert set(by_source) == {"hot", "small", None}
    assert sum(
        source_rows[0].weight for source_rows in by_source.values()
    ) == pytest.approx(1)
    for source_rows in by_source.values():
        assert (
            0
            <= round(9000 * source_rows[0].weight)
            - sum(row.n_tokens for row in source_rows)
            < 20
        )
        repeats = Counter(row.doc_id for row in source_rows).values()
        assert max(repeats) - min(repeats) <= 1 and max(repeats) <= 4
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )
        assert 0.3 < np.mean([row.position < 0.5 for row in source_rows]) < 0.7
    first_order, second_order = (
        [*dict.fromkeys(row.block for row in by_source["small"] if row.epoch == n)]
        for n in (0, 1)
    )
    assert first_order != second_order and sorted(first_order) == sorted(second_order)


def test_single_source_preserves_all_rows_including_duplicates_and_null_text(spark):
    rows = [(1, "a b", "en", "web", 3)] * 2 + [
        (2, None, None, "web", None),
        (3, "c " * 100_000, "en", "web", 9),
    ]
    docs = with_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
    assert_rows_equal(
        mix_sources(docs, tokens=F.col("n_chars")).select("doc.*"), collect_rows(docs)
    )
