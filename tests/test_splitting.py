"""Tests for train/holdout splitting and training frame preparation."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rillcast.modeling.frame import cached_training_frame, prepare_training_frame
from rillcast.operators.splitting import split_train_holdout, with_content_key
from tests.builders import frame
from tests.compare import assert_rows_equal, collect_rows


def side(key: int, train_fraction: float = 0.8, seed: int = 1) -> str:
    return (
        "train"
        if int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        < train_fraction * 2**32
        else "holdout"
    )


def test_split_weights_seed_and_key_are_configurable(spark):
    split_df = split_train_holdout(
        spark.range(-200, 200), weights=(1, 3), seed=7, key="id"
    )
    assert_rows_equal(split_df, [(key, side(key, 0.25, 7)) for key in range(-200, 200)])


@pytest.mark.parametrize("weights", [(1,), (0, 0), (2, -1)])
def test_split_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        split_train_holdout(spark.range(1), weights, key="id")


def test_split_rejects_null_key(spark):
    with pytest.raises(Exception, match="null key"):
        split_train_holdout(
            spark.range(3).selectExpr("nullif(id, 1) AS row_id")
        ).collect()


def test_duplicate_rows_get_unique_keys_independent_of_partitioning(spark):
    df = spark.range(250_000).selectExpr(
        "if(id < 2, 'x', NULL) AS a", "if(id IN (2, 3), 'x', NULL) AS b"
    )
    agg_exprs = [
        F.count("*"),
        F.count_distinct("row_id"),
        F.count("a"),
        F.count("b"),
        F.bit_xor("row_id"),
    ]
    stats, repartitioned_stats = (
        with_content_key(input_df).agg(*agg_exprs).first()
        for input_df in (df, df.repartition(3))
    )
    assert stats == repartitioned_stats and stats[:4] == (250_000, 250_000, 2, 2)


def test_missing_values_are_imputed_from_labelled_training_rows_only(spark):
    train_keys = [key for key in range(20) if side(key) == "train"]
    holdout_keys = [key for key in range(20) if side(key) == "holdout"]
    rows = [
        (train_keys[0], "1", "10", "M"),
        (train_keys[1], "1", "20", None),
        (train_keys[2], "1", "T", "--"),
        (train_keys[3], "M", "999", "999"),
        (holdout_keys[0], "1", "999", "999"),
        (holdout_keys[1], "1", None, None),
    ]
    training_frame = prepare_training_frame(
        frame(spark, rows, "row_id int, y string, a string, b string"), "y", ["a", "b"]
    )
    assert (training_frame.preparation.means, training_frame.n_imputed) == (
        {"a": 15, "b": 0},
        {"a": 1, "b": 3},
    )
    assert (training_frame.n_labelled, training_frame.n_train) == (5, 3)
    assert collect_rows(training_frame.rows.select("a", "b")) == [
        (10, 0),
        (20, 0),
        (15, 0),
        (999, 999),
        (15, 0),
    ]


def test_cached_frame_preserves_duplicate_rows_for_random_forest_sampling(spark):
    df = spark.range(3000).selectExpr("id AS row_id", "string(id % 2) AS y")
    df = df.withColumn("x", F.expr("if(row_id % 3 = 0, 'M', string(row_id % 7))"))
    uncached = prepare_training_frame(df, "y", ["x"])
    with cached_training_frame(df, "y", ["x"]) as cached:
        assert cached.examples.count() == 3000
        assert (cached.sizes, cached.n_imputed, cached.label_sum) == (
            uncached.sizes,
            uncached.n_imputed,
            uncached.label_sum,
        )
        assert cached.preparation.means == pytest.approx(uncached.preparation.means)


def test_rejects_feature_with_reserved_column_name(spark):
    with pytest.raises(ValueError, match="role"):
        prepare_training_frame(
            spark.range(3).selectExpr("id AS row_id", "id AS y", "id AS role"),
            "y",
            ["role"],
        )
