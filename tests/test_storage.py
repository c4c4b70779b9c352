"""Tests for commit folders and tables: idempotent retries, failed writes and compaction."""

import pytest

from rillcast.storage.commits import CommitFolder, Delivery
from rillcast.storage.tables import Table, keep_latest_by_key
from tests.builders import frame
from tests.compare import assert_rows_equal

KEY_VALUE_SCHEMA = "key string, value bigint"


def by_key(rows):
    return keep_latest_by_key(rows, ["key"])


def test_duplicate_write_id_is_skipped(spark, tmp_path):
    assert CommitFolder(spark, str(tmp_path)).add(
        lambda path: {"n": 1}, Delivery("a", 0)
    )
    reopened = CommitFolder(spark, str(tmp_path))
    assert reopened.add(lambda path: {"n": 2}, Delivery("b", 0))
    assert (
        reopened.add(lambda path: pytest.fail("written twice"), Delivery("a", 0))
        is None
    )
    assert [commit.facts for commit in reopened.history()] == [{"n": 1}, {"n": 2}]


def test_conflicting_concurrent_commit_fails(spark, tmp_path):
    slow_writer = CommitFolder(spark, str(tmp_path))
    fast_writer = CommitFolder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        slow_writer.add(
            lambda path: fast_writer.add(lambda other_path: {"by": "quick"})
            and {"by": "slow"}
        )
    assert [commit.facts for commit in slow_writer.history()] == [{"by": "quick"}]


def test_upserts_match_null_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path), by_key)
    table.merge(frame(spark, [(None, 1), ("null", 2), ("", 3)], KEY_VALUE_SCHEMA))
    table.merge(frame(spark, [(None, None), ("new", 4)], KEY_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [(None, None), ("null", 2), ("", 3), ("new", 4)])


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), by_key)
    table.merge(frame(spark, [("0", 7)], KEY_VALUE_SCHEMA), Delivery("job", 0))
    failing_df = spark.range(100).selectExpr(
        "string(id) AS key", "if(id < 99, id, raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.merge(failing_df, Delivery("job", 1))
    assert_rows_equal(table.read(), [("0", 7)])
    assert table.merge(frame(spark, [("0", 8)], KEY_VALUE_SCHEMA), Delivery("job", 1))
    assert_rows_equal(table.read(), [("0", 8)])


def test_compaction_preserves_data_large_commits_and_other_writers_files(
    spark, tmp_path
):
    expected = {f"key {n}": n for n in range(20_000)}
    previous_writer = Table(spark, str(tmp_path), by_key)
    previous_writer.merge(frame(spark, expected.items(), KEY_VALUE_SCHEMA))
    previous_writer.merge(frame(spark, [("key 0", 0)], KEY_VALUE_SCHEMA))

    table = Table(spark, str(tmp_path), by_key, max_commits=3)
    for batch_id in range(8):
        updates = {f"key {batch_id % 3}": -batch_id}
        table.merge(
            frame(spark, updates.items(), KEY_VALUE_SCHEMA), Delivery("job", batch_id)
        )
        expected |= updates
    assert not table.merge(
        frame(spark, [("key 0", 99)], KEY_VALUE_SCHEMA), Delivery("job", 7)
    )
    assert_rows_equal(table.read(), expected.items())

    active_commits = {path.split("/")[-2] for path in table.read().inputFiles()}
    commits_on_disk = {path.parent.name for path in tmp_path.glob("commit=*/*.parquet")}
    assert "commit=0" in active_commits and len(active_commits) <= 3
    assert "commit=1" in commits_on_disk and "commit=2" not in commits_on_disk


def test_reader_sees_new_commits_after_intermediate_commits_are_compacted(
    spark, tmp_path
):
    writer = Table(spark, str(tmp_path), max_commits=2)
    reader = Table(spark, str(tmp_path))
    writer.merge(spark.range(50_000))
    assert reader.read().count() == 50_000
    for _ in range(3):
        writer.merge(spark.range(1))
    assert (
        not list(tmp_path.glob("commit=1/*.parquet"))
        and reader.read().count() == 50_003
    )


def test_write_with_row_count_mismatch_is_not_committed(spark, tmp_path):
    with pytest.raises(RuntimeError, match="4 rows, not 3"):
        Table(spark, str(tmp_path)).merge(spark.range(3), expect_rows=4)
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
