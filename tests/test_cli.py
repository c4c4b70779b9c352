"""End-to-end CLI tests using synthetic sensor lines and weather observations."""

import shlex

import pytest
from pyspark.ml import PipelineModel

from rillcast.cli import main
from rillcast.sources.topics import open_topic
from rillcast.streaming.archive import read_compacted
from rillcast.streaming.snapshots import read_latest_snapshot
from tests.builders import at, frame, records
from tests.compare import assert_rows_equal


@pytest.fixture
def rillcast(spark, tmp_path, capsys):
    """Return a function that runs a CLI command, expanding ``~`` to ``tmp_path``, and returns its stdout."""

    def run(command: str) -> str:
        main(shlex.split(command.replace("~", str(tmp_path))), spark)
        return capsys.readouterr().out

    return run


def test_chain_prints_counts_and_resumes_from_checkpoint(rillcast, tmp_path):
    (tmp_path / "in").mkdir()
    command = (
        "chain --folder ~/in --via ~/lines --target ~/totals --checkpoint ~/checkpoint"
    )
    (tmp_path / "in/a.txt").write_text(
        "1,2025-03-01 10:00:00,Door,Raised\n" * 2 + "2,2025-03-01,Heat,Raised\n"
    )
    assert "Door:2" in rillcast(command)
    (tmp_path / "in/b.txt").write_text("1,2020-01-01 00:00:00,Door,Cleared")
    output = rillcast(command)
    assert "Door:3" in output and "Heat:1" in output and "Door:2" not in output


def test_published_table_can_be_viewed_counted_and_archived(spark, rillcast, tmp_path):
    queue_df = frame(
        spark,
        [(n, f"memo {n}", "plain words") for n in range(11)],
        "n int, k string, v string",
    )
    queue_df.write.parquet(f"{tmp_path}/queue")
    rillcast("publish --table ~/queue --key k --value v --order n --target ~/feed")
    assert "memo 10" in rillcast(
        "view --source ~/feed --start earliest --checkpoint ~/view"
    )

    rillcast(
        "count --source ~/feed --target ~/totals --start '{}' --checkpoint ~/count"
    )
    assert_rows_equal(
        read_latest_snapshot(open_topic(spark, f"{tmp_path}/totals")),
        [(None, 11, None, "null:11")],
    )

    rillcast(
        "follow --source ~/feed --kind latest-values --table ~/latest --checkpoint ~/follow"
    )
    assert (
        rillcast("show --table ~/latest --kind latest-values").count("plain words")
        == 11
    )

    rillcast("archive --source ~/feed --archive ~/csv --checkpoint ~/archive")
    rillcast("compact --archive ~/csv --table ~/events")
    assert read_compacted(spark, f"{tmp_path}/events").count() == 11


def test_publish_routes_by_topic_column_and_view_filters_by_exact_name(
    spark, rillcast, tmp_path
):
    queue_df = frame(
        spark,
        [("notices", "wanted"), ("Notices", "other"), ("notices-old", "other")],
        "t string, v string",
    )
    queue_df.write.parquet(f"{tmp_path}/queue")
    rillcast("publish --table ~/queue --value v --topic-column t --target ~/outbound")
    output = rillcast(
        "view --source ~/outbound#notices --start earliest --checkpoint ~/view"
    )
    assert "wanted" in output and "other" not in output


def test_shipped_lines_are_quarantined_and_relayed(rillcast, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_text(
        "1,2025-03-01 10:00:00,Door,Raised\n2,junk,Heat,Raised\n"
    )
    rillcast("ship --folder ~/in --target ~/feed --checkpoint ~/ship")
    rillcast(
        "quarantine --source ~/feed --table ~/sound --quarantine ~/faulty --checkpoint ~/check"
    )
    assert "Door" in rillcast("show --table ~/sound") and "bad_time" in rillcast(
        "show --table ~/faulty"
    )
    rillcast("relay --source ~/feed --target ~/json --checkpoint ~/relay")
    assert (
        rillcast("view --source ~/json --start earliest --checkpoint ~/view").count(
            '{"partition_id"'
        )
        == 2
    )


def test_deduplicated_and_windowed_counts_from_capture(spark, rillcast, tmp_path):
    records(spark, [f"1,{at()},Door"] * 3 + [f"1,{at(hours=1)},Door"]).write.parquet(
        f"{tmp_path}/capture"
    )
    rillcast(
        "count-distinct --source ~/capture --target ~/totals --checkpoint ~/distinct"
    )
    assert_rows_equal(
        read_latest_snapshot(open_topic(spark, f"{tmp_path}/totals")).select("value"),
        [("Door:2",)],
    )
    rillcast(
        "count-windows --source ~/capture --output ~/windows --checkpoint ~/closing"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/windows"), [(at(), at(minutes=10), "Door", 3)]
    )


def test_weather_ingestion_model_search_scoring_and_export(spark, rillcast, tmp_path):
    (tmp_path / "in").mkdir()
    csv_lines = [
        f"2020-01-01,{mean_temp + 5},{mean_temp - 5},{mean_temp},0.{precip},{precip if mean_temp < 30 else 0},0,M,0"
        for mean_temp, precip in ((n % 60, n % 7) for n in range(600))
    ]
    (tmp_path / "in/station.csv").write_text("\n".join(["header", *csv_lines]))
    assert "2020-01-01" in rillcast(
        "ingest-weather --folder ~/in --table ~/days --checkpoint ~/ingest"
    )
    output = rillcast("search --folder ~/in --models ~/models --seconds 0")
    model_id = output.split("Saved ")[1].split()[0]
    assert "validation_rmse" in output and "importance" in output

    rillcast(
        f"score --folder ~/in --models ~/models --model-id {model_id} --output ~/out --checkpoint ~/checkpoint"
    )
    scored_df = spark.read.parquet(f"{tmp_path}/out")
    row_count, mae = scored_df.selectExpr(
        "count(*)", "avg(abs(prediction - snow_in))"
    ).first()
    assert row_count == 600 and mae < 0.3

    rillcast(f"export --models ~/models --model-id {model_id} --output ~/pipeline")
    streamed_df = scored_df.withColumnRenamed("prediction", "streamed")
    assert (
        PipelineModel.load(f"{tmp_path}/pipeline")
        .transform(streamed_df)
        .filter("prediction = streamed")
        .count()
        == 600
    )


def test_search_table_trains_classifier_for_file_scoring(spark, rillcast, tmp_path):
    training_df = spark.range(600).selectExpr(
        "id % 60 AS heat", "if(id % 60 < 30, 'ice', 'water') AS state"
    )
    training_df.write.parquet(f"{tmp_path}/table")
    options = "--label state --categorical --features heat --metric accuracy --max-models 1 --journal ~/journal"
    assert "holdout_accuracy" in rillcast(
        f"search-table --table ~/table --models ~/models {options}"
    )

    (tmp_path / "in").mkdir()
    (tmp_path / "in/new.csv").write_text("place,heat\npond,3\nlake,55\n")
    model_options = "--models ~/models --model-id m01_linear"
    rillcast(
        f"score --folder ~/in --fields place heat {model_options} --output ~/out --checkpoint ~/checkpoint"
    )
    scored_df = spark.read.parquet(f"{tmp_path}/out")
    assert_rows_equal(
        scored_df.select("place", "prediction"), [("pond", "ice"), ("lake", "water")]
    )


def test_plan_runs_by_name(rillcast, data_dir):
    assert "Motion" in rillcast(f"plan type_counts --data {data_dir} --rows 200")
