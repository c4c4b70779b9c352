import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rillcast.sources import captures
from tests.compare import Database
from tests.odd_data import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession whose time zone has DST and a half-hour offset, to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(tables_root, tmp_path_factory):
    """The smallest-scale tables, each with a second file of edge-case rows that streams as its own micro-batch."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(captures, "TRIGGER_BYTES_PER_TASK", 1)
        yield write_edge_case_dataset(
            tables_root / "sf0.001", tmp_path_factory.mktemp("data")
        )


@pytest.fixture(scope="session")
def database(data_dir) -> Database:
    return Database(data_dir)
