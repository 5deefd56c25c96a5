import os
from pathlib import Path
from unittest.mock import patch

import pytest

from pledgebook import Book, Settings, build_session
from pledgebook.sources.files import HadoopFileSystem
from tests.support import (
    INPUT_TABLES,
    NOW,
    with_failure_injection,
    write_files,
    write_table,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry a failed task once to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large UTC offset exposes date logic that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Honolulu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def stoppable_commits():
    with patch.object(
        HadoopFileSystem, "rename", with_failure_injection(HadoopFileSystem.rename)
    ):
        yield


@pytest.fixture(scope="session")
def sample_books() -> Path:
    """The folder that holds the sample books ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample books", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_book(spark, tmp_path):
    """Return a factory that builds a Book from per-table rows and optional landing zone files."""

    def build_book(tables=None, files=None, run_time=NOW, **settings) -> Book:
        for table in INPUT_TABLES:
            write_table(tmp_path / "data", table, (tables or {}).get(table, []))
        if files is not None:
            settings["landing_dir"] = write_files(tmp_path / "landing zone", files)
        settings = Settings(
            run_time, warehouse_dir=str(tmp_path / "warehouse"), **settings
        )
        return Book(spark, str(tmp_path / "data"), settings)

    return build_book
