"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session, settings
from tallyhouse.sources.files import Folder
from tests.hostile_data import generate_adversarial_tables
from tests.support import LARGE_DATA_CONF, SimulatedCrash, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving time to expose time-zone-dependent calculations.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic sample tables, large enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small adversarial tables with nulls, ties, duplicates and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def crash_before(monkeypatch: pytest.MonkeyPatch) -> Callable[[str, int], None]:
    """Inject a single crash after a table's data is written but before the version is published."""

    def inject_crash(table_name: str, version: int) -> None:
        original_publish = Folder.publish_text

        def publish_or_crash(folder: Folder, name: str, text: str) -> None:
            if (
                folder.path.endswith(f"/{table_name}/versions")
                and int(Path(name).stem) == version
            ):
                monkeypatch.setattr(Folder, "publish_text", original_publish)
                raise SimulatedCrash
            original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", publish_or_crash)

    return inject_crash
