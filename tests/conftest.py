import os
from pathlib import Path

import pytest

from axlewatch.runtime import build_session
from tests import awkward_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "axlewatch-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*, 2]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Tests are short, so the optimizing JIT compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Small inputs must still span multiple partitions, as large ones do.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # A half-hour offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_fleet.write(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory where all tables except the model tables are empty."""
    output_dir = tmp_path_factory.mktemp("empty")
    awkward_fleet.write(output_dir, empty=True)
    return str(output_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
