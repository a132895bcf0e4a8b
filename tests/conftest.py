import os
from pathlib import Path

import pytest

from quayside import build_session
from quayside.operators import skew
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with DST and a half-hour offset, to expose time zone dependencies."""
    session = build_session(
        "quayside-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def hot_keys(monkeypatch):
    """Disable the minimum row count for hot keys so that small inputs exercise skew handling."""
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 0)


@pytest.fixture(params=["even", "hot"])
def either_path(request):
    if request.param == "hot":
        request.getfixturevalue("hot_keys")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given input tables. Unspecified tables are empty."""
    return lambda job, **tables: job(spark, write_tables(tmp_path / "in", **tables))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")
