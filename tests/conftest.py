"""Shared fixtures for the Spark session, sample tables and an empty warehouse."""

import os
from pathlib import Path

import pytest

from billwright.operators import joins
from billwright.session import build_session
from billwright.sources.inputs import Inputs
from billwright.sources.tables import Warehouse
from tests.building import settings

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Use a fractional-hour UTC offset to verify results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the sample data directory. Set TEST_DATA_SET to compare queries on another dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01"))
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inputs(spark, tmp_path):
    """Provide an empty input directory to populate with ``building.write_inputs``."""
    return Inputs(spark, str(tmp_path / "inputs"))


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Treat every table as too large to broadcast, as most are on a cluster."""
    monkeypatch.setattr(joins, "NEGLIGIBLE_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
