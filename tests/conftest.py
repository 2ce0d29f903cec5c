"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import DataSet
from vitrine.operators import layout
from vitrine.session import build_session, temporary_settings


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="handmade",
        help="comma-separated folders under TEST_DATA_DIR, or 'handmade' and 'empty', which the tests build",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data", metafunc.config.getoption("--data-sets").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    # Use a non-UTC zone to catch jobs that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_sets(spark, tmp_path_factory):
    cache = {}

    def load_data_set(name):
        if name not in cache:
            if name in ("handmade", "empty"):
                cache[name] = DataSet.create(
                    tmp_path_factory.mktemp(name),
                    make_edge_case_tables() if name == "handmade" else {},
                )
            elif "TEST_DATA_DIR" not in os.environ:
                pytest.skip(
                    "TEST_DATA_DIR does not name the folder of the generated tables"
                )
            else:
                cache[name] = DataSet(Path(os.environ["TEST_DATA_DIR"]) / name)
        return cache[name]

    return load_data_set


@pytest.fixture
def data(request, data_sets):
    return data_sets(request.param)


@pytest.fixture
def handmade(data_sets):
    return data_sets("handmade")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Simulate large tables by disabling broadcast joins and shuffle partition coalescing."""
    monkeypatch.setattr(layout, "BROADCAST_BYTES", -1)
    with temporary_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
