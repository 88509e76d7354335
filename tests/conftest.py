"""Shared fixtures for the Spark session and test warehouses."""

import os

import pytest

from tests.builders import write_warehouse
from tests.odd_rows import make_edge_case_tables
from toteflow.operators import skew
from toteflow.session import build_session
from toteflow.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with a large UTC offset and daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("toteflow tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def sliced(monkeypatch):
    """Force skew handling: treat the largest groups as hot keys, split into two-row slices with a deep search tree."""
    monkeypatch.setattr(skew, "_fair_share", lambda spark, total: 1)
    monkeypatch.setattr(skew, "_SAMPLES_PER_SLICE", 2)
    monkeypatch.setattr(skew, "_BRANCHES", 8)


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_slicing(request):
    if request.param == "sliced groups":
        request.getfixturevalue("sliced")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, and restore the original values after the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
