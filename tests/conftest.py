"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from tallyhall.plans.joins import BROADCAST_SETTING, TILE_SETTING
from tallyhall.plans.scratch import SHARED_FOLDER_SETTING
from tallyhall.plans.skew import HOT_KEY_SETTING
from tallyhall.session import build_session
from tallyhall.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.building import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Lower the thresholds so that small inputs exercise the hot-key and non-broadcast plans."""
    with settings(spark, {HOT_KEY_SETTING: 12, TILE_SETTING: 2, BROADCAST_SETTING: 3}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
