"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from nightledger.operators import dedup, joins
from nightledger.session import get_session
from nightledger.storage import increments
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session with a large UTC offset to expose time zone bugs."""
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the folder containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables, sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a folder of small tables in which nearly every row is an edge case."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Provide the sample tables, then the edge-case tables with lowered size thresholds."""
    if request.param == "odd":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_huge(monkeypatch, settings):
    """Lower all size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 3)
    monkeypatch.setattr(dedup, "CROWDED_KEY_ROWS", 3)
    monkeypatch.setattr(dedup, "MAX_CROWDED_KEYS", 15)
    monkeypatch.setattr(increments, "MAX_PARTS", 2)
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"})
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionNum": "3"})


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
