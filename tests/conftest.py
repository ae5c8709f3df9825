"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from canvass.operators.frames import create_literal_df
from canvass.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        "canvass-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.log.level": "ERROR",
        },
    )


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small tables with added name collisions, duplicates, nulls and extreme values."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_ranges(setting: Callable[[str, str], None]) -> None:
    """Keep all eight shuffle partitions so groups span range partitions, as they do at scale."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def nothing_broadcast(
    setting: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Treat every table as too large to broadcast."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("canvass.operators.sizing.BROADCAST_BYTES", -1)
