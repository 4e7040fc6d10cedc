"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.support import awkward
from tests.support.tables import SCHEMAS, write_tables
from trialframe.operators.skew import HOT_KEY_THRESHOLD_CONF
from trialframe.sources import paths

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure) -> None:
    """Force large-input code paths on small data: hot keys, many partitions, no broadcast joins."""
    configure(
        {
            HOT_KEY_THRESHOLD_CONF: 3,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        }
    )


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch):
    """Inject and expect a failure when a run commits a batch whose path matches a pattern."""
    create_marker = paths.create_marker

    @contextmanager
    def inject_failure(pattern: str, after_storing: bool = False) -> Iterator[None]:
        def create_marker_or_fail(spark: SparkSession, path: str) -> None:
            should_fail = re.search(pattern, path)
            if after_storing or not should_fail:
                create_marker(spark, path)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(paths, "create_marker", create_marker_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the smallest realistic dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Path to a realistic dataset large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small tables with many edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), n_files=3, **awkward.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))
