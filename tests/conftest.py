"""Shared fixtures for Spark sessions and snapshot directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelmart.operators import components, lookups, medians, pagerank, sequences
from reelmart.session import build_session
from tests.building import write_snapshot
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def foreign_spark(spark: SparkSession) -> SparkSession:
    """Simulate an externally configured session: non-UTC time zone, no ANSI mode or auto-broadcast, many tiny partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture
def small_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the operators' size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(sequences, "BLOCK_ROWS", 7)
    monkeypatch.setattr(lookups, "ROWS_PER_SHARD", 5)
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 3)
    monkeypatch.setattr(lookups, "WIDE_BROADCAST_ROWS", 4)
    monkeypatch.setattr(components, "EDGES_IN_LAST_PASS", 200)
    monkeypatch.setattr(pagerank, "LINKS_PER_SHARD", 3)
    monkeypatch.setattr(medians, "SKETCH_ACCURACY", 64)


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data: Path) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(
    messy: dict[str, list[dict]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_snapshot(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))
