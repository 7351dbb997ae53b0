"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.helpers import plans_checked, new_session
from tests.market import generate_edge_case_tables, write_tables

# Thousands of tiny stages run faster without the optimising (C2) JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Shared Spark session that fails any test that executes a non-scalable plan at any step."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.buffer.pageSize", "1m")
        # Use a time zone far from UTC to catch dates computed in local time.
        .config("spark.sql.session.timeZone", "Pacific/Honolulu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    with plans_checked(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Session with low thresholds, so a few hundred rows trigger plans for large, skewed tables."""
    settings = {
        "spark.corate.hotKeyRows": 12,
        "spark.corate.tileRows": 5,
        "spark.corate.pairsPerRow": 0,
        "spark.corate.maxHubs": 3,
        "spark.corate.broadcastRows": 10,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    }
    return new_session(spark, settings)


@pytest.fixture(scope="session")
def unbroadcast(spark) -> SparkSession:
    """Session where a few hundred rows exceed the broadcast threshold and some ids are hot keys."""
    settings = {
        "spark.corate.hotKeyRows": 20,
        "spark.corate.broadcastRows": 10,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return new_session(spark, settings)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def market() -> dict[str, list[tuple]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def market_tables(market, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("market"), market)
