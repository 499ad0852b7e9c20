"""Shared Spark session and test dataset fixtures."""

import os
from pathlib import Path

import pytest

from sparkdocs import settings
from sparkdocs.session import build_session
from sparkdocs.session import configured
from tests.awkward import generate_edge_case_tables
from tests.support import Tables

# Low thresholds force small tables through every large-scale code path. The time zone is deliberately not UTC.
LARGE_SCALE_CONF = {
    settings.MAX_GROUP_ROWS.key: 8,
    settings.BROADCAST_BYTES.key: 0,
    settings.COMMON_TERM_DOCS.key: 25,
    settings.PRUNE_ABOVE_POSTINGS.key: 0,
    settings.LOOKUP_FILE_ROWS.key: 100,
    settings.BLOOM_FILTER_ABOVE_CHANGES.key: 0,
    settings.PREDICATES_PER_SCAN.key: 16,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "sparkdocs tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> Tables:
    """Realistic tables with 3,000 stored documents."""
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Tables:
    """Small edge-case tables with nulls, ties, hot keys and malformed values."""
    return Tables.write(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["awkward", "sample"])
def tables(request) -> Tables:
    """Parametrize over the edge-case tables (large-scale config) and the sample tables (default config)."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)
