"""Shared fixtures: Spark sessions and sample tables, with and without edge-case values."""

import os
from pathlib import Path

import pytest

from riskweave.session import get_local_session
from tests.awkward import write_edge_case_copy


@pytest.fixture(scope="session")
def spark():
    return get_local_session()


@pytest.fixture(scope="session")
def unmerged_spark(spark):
    """Return a session without auto-broadcast or partition coalescing, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def tiny_tables():
    """Return the directory of sample tables with 100 training applicants."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_tables():
    """Return the directory of sample tables with 1,000 training applicants."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def medium_tables():
    """Return the directory of sample tables with 10,000 training applicants."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory):
    """Copy the small tables, injecting nulls, NaN, infinities, sentinels and edge-case strings."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(Path(small_tables), output_dir)
    return str(output_dir)
