"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest
from vaultwright import Vault, settings
from vaultwright.session import create_local_session

# This zone has a DST gap from 02:00 to 03:00 on 2024-03-10, which exposes any dependence on the session time zone.
DST_TIME_ZONE = "America/New_York"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    return create_local_session(
        min(os.cpu_count(), 8),
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": DST_TIME_ZONE,
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that forces large-scale plans on tiny inputs: hot keys are split and small-input paths are off."""
    session = spark.newSession()
    session.conf.set(settings.MIN_SLICE_ROWS.name, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for threshold in (
        settings.SMALL_INPUT_BYTES,
        settings.MAX_BROADCAST_KEYS,
        settings.MAX_BROADCAST_BYTES,
        settings.MIN_FILTERED_BYTES_PER_KEY,
    ):
        session.conf.set(threshold.name, "0")
    return session


@pytest.fixture(scope="session")
def spark_shuffling(spark):
    """Return a session that disables small-input optimizations and broadcasts only on an explicit hint."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.SMALL_INPUT_BYTES.name, "0")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def vault(spark, tmp_path):
    return Vault(spark, str(tmp_path / "vault"))
