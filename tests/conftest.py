from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from starmart.plans.mart import Mart
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def wide_spark(spark):
    """Return a session with auto-broadcast joins and partition coalescing disabled, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def mart(spark, tmp_path) -> Mart:
    """Return an empty mart in ``tmp_path``."""
    return Mart(spark, str(tmp_path), f"test_{uuid.uuid4().hex[:8]}_")
