"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture
def scattered(configure):
    """Disable partition coalescing and automatic broadcast joins to simulate a large corpus."""
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
