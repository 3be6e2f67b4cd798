"""Shared fixtures for the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def spread_out(spark):
    """Return a session with partition coalescing and auto-broadcast off to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
