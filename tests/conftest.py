"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest

from biblake.session import get_session
from tests.messy import MessyTables

pytest.register_assert_rewrite("tests.comparison", "tests.quality")


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone; this one has a DST change in the test data.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def messy_tables():
    return MessyTables(seed=3).build()


@pytest.fixture(scope="session")
def messy_dir(messy_tables, tmp_path_factory):
    return messy_tables.write(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def shuffling_joins(configure):
    """Disable automatic broadcast joins and AQE so joins are planned as for large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture
def tiny_skew_limits(configure):
    """Lower size thresholds to simulate large tables, without forcing skew join optimization."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        }
    )
