import uuid

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import sample_data_dir, write_tables
from wardsight.session import build_session
from wardsight.sources.catalog import Layers


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "wardsight-tests",
        {
            # Retry a failed task once to mimic cluster behaviour.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            # Results must not depend on the session time zone, so use one that has DST and is far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing, which would merge small shuffles into one partition and hide partition boundary bugs."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def large_table_paths(monkeypatch):
    """Force the large-table code paths by disabling broadcast joins and lowering the hot key threshold."""
    monkeypatch.setattr("wardsight.operators.joins.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("wardsight.operators.joins.HOT_KEY_MIN_ROWS", 20)


@pytest.fixture
def layers(tmp_path):
    suffix = uuid.uuid4().hex
    return Layers(
        str(tmp_path / "cleaned"),
        str(tmp_path / "curated"),
        f"cleaned_{suffix}",
        f"curated_{suffix}",
    )


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def any_data(request, awkward_data):
    return sample_data_dir("sf0.01") if request.param == "sample" else awkward_data
