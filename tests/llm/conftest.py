import pytest

from wardsight.session import temporary_settings


@pytest.fixture
def few_partitions(spark, many_partitions):
    """Use three shuffle partitions to exercise partition boundaries while keeping multi-stage jobs fast."""
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
