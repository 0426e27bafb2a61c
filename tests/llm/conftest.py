import pytest

from tests.support import configured


@pytest.fixture
def many_tasks(spark):
    """Simulate large-scale execution on small data: multiple partitions, small Arrow batches, no broadcast joins."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        "spark.sql.shuffle.partitions": 3,
    }
    with configured(spark, settings):
        yield
