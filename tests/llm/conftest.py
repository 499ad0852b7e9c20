"""Low thresholds that force small tables through the large-scale code paths."""

import hypothesis
import pytest

from sparkdocs import settings
from sparkdocs.llm import limits
from sparkdocs.session import configured

# Disable deadlines because a test's first example includes the time to import Arrow's kernels.
hypothesis.settings.register_profile("patient", deadline=None)
hypothesis.settings.load_profile("patient")

SMALL_LIMITS_CONF = {
    limits.BLOCK_BYTES.key: 6_000,
    limits.SHELF_BLOCKS.key: 4,
    limits.SHELF_GROWTH.key: 2,
    limits.MAX_COUNTED_KEYS.key: 3_000,
    limits.SHARD_BYTES.key: 4_000,
    limits.MAX_ANCHOR_SEGMENTS.key: 8,
    limits.MAX_PREFIX_SETS.key: 4,
    settings.MAX_GROUP_ROWS.key: 20,
    settings.BROADCAST_BYTES.key: 0,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}


@pytest.fixture
def tiny_pieces(spark):
    with configured(spark, SMALL_LIMITS_CONF):
        yield
