"""Size thresholds at which operators switch execution plans. They affect performance, never results.

Each threshold is read from the Spark session, so it can be set with ``--conf`` or ``spark.conf.set``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting read from the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are hot keys: they are split into blocks for ordered processing, or salted for joins.
MAX_GROUP_ROWS = IntSetting("spark.sparkdocs.maxGroupRows", 100_000)

# Request terms and keys are broadcast up to this size, and shuffled otherwise.
BROADCAST_BYTES = IntSetting("spark.sparkdocs.broadcastBytes", 64 * 2**20)

# Document frequency above which a term is considered common, so searches share one pass over its postings.
COMMON_TERM_DOCS = IntSetting("spark.sparkdocs.commonTermDocs", 1_000)

# If ranked queries would read more postings than this in total, they first compute the score threshold for their page.
# If more postings than this are stored, the leading postings are extracted in one scan, and only postings that pass
# a Bloom filter are shuffled for lookups.
PRUNE_ABOVE_POSTINGS = IntSetting("spark.sparkdocs.pruneAbovePostings", 2_000_000)

# Maximum rows per file of a streaming lookup table. A batch reads only the files that contain its keys.
LOOKUP_FILE_ROWS = IntSetting("spark.sparkdocs.lookupFileRows", 1_000_000)

# Maximum bytes of text per lookup file. Each file is sorted by a single task.
LOOKUP_FILE_BYTES = IntSetting("spark.sparkdocs.lookupFileBytes", 32 * 2**20)

# Batches of up to this many keys also skip non-matching Parquet pages within those files.
LOOKUP_KEYS = IntSetting("spark.sparkdocs.lookupKeys", 32_768)

# Documents per bucket of a bucketed snapshot. Each bucket is merged by a single task.
BUCKET_ROWS = IntSetting("spark.sparkdocs.bucketRows", 4_000_000)

# Above this many changes, the store is scanned twice to avoid shuffling unaffected documents.
BLOOM_FILTER_ABOVE_CHANGES = IntSetting("spark.sparkdocs.sieveAboveChanges", 2_000)

# Maximum size of the Bloom filter used when there are too many keys to broadcast.
BLOOM_FILTER_BYTES = IntSetting("spark.sparkdocs.bloomFilterBytes", 256 * 2**20)

# In-memory size of the documents that one task compares when searching for related documents.
SHARD_BYTES = IntSetting("spark.sparkdocs.shardBytes", 384 * 2**20)

# Maximum number of purge queries or script templates compiled into column expressions in a single plan.
PREDICATES_PER_SCAN = IntSetting("spark.sparkdocs.predicatesPerScan", 64)

# Built-in Spark settings that plans depend on.
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
MAP_SIDE_RANK_LIMIT = IntSetting("spark.sql.optimizer.windowGroupLimitThreshold", 1_000)
