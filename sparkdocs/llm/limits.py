"""Session settings that limit how much data a task processes. They affect memory use and speed, not results."""

from sparkdocs.settings import IntSetting

# Bytes of text that a task processes at a time. Peak memory can be up to 50 times this.
BLOCK_BYTES = IntSetting("spark.sparkdocs.llm.blockBytes", 2 * 2**20)

# Maximum blocks per storage group (shelf). A task holds all their text and results, but processes one block at a time.
SHELF_BLOCKS = IntSetting("spark.sparkdocs.llm.shelfBlocks", 16)

# Storage groups ramp up to that size over this many input partitions, so a small corpus still has enough for all tasks.
SHELF_GROWTH = IntSetting("spark.sparkdocs.llm.shelfGrowth", 4_096)

# Maximum fingerprints whose counts a task aggregates at a time.
MAX_COUNTED_KEYS = IntSetting("spark.sparkdocs.llm.countedKeys", 1_500_000)

# Bytes of text indexed by one automaton or suffix array. A shard may grow to three times this.
SHARD_BYTES = IntSetting("spark.sparkdocs.llm.shardBytes", 2**19)

# Skew threshold: an anchor with more segments than this is split across multiple shards.
MAX_ANCHOR_SEGMENTS = IntSetting("spark.sparkdocs.llm.anchorSegments", 4_096)

# Skew threshold: a prefix n-gram shared by more sets than this is split across multiple join tasks.
MAX_PREFIX_SETS = IntSetting("spark.sparkdocs.llm.prefixSets", 256)

# Maximum size of a phrase Bloom filter. A fuller filter has more false positives, which only means counting more phrases.
BLOOM_FILTER_BYTES = IntSetting("spark.sparkdocs.llm.sieveBytes", 16 * 2**20)
