"""Join a large table to a lookup table, using broadcasts and Bloom filters to avoid shuffling unmatched rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.plans.balance import fits_broadcast, join_skewed, prevent_broadcast
from sparkdocs.plans.scratch import materialize
from sparkdocs.settings import BLOOM_FILTER_BYTES, BROADCAST_BYTES, IntSetting

# A block has eight 64-bit words, and a key sets one bit in each. 48 keys per block gives a 1% false positive rate.
_WORDS, _KEYS_PER_BLOCK = 8, 48

# Size of one block as a row in a broadcast table.
_BLOCK_BYTES = 100


def join_wanted(rows: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an inner equi-join, broadcasting ``wanted`` if it fits and only its Bloom filter otherwise.

    ``wanted`` is read up to four times, so it should be cheap to compute.
    """
    serialized = wanted.withColumns(
        {name: F.to_json(name) for name, dtype in wanted.dtypes if "struct<" in dtype}
    )
    if fits_broadcast(
        serialized,
        [
            name
            for name, dtype in serialized.dtypes
            if dtype in ("string", "array<string>")
        ],
    ):
        return rows.join(F.broadcast(wanted), list(on))
    return join_skewed(bloom_prefilter(rows, wanted, on), prevent_broadcast(wanted), on)


def join_sparse(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a left equi-join in which rows rejected by the Bloom filter of ``other`` bypass the shuffle.

    Both sides are read more than once, so they should be cheap to compute. The join keys must have the same types.
    """
    apply_filter = _build_bloom_filter(other, on, BLOOM_FILTER_BYTES)
    joined = apply_filter(rows, "inner").join(other, list(on), "left")
    return joined.unionByName(apply_filter(rows, "left_anti"), allowMissingColumns=True)


def filter_after_join(
    candidates: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from joined rows that satisfy a condition containing lambdas, avoiding predicate pushdown.

    A regular filter would be pushed into the join and disable its code generation. Every exploded row
    feeding the join would then be copied in full, instead of only the matching rows.
    """
    return candidates.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def bloom_prefilter_compact(
    rows: DataFrame, wanted: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Apply :func:`bloom_prefilter` capped at the regular broadcast limit, for plans that use several filters."""
    return bloom_prefilter(rows, wanted, on, BROADCAST_BYTES)


def bloom_prefilter(
    rows: DataFrame,
    wanted: DataFrame,
    on: Sequence[str],
    max_bytes: IntSetting = BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Keep all rows whose key occurs in ``wanted``, with a false positive rate of about 1%, without shuffling ``rows``.

    Uses a split-block Bloom filter (Putze, Sanders and Singler, 2007), built by an aggregation and applied by a
    broadcast join. It takes about two bytes per key, up to ``max_bytes``; beyond that the false positive rate rises.
    The join keys must have the same types on both sides.
    """
    return _build_bloom_filter(wanted, on, max_bytes)(rows, "inner")


def _build_bloom_filter(
    wanted: DataFrame, on: Sequence[str], max_bytes: IntSetting
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a filter function that keeps possible matches for ``inner`` and definite non-matches for ``left_anti``."""
    num_blocks = (
        min(
            wanted.count() // _KEYS_PER_BLOCK,
            max_bytes.of(wanted.sparkSession) // _BLOCK_BYTES,
        )
        + 1
    )
    block_id = F.pmod(F.xxhash64("_hash"), num_blocks)

    def build_bit_mask(word: int) -> Column:
        return F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * word}) & 63))")

    def with_key_hash(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64(*on))

    word_aggregates = [
        F.bit_or(build_bit_mask(word)).alias(f"_word_{word}") for word in range(_WORDS)
    ]
    blocks = materialize(
        with_key_hash(wanted).groupBy(block_id.alias("_block")).agg(*word_aggregates)
    )
    bit_checks = [
        F.col(f"_word_{word}").bitwiseAND(build_bit_mask(word)) != 0
        for word in range(_WORDS)
    ]
    join_conditions = [block_id == F.col("_block"), *bit_checks]
    return (
        lambda rows, how: with_key_hash(rows)
        .join(F.broadcast(blocks), join_conditions, how)
        .select(*rows.columns)
    )
