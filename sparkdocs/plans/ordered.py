"""Process groups in sorted order without sending an entire large group to one task.

Large groups are range-partitioned into consecutive blocks. Each block is aggregated independently,
the block aggregates are accumulated per group, and each block then starts from the aggregate of
the preceding blocks. This is the parallel prefix scan of Blelloch (1990).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdocs.functions.columns import ColumnOrName
from sparkdocs.plans.scratch import materialize
from sparkdocs.settings import MAX_GROUP_ROWS, SHUFFLE_PARTITIONS

BLOCK_COLUMN = "_block"

# With more large groups than this, all groups are treated as large instead of being listed in an IN filter.
_MAX_LISTED_GROUPS = 1_000

Aggregate = tuple[Callable[[ColumnOrName], Column], Column]


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and larger groups (None if there are no larger groups)."""
    group_hash = F.xxhash64(*keys)
    group_sizes = rows.groupBy(group_hash.alias("group")).count()
    large_groups = group_sizes.where(
        F.col("count") > MAX_GROUP_ROWS.of(rows.sparkSession)
    ).take(_MAX_LISTED_GROUPS + 1)
    if not large_groups:
        return rows, None
    is_large = (
        group_hash.isin([row.group for row in large_groups])
        if len(large_groups) <= _MAX_LISTED_GROUPS
        else F.lit(True)
    )
    return rows.where(~is_large), rows.where(is_large)


def assign_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a :data:`BLOCK_COLUMN` id that increases with ``order`` within each group.

    Blocks are evenly sized. The result is materialized because the range boundaries are sampled and
    every reader must see the same ones.
    """
    partitioned = rows.repartitionByRange(
        SHUFFLE_PARTITIONS.of(rows.sparkSession), *keys, *order
    )
    return materialize(partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Aggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group. They are null for a group's first row.

    Each aggregate is a pair such as ``(F.sum, column)``. The function must be able to merge its own
    partial results, like ``sum``, ``min`` and ``max``. Without keys, the whole table is one group.
    ``rows`` is read more than once, so it should be cheap to compute.
    """
    agg_funcs = {name: func for name, (func, _) in aggregates.items()}
    inputs = rows.withColumns({name: value for name, (_, value) in aggregates.items()})
    if not keys:
        return _scan_blocks(
            inputs.withColumn("_group", F.lit(0)), ["_group"], order, agg_funcs
        ).drop("_group")
    small_groups, large_groups = split_by_group_size(inputs, keys)
    scanned = _scan(small_groups, keys, order, agg_funcs)
    return (
        scanned
        if large_groups is None
        else scanned.unionByName(_scan_blocks(large_groups, keys, order, agg_funcs))
    )


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    output_column: str,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a 1-based row number within each group, using a single distributed sort.

    ``order`` must have no ties, and keys must not be null. Without keys, the whole table is one
    group. ``persist`` stores the sorted rows; the result is read from the DataFrame it returns.
    """
    group_keys = list(keys) or ["_group"]
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    with_ids = persist(
        sorted_df.withColumns(
            {
                "_group": F.lit(0),
                BLOCK_COLUMN: F.spark_partition_id(),
                output_column: F.monotonically_increasing_id(),
            }
        )
    )
    block_stats = with_ids.groupBy(*group_keys, BLOCK_COLUMN).agg(
        F.count("*").alias("_before"), F.min(output_column).alias("_first")
    )
    offsets = _scan(block_stats, group_keys, [BLOCK_COLUMN], {"_before": F.sum}).select(
        *group_keys,
        BLOCK_COLUMN,
        (F.coalesce("_before", F.lit(0)) + 1 - F.col("_first")).alias("_shift"),
    )
    # A single group has one offset per shuffle partition, so the offsets are always small enough to broadcast.
    with_offsets = with_ids.join(
        offsets if keys else F.broadcast(offsets), [*group_keys, BLOCK_COLUMN]
    )
    return with_offsets.select(
        *rows.columns, (F.col(output_column) + F.col("_shift")).alias(output_column)
    )


def _scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], agg_funcs: dict
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {name: func(name).over(window) for name, func in agg_funcs.items()}
    )


def _scan_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], agg_funcs: dict
) -> DataFrame:
    """Run a prefix scan per block, seeded with one row that aggregates the group's preceding blocks."""
    blocks = assign_blocks(rows, keys, order)
    block_totals = blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )
    seed_rows = _scan(block_totals, keys, [BLOCK_COLUMN], agg_funcs).withColumn(
        "_real", F.lit(False)
    )
    seeded_blocks = blocks.withColumn("_real", F.lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    return (
        _scan(seeded_blocks, [*keys, BLOCK_COLUMN], ["_real", *order], agg_funcs)
        .where("_real")
        .drop(BLOCK_COLUMN, "_real")
    )
