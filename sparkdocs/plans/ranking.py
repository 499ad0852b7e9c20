"""Select the top N rows per group without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdocs.functions.columns import ColumnOrName
from sparkdocs.plans.ordered import add_row_numbers
from sparkdocs.settings import MAP_SIDE_RANK_LIMIT, SHUFFLE_PARTITIONS

# Up to this limit, all partial top-N results of a group still fit in one task.
SINGLE_TASK_LIMIT = 10_000


def top_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    tiebreakers: Sequence[str],
    limit: int,
    group_limit: Column | None = None,
    rank: str = "hit_rank",
    trimmed: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based ``rank`` column.

    ``tiebreakers`` are columns that uniquely identify a row within its group and break ties in
    ``order``. ``group_limit`` lowers the limit per group. Set ``trimmed`` if each group already
    consists of a few partial top-N results.

    For small limits, Spark prunes each group before the shuffle. Larger limits first take the top N
    per salt bucket. Beyond that, all rows are numbered with a distributed sort. The strategy is
    chosen from each group's own limit, so deep pagination in one group does not slow down the others.
    """
    sort_columns = [*order, *tiebreakers]
    within_limit = F.col(rank) <= limit
    if group_limit is not None:
        within_limit &= F.col(rank) <= group_limit

    def rank_with_window(
        candidates: DataFrame, partition_keys: Sequence[ColumnOrName]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_columns)
        return candidates.withColumn(rank, F.row_number().over(window)).where(
            within_limit
        )

    def rank_with_sort(candidates: DataFrame) -> DataFrame:
        return (
            add_row_numbers(candidates, keys, sort_columns, rank)
            .where(within_limit)
            .withColumn(rank, F.col(rank).cast("int"))
        )

    def rank_with_salting(candidates: DataFrame) -> DataFrame:
        salt = F.pmod(
            F.xxhash64(*tiebreakers), SHUFFLE_PARTITIONS.of(rows.sparkSession)
        )
        return rank_with_window(rank_with_window(candidates, [*keys, salt]), keys)

    if limit > SINGLE_TASK_LIMIT:
        strategy = rank_with_sort
        threshold = SINGLE_TASK_LIMIT
    else:
        strategy = rank_with_salting
        threshold = limit if trimmed else MAP_SIDE_RANK_LIMIT.of(rows.sparkSession)
    if limit <= threshold:
        return rank_with_window(rows, keys)
    if group_limit is None:
        return strategy(rows)
    low_limit_results = top_rows(
        rows.where(group_limit <= threshold),
        keys,
        order,
        tiebreakers,
        threshold,
        group_limit,
        rank,
        trimmed,
    )
    return low_limit_results.unionByName(strategy(rows.where(group_limit > threshold)))


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order`` in each group, along with any additional group aggregates.

    This uses an aggregation, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    aggregated = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), order).alias("_last"), *aggregates
    )
    return aggregated.select("*", "_last.*").drop("_last")
