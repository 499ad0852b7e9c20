"""Balance scans and joins across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS

# Upper bound on the in-memory size of a broadcast row, excluding its string data.
_ROW_OVERHEAD_BYTES = 150

# Caps row replication from salting. Adaptive execution splits any salted partition that is still large.
_MAX_SALTS = 1_024


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work if there are fewer input files than cores.

    Large tables have many files and are returned unchanged. Files are counted in the JVM, not listed in Python.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if len(df._jdf.inputFiles()) >= min(num_cores, SHUFFLE_PARTITIONS.of(spark)):
        return df
    return df.repartition(num_cores)


def join_skewed(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive execution can always split hot keys across several tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That excludes the common case of a join next to an
    aggregation on the same key. Joining on both the key and its hash forces dedicated shuffles.
    A small side is still broadcast. For left, semi and anti joins, ``df`` must be the skewed side.
    The join keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*on)
    left = df.withColumn("_key_hash", key_hash)
    right = other.withColumn("_key_hash", key_hash)
    return left.join(right, [*on, "_key_hash"], how).drop("_key_hash")


def join_salted(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    is_hot: Column,
    salt_columns: Sequence[str],
) -> DataFrame:
    """Run an inner equi-join that salts the hot keys of ``df`` and replicates the matching rows of ``other``.

    Use this for many-to-many joins, where the output can be huge while the input is too small for
    adaptive execution to detect skew. ``is_hot`` is a predicate on the join key.
    """
    num_salts = (
        F.when(is_hot, min(SHUFFLE_PARTITIONS.of(df.sparkSession), _MAX_SALTS))
        .otherwise(1)
        .cast("long")
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_columns), num_salts))
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(prevent_broadcast(replicated), [*on, "_salt"]).drop("_salt")


def estimate_broadcast_size(df: DataFrame, string_columns: Sequence[str]) -> int:
    """Estimate the broadcast size in bytes, assuming ``string_columns`` are the only variable-length columns."""
    return df.agg(_sum_row_bytes(string_columns)).first()[0] or 0


def fits_broadcast(df: DataFrame, string_columns: Sequence[str]) -> bool:
    """Return whether the size from :func:`estimate_broadcast_size` is within the broadcast limit."""
    return estimate_broadcast_size(df, string_columns) <= BROADCAST_BYTES.of(
        df.sparkSession
    )


def find_broadcast_cutoff(
    df: DataFrame, string_columns: Sequence[str], level: Column
) -> int | None:
    """Return the lowest ``level`` at which the cumulative size exceeds the broadcast limit, or None.

    ``level`` must have low cardinality.
    """
    remaining_bytes = BROADCAST_BYTES.of(df.sparkSession)
    for level_value, size_bytes in sorted(
        df.groupBy(level).agg(_sum_row_bytes(string_columns)).collect()
    ):
        if (remaining_bytes := remaining_bytes - size_bytes) < 0:
            return level_value
    return None


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join where Spark would underestimate this side and broadcast it.

    Spark estimates from file sizes, which are misleading for postings, since they compress very well,
    and for rows that are exploded after the scan.
    """
    return df.hint("merge")


def _sum_row_bytes(string_columns: Sequence[str]) -> Column:
    return F.sum(F.octet_length(F.concat_ws("", *string_columns)) + _ROW_OVERHEAD_BYTES)
