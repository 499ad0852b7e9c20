"""Tables clustered by key, so that lookup cost scales with the batch size rather than the table size.

Rows are sorted by key hash and range-partitioned into evenly sized files, so a hot key spans several files.
A small sidecar table records each file's hash range. A lookup opens only the files whose range contains one
of its key hashes, and pushes those hashes down to the Parquet reader, which uses statistics to skip all other
row groups and pages. Pages are kept small, so each key reads about one page per column.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.membership import bloom_prefilter
from sparkdocs.plans.scratch import materialize, new_scratch_path
from sparkdocs.session import configured
from sparkdocs.settings import (
    LOOKUP_FILE_BYTES,
    LOOKUP_FILE_ROWS,
    LOOKUP_KEYS,
    SHUFFLE_PARTITIONS,
)
from sparkdocs.sources import files, tables

_KEY_HASH_COLUMN = "_spot"

# Relative path of the per-file hash ranges. Regular scans of the folder ignore names with a leading underscore.
_RANGES_PATH = "_clustered/ranges"

# Dictionary encoding is disabled because reading any page of a column would require reading its whole dictionary.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "64",
    "parquet.page.size.row.check.min": "64",
    "parquet.enable.dictionary": "false",
}

# Parquet evaluates an IN list recursively as a chain of ORs, so limit the number of values per scan.
_KEY_HASHES_PER_SCAN = 256

# Maximum number of key hashes collected to the driver for file pruning.
_MAX_KEY_HASHES = 2**20


@dataclass(frozen=True)
class Lookup:
    """A static table for repeated key lookups. ``folder`` holds its clustered copy, if it needs one."""

    rows: DataFrame
    keys: Sequence[str]
    folder: str | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], folder: str | None = None
    ) -> "Lookup":
        """Build a lookup. Multi-file tables are copied to scratch space, or to ``folder`` unless it already exists."""
        spark = rows.sparkSession
        n_files = estimate_file_count(rows)
        if n_files <= 1:
            return cls(rows, keys, None)
        folder = folder or new_scratch_path(spark)
        tables.publish(
            spark,
            folder,
            lambda staging_path: write_keyed(rows, keys, staging_path, n_files),
        )
        return cls(rows, keys, folder)

    def at(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``."""
        if self.folder:
            return look_up([self.folder], self.rows.schema, self.keys, keys_df)
        return _filter_by_keys(keys_df, self.rows, self.keys)


def estimate_file_count(rows: DataFrame) -> int:
    """Estimate how many files a table needs from its row count and the byte size of its string columns."""
    string_columns = [
        name for name, dtype in rows.dtypes if dtype in ("string", "array<string>")
    ]
    n_rows, n_bytes = rows.agg(
        F.count("*"), F.sum(F.octet_length(F.concat_ws("", *string_columns)))
    ).first()
    spark = rows.sparkSession
    return max(
        -(-n_rows // LOOKUP_FILE_ROWS.of(spark)),
        -(-(n_bytes or 0) // LOOKUP_FILE_BYTES.of(spark)),
    )


def write_keyed(
    rows: DataFrame, keys: Sequence[str], folder: str, n_files: int
) -> None:
    """Write rows clustered by key for :func:`look_up`. Clustering is skipped if ``n_files`` is at most one."""
    spark = rows.sparkSession
    if n_files <= 1:
        rows.write.parquet(folder)
        return
    # Rows can be wide, so sort with at least the configured number of shuffle partitions.
    n_files = max(n_files, SHUFFLE_PARTITIONS.of(spark))
    partitioned = rows.withColumn(
        _KEY_HASH_COLUMN, F.xxhash64(*keys)
    ).repartitionByRange(n_files, _KEY_HASH_COLUMN, F.xxhash64(*rows.columns))
    partitioned.sortWithinPartitions(_KEY_HASH_COLUMN).write.options(
        **_SMALL_PAGE_OPTIONS
    ).parquet(folder)
    by_file = _scan(spark, [folder], rows.schema).groupBy(
        F.col("_metadata.file_name").alias("name")
    )
    ranges = by_file.agg(
        F.min(_KEY_HASH_COLUMN).alias("first"), F.max(_KEY_HASH_COLUMN).alias("last")
    )
    ranges.write.parquet(posixpath.join(folder, _RANGES_PATH))


def look_up(
    folders: Sequence[str], schema: StructType, keys: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Return the rows in ``folders`` whose key appears in ``keys_df``. Unclustered folders are scanned in full.

    With more keys than :data:`~sparkdocs.settings.LOOKUP_KEYS`, the selected files are also scanned in full.
    A Bloom filter then drops nearly all non-matching rows before the join.
    """
    spark = keys_df.sparkSession

    def union_and_filter(*scans: DataFrame) -> DataFrame:
        return _filter_by_keys(
            keys_df, reduce(DataFrame.union, scans).drop(_KEY_HASH_COLUMN), keys
        )

    ranges = {
        folder: _read_file_ranges(spark, folder)
        for folder in folders
        if files.exists(spark, f"{folder}/{_RANGES_PATH}")
    }
    hashes = _collect_key_hashes(keys_df, keys) if ranges else None
    if hashes is None:
        full_scan = _scan(spark, folders, schema)
        return union_and_filter(
            bloom_prefilter(full_scan, keys_df, keys) if ranges else full_scan
        )

    def scan_files(sorted_hashes: np.ndarray) -> DataFrame:
        paths = []
        for folder, (names, min_hashes, max_hashes) in ranges.items():
            may_match = np.searchsorted(sorted_hashes, min_hashes) < np.searchsorted(
                sorted_hashes, max_hashes, "right"
            )
            paths += [posixpath.join(folder, name) for name in names[may_match]]
        return _scan(spark, paths, schema)

    unclustered_scan = _scan(
        spark, [folder for folder in folders if folder not in ranges], schema
    )
    if len(hashes) > LOOKUP_KEYS.of(spark):
        return union_and_filter(
            bloom_prefilter(unclustered_scan.union(scan_files(hashes)), keys_df, keys)
        )
    chunks = (
        hashes[start : start + _KEY_HASHES_PER_SCAN]
        for start in range(0, len(hashes), _KEY_HASHES_PER_SCAN)
    )
    pruned = [
        scan_files(chunk).where(
            f"{_KEY_HASH_COLUMN} IN ({'L, '.join(map(str, chunk))}L)"
        )
        for chunk in chunks
    ]
    with configured(
        spark, {"spark.sql.parquet.pushdown.inFilterThreshold": _KEY_HASHES_PER_SCAN}
    ):
        return materialize(union_and_filter(unclustered_scan, *pruned))


def _scan(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    return tables.read_files(
        spark, paths, StructType([*schema, StructField(_KEY_HASH_COLUMN, LongType())])
    )


def _read_file_ranges(spark: SparkSession, folder: str) -> list[np.ndarray]:
    """Collect each file's name and min and max key hash. This is no larger than Spark's file listing for a scan."""
    ranges = tables.read_files(
        spark,
        [posixpath.join(folder, _RANGES_PATH)],
        "name string, first bigint, last bigint",
    )
    return [column.to_numpy() for column in ranges.toArrow().columns]


def _collect_key_hashes(keys_df: DataFrame, keys: Sequence[str]) -> np.ndarray | None:
    """Collect the distinct key hashes in ascending order, or return ``None`` if there are too many."""
    hashes = (
        keys_df.select(F.xxhash64(*keys))
        .distinct()
        .limit(_MAX_KEY_HASHES + 1)
        .toArrow()[0]
    )
    return np.sort(hashes.to_numpy()) if len(hashes) <= _MAX_KEY_HASHES else None


def _filter_by_keys(
    keys_df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return join_skewed(
        rows, keys_df.select(*keys).distinct(), keys, "left_semi"
    ).select(*rows.columns)
