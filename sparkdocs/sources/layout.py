"""A partitioned, bucketed snapshot layout for scanning a few indices and merging without shuffling stored documents.

The snapshot is partitioned by index and type to allow partition pruning, and bucketed by document id.
A merge shuffles only its patches into those buckets, and each task writes its bucket of the next snapshot.
Every job reads a bucketed snapshot like any other, and preserves the layout when it writes one.

Spark gets bucketing information only from its catalog, so reads and writes each temporarily register an
external table in the current database.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkdocs.session import PARTIAL_KEY_JOIN_SETTINGS, configured
from sparkdocs.settings import BUCKET_ROWS
from sparkdocs.sources import files

PARTITION_COLUMNS = ("index_name", "doc_type")

# With these settings each task reads one whole bucket, and joins on the address shuffle only the other side.
BUCKETED_JOIN_SETTINGS = {
    **PARTIAL_KEY_JOIN_SETTINGS,
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}

# This subfolder holds one empty marker file whose name encodes the layout.
_LAYOUT_MARKER = "_layout"


@dataclass(frozen=True)
class Layout:
    """A snapshot's bucket count and the subset of :data:`PARTITION_COLUMNS` it is partitioned by."""

    n_buckets: int
    partition_by: tuple[str, ...] = PARTITION_COLUMNS

    def __post_init__(self):
        if self.n_buckets < 1 or not set(self.partition_by) <= set(PARTITION_COLUMNS):
            raise ValueError(
                f"a layout has at least one bucket, and folders only by {' and '.join(PARTITION_COLUMNS)}"
            )

    @classmethod
    def suiting(
        cls, docs: DataFrame, partition_by: tuple[str, ...] = PARTITION_COLUMNS
    ) -> "Layout":
        """Choose a layout with enough buckets that each fits in one task and all cores are used."""
        spark = docs.sparkSession
        return cls(
            max(
                docs.count() // BUCKET_ROWS.of(spark) + 1,
                spark.sparkContext.defaultParallelism,
            ),
            partition_by,
        )

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Layout | None":
        """Return the layout of the snapshot at ``path``, or ``None`` if it has no layout marker."""
        for name in (
            files.children(spark, posixpath.join(path, _LAYOUT_MARKER))
            if files.is_folder(spark, path)
            else []
        ):
            n_buckets, *partition_by = name.split("-")
            return cls(int(n_buckets), tuple(partition_by))
        return None

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a snapshot, recording its bucket count in the ``doc_id`` metadata for :func:`align_to_buckets`."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        location = (
            files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {partition_clause} "
                f"CLUSTERED BY (doc_id) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
            )
            docs = spark.table(table_name).select(*StructType.fromDDL(schema).names)
        # Partition paths don't distinguish empty strings from nulls. Addresses are never null, so restore "".
        filled_docs = docs.withColumns(
            {column: F.coalesce(column, F.lit("")) for column in self.partition_by}
        )
        return filled_docs.withMetadata("doc_id", {"buckets": self.n_buckets})

    def write(self, docs: DataFrame, folder: str) -> None:
        """Write a snapshot to a new folder, repartitioning by bucket unless marked by :func:`mark_bucket_aligned`."""
        spark = docs.sparkSession
        if docs.schema["doc_id"].metadata != {
            "buckets": self.n_buckets,
            "in_place": True,
        }:
            docs = docs.repartition(self.n_buckets, "doc_id")
        writer = (
            clear_bucket_layout(docs)
            .write.format("parquet")
            .option("path", files.qualify_path(spark, folder))
        )
        bucketed_writer = (
            writer.partitionBy(*self.partition_by)
            .bucketBy(self.n_buckets, "doc_id")
            .sortBy("doc_id")
        )
        with configured(spark, BUCKETED_JOIN_SETTINGS), _temporary_table(
            spark
        ) as table_name:
            bucketed_writer.saveAsTable(table_name)
        files.touch(
            spark,
            posixpath.join(
                folder,
                _LAYOUT_MARKER,
                "-".join([str(self.n_buckets), *self.partition_by]),
            ),
        )


def get_bucket_count(snapshot: DataFrame) -> int | None:
    """Return the snapshot's bucket count, or ``None`` if it is not bucketed."""
    return snapshot.schema["doc_id"].metadata.get("buckets")


def align_to_buckets(snapshot: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Repartition new documents to match the snapshot's buckets, if it is bucketed."""
    n_buckets = get_bucket_count(snapshot)
    return new_docs.repartition(n_buckets, "doc_id") if n_buckets else new_docs


def mark_bucket_aligned(docs: DataFrame) -> DataFrame:
    """Mark each partition as still holding one snapshot bucket. An incorrect mark only causes extra output files."""
    metadata = docs.schema["doc_id"].metadata
    return (
        docs.withMetadata("doc_id", {**metadata, "in_place": True})
        if "buckets" in metadata
        else docs
    )


def clear_bucket_layout(docs: DataFrame) -> DataFrame:
    """Clear the bucket metadata so that merges into these documents ignore the original snapshot's buckets."""
    return docs.withMetadata("doc_id", {})


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Partitions are discovered by file listing, so scans remain valid after the catalog entry is dropped.
    """
    table_name = f"sparkdocs_snapshot_{uuid.uuid4().hex}"
    with configured(spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}):
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")
