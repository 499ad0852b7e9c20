"""Read tables from a folder and publish new ones atomically.

The table ``name`` is stored as the Parquet file or folder ``name.parquet``.
"""

import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkdocs.sources import files
from sparkdocs.sources.layout import Layout
from sparkdocs.sources.schemas import SCHEMAS

STORE_TABLE = "stored_docs"


def get_table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def list_table_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name.removesuffix(".parquet")
        for name in files.children(spark, folder)
        if name.endswith(".parquet")
    ]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Files are listed once, so every use of the result sees the same rows."""
    path = get_table_path(folder, name)
    if name == STORE_TABLE and (layout := Layout.at(spark, path)):
        return layout.read(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet files or folders, returning an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    # Spark can only stream a single file through a glob pattern, so wrap the name in braces.
    pattern = get_table_path(folder, f"{{{name}}}")
    if not files.exists(spark, get_table_path(folder, name)):
        raise FileNotFoundError(get_table_path(folder, name))
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def compute_file_fingerprint(spark: SparkSession, path: str) -> int:
    """Return a hash that changes when a file under ``path`` is added, removed or rewritten."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return (
        listing.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        or 0
    )


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a staging folder, then rename the folder to ``path``. Do nothing if ``path`` exists.

    Publishing is atomic and idempotent: readers never see partial output, and existing output is never
    overwritten. An interrupted write leaves only a folder whose name starts with ``_staging``.
    """
    if not files.exists(spark, path):
        staging_path = posixpath.join(
            posixpath.dirname(path), f"_staging-{uuid.uuid4().hex}"
        )
        write(staging_path)
        files.rename(spark, staging_path, path)
