"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result that several steps read is written once as Parquet. This truncates its lineage, survives
executor loss, and gives the optimizer its actual size, so a join broadcasts it only when it
is small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sparkdocs.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_process_temp_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and return a DataFrame that reads it."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing :func:`scratch_scope` or the application exits."""
    return f"{_scope.get() or _get_process_temp_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write this context's intermediate tables to a new directory and delete it on exit.

    Long-running applications should wrap each unit of work in a scope. DataFrames created inside
    the scope must not be used outside it.
    """
    scratch_dir = new_scratch_path(spark)
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(hadoop_path, True)


def _get_process_temp_folder(spark: SparkSession) -> str:
    """Get or create this process's temporary directory, which is deleted when the process exits."""
    checkpoint_dir = _get_checkpoint_folder(spark)
    if checkpoint_dir not in _process_temp_folders:
        temp_dir = f"{checkpoint_dir.rstrip('/')}/sparkdocs-{uuid.uuid4().hex}"
        fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _process_temp_folders[checkpoint_dir] = temp_dir
    return _process_temp_folders[checkpoint_dir]


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="sparkdocs-")
    fs, hadoop_path = files.resolve_hadoop_path(spark, checkpoint_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()
