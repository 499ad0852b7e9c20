"""Input and output handling for a single job run."""

import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdocs.plans.scratch import new_scratch_path
from sparkdocs.sources import files, tables
from sparkdocs.sources.layout import Layout


class JobRun:
    """Reads a job's tables from ``input_dir`` and publishes its results to ``output_dir``.

    Without an output directory, results go to scratch space and last for the lifetime of the application.
    Rerunning a job with the same directories resumes it: completed outputs are kept and missing ones are
    written. Each output is marked with its lineage (job, options and input files). A run that finds an
    output with different lineage fails instead of overwriting or reusing it.
    """

    def __init__(
        self,
        job: str,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        *options,
    ):
        self.spark = spark
        self.input_dir = str(input_dir)
        self.output_dir = str(output_dir or new_scratch_path(spark))
        self.is_durable = output_dir is not None
        self._origin = [job, self.input_dir.rstrip("/"), *options]

    def table(self, name: str) -> DataFrame:
        """Read an input table and record it in the run's lineage."""
        self.depend_on(name)
        return self.live_table(name)

    def depend_on(self, name: str) -> None:
        """Add an input table's current file fingerprint to the lineage of all subsequent outputs."""
        if self.is_durable:
            self._origin.append(
                tables.compute_file_fingerprint(
                    self.spark, tables.get_table_path(self.input_dir, name)
                )
            )

    def live_table(self, name: str) -> DataFrame:
        """Read an input table without fingerprinting it, so it may change before the job is resumed."""
        return tables.read_table(self.spark, self.input_dir, name)

    def saved_searches(self, *kinds: str) -> DataFrame:
        return self.table("saved_searches").where(F.col("kind").isin(*kinds))

    def query_requests(self, kind: str) -> DataFrame:
        return self.table("query_requests").where(F.col("kind") == kind)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        return tables.stream_table(self.spark, self.input_dir, name, files_per_batch)

    def stream_folder(self) -> str:
        """Reserve and return the output directory for a stream initialized from the tables read so far."""
        self.publish(posixpath.join(self.output_dir, "_claim"), lambda _: None)
        return self.output_dir

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Publish a table and read it back. A snapshot inherits the layout of the input snapshot."""
        if posixpath.basename(name) == tables.STORE_TABLE:
            if layout := Layout.at(
                self.spark, tables.get_table_path(self.input_dir, tables.STORE_TABLE)
            ):
                return self.write_laid_out(rows, layout, name)
        path = tables.get_table_path(self.output_dir, name)
        self.publish(
            path,
            lambda target_dir: rows.write.parquet(target_dir, partitionBy=partition_by),
        )
        return self.spark.read.schema(rows.schema).parquet(path)

    def write_laid_out(
        self, docs: DataFrame, layout: Layout, name: str = tables.STORE_TABLE
    ) -> DataFrame:
        """Publish a snapshot with the given layout and read it back."""
        path = tables.get_table_path(self.output_dir, name)
        self.publish(path, lambda target_dir: layout.write(docs, target_dir))
        return tables.read_table(
            self.spark, posixpath.dirname(path), tables.STORE_TABLE
        )

    def write_text(self, name: str, lines: DataFrame) -> str:
        """Publish a directory of text files and return its path."""
        path = posixpath.join(self.output_dir, name)
        self.publish(path, lines.write.text)
        return path

    def answer(self, name: str, rows: DataFrame) -> DataFrame:
        """Return a read-only job's result: published if an output directory was given, otherwise unevaluated."""
        return self.write(name, rows) if self.is_durable else rows

    def publish(self, path: str, write_fn: Callable[[str], None]) -> None:
        """Publish the directory written by ``write_fn``, unless a previous attempt of this run already did."""
        if not self.is_durable:
            write_fn(path)
            return
        lineage_marker = (
            "_origin-" + hashlib.sha256(repr(self._origin).encode()).hexdigest()
        )

        def write_with_marker(target_dir: str) -> None:
            write_fn(target_dir)
            files.touch(self.spark, posixpath.join(target_dir, lineage_marker))

        tables.publish(self.spark, path, write_with_marker)
        if not files.exists(self.spark, posixpath.join(path, lineage_marker)):
            raise FileExistsError(
                f"{path} comes from another job, options or input; use a new output folder"
            )
