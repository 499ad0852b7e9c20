"""Streaming result tables stored as plain Parquet, with exactly-once updates."""

import posixpath
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sparkdocs.functions.columns import ColumnOrName
from sparkdocs.plans.ranking import get_latest_per_key
from sparkdocs.plans.scratch import materialize, new_scratch_path, scratch_scope
from sparkdocs.session import ROCKSDB_STATE_SETTINGS, configured
from sparkdocs.sources import files, keyed, tables

# Number of parts compacted into a single part at the next level.
_PARTS_PER_LEVEL = 8

# Number of batches to retain superseded parts, for in-flight readers and batch replays.
_GRACE_BATCHES = 2

Combine = Callable[[DataFrame], DataFrame]


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, for append-only tables."""
    return rows


def keep_last(keys: Sequence[str], order_by: ColumnOrName) -> Combine:
    """Return a combiner that keeps the row with the highest ``order_by`` value per key, across all batches."""
    return lambda rows: get_latest_per_key(rows, keys, order_by)


def sum_by_key(keys: Sequence[str]) -> Combine:
    """Return a combiner that groups by ``keys`` and sums all other columns."""
    return lambda rows: rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name not in keys]
    )


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table that stores one part per micro-batch and merges them with ``combine``.

    A batch writes only its own rows, so its cost does not grow with the table. Parts are published
    atomically and named by batch range, so replaying a batch is idempotent. Consecutive parts are
    compacted into larger ones, which keeps the number of parts per read logarithmic. If ``keys`` is set,
    compacted parts are clustered for key lookups. If ``sorted_by`` is set instead, they are sorted by
    that column so range filters can skip most of the data.

    A superseded part is deleted a few batches after compaction, but only by the run that wrote it.
    A DataFrame returned by :meth:`read` should therefore be consumed promptly.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    combine: Combine = keep_all
    keys: Sequence[str] = ()
    sorted_by: str | None = None
    _own_parts: set[str] = field(default_factory=set, init=False)

    def commit(self, batch_no: int, rows: DataFrame) -> None:
        """Merge a batch's rows into the table, unless an earlier attempt already committed them."""
        self._publish(batch_no, batch_no, rows)
        batches_per_part = _PARTS_PER_LEVEL
        while batch_no and batch_no % batches_per_part == 0:
            first_batch = batch_no - batches_per_part + 1
            self._publish(
                first_batch,
                batch_no,
                self._scan(self._parts(first_batch, batch_no + 1)),
            )
            batches_per_part *= _PARTS_PER_LEVEL
        self._retire(batch_no - _GRACE_BATCHES)

    def read(self) -> DataFrame:
        """Return the table as of its last committed batch."""
        part_paths = self._parts(0, None)
        return (
            self.combine(self._scan(part_paths))
            if len(part_paths) > 1
            else self._scan(part_paths)
        )

    def rows_before(self, batch_no: int) -> DataFrame:
        """Return the unmerged rows of earlier batches, so callers can filter before combining them."""
        return self._scan(self._parts(0, batch_no))

    def look_up(self, lookup_keys: DataFrame, batch_no: int) -> DataFrame:
        """Return the rows from :meth:`rows_before` that match ``lookup_keys``, skipping pages that cannot match."""
        return keyed.look_up(
            self._parts(0, batch_no), self._scan([]).schema, self.keys, lookup_keys
        )

    def _publish(self, first_batch: int, last_batch: int, rows: DataFrame) -> None:
        part_path = posixpath.join(self.path, f"{first_batch:010d}-{last_batch:010d}")
        combined = self.combine(rows).to(self._scan([]).schema.toNullable())

        def write_part(output_dir: str) -> None:
            if first_batch < last_batch and self.keys:
                keyed.write_keyed(
                    combined, self.keys, output_dir, keyed.estimate_file_count(rows)
                )
            elif first_batch < last_batch and self.sorted_by:
                combined.orderBy(self.sorted_by).write.parquet(output_dir)
            else:
                combined.write.parquet(output_dir)
            self._own_parts.add(part_path)

        tables.publish(self.spark, part_path, write_part)

    def _retire(self, batch_no: int) -> None:
        """Delete parts written by this run that were superseded as of ``batch_no``."""
        candidates = {
            part_path
            for part_path in self._own_parts
            if int(part_path.rpartition("-")[2]) <= batch_no
        }
        for part_path in candidates and candidates - set(self._parts(0, batch_no + 1)):
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, part_path)
            fs.delete(hadoop_path, True)
            self._own_parts.remove(part_path)

    def _parts(self, start: int, stop: int | None) -> list[str]:
        """Return the paths of the fewest parts that cover each batch in ``[start, stop)`` exactly once."""
        names = [
            name for name in files.children(self.spark, self.path) if name[0].isdigit()
        ]
        batch_ranges = {name: tuple(map(int, name.split("-"))) for name in names}
        part_paths = []
        for name in sorted(
            batch_ranges,
            key=lambda name: (batch_ranges[name][0], -batch_ranges[name][1]),
        ):
            first_batch, last_batch = batch_ranges[name]
            if first_batch >= start and (stop is None or last_batch < stop):
                part_paths.append(posixpath.join(self.path, name))
                start = last_batch + 1
        return part_paths

    def _scan(self, part_paths: list[str]) -> DataFrame:
        return tables.read_files(self.spark, part_paths, self.schema)


@dataclass(frozen=True)
class LiveResult:
    """A streaming query that is ready to start, and the result it maintains.

    Call :meth:`start` with any trigger. ``tables`` holds functions that read additional results by name, such as
    the full ``stored_docs``. These and ``current`` may be called at any time, including while the query runs.
    """

    writer: DataStreamWriter
    current: Callable[[], DataFrame]
    tables: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)
    configure: Callable[[], AbstractContextManager] = nullcontext

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with its required settings and the given trigger, e.g. ``processingTime="1 minute"``."""
        with self.configure():
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.current()


def append_to_table(
    stream: DataFrame, output_dir: str, table_name: str, settings: dict | None = None
) -> LiveResult:
    """Append a stream to ``table_name`` using Spark's file sink, which writes each batch exactly once.

    The table, checkpoint and state are stored under ``output_dir``.
    """
    spark = stream.sparkSession
    path = f"{output_dir}/{table_name}"
    return LiveResult(
        stream.writeStream.format("parquet").options(
            path=path, checkpointLocation=f"{output_dir}/progress"
        ),
        lambda: tables.read_files(
            spark, [path] if files.exists(spark, path) else [], stream.schema
        ),
        configure=lambda: configured(spark, ROCKSDB_STATE_SETTINGS | (settings or {})),
    )


def build_batch_writer(
    stream: DataFrame, output_dir: str, process_batch: Callable[[int, DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with the 1-based number and the rows of each micro-batch.

    Each batch is materialized first, so ``process_batch`` can reuse it without recomputing stateful operators
    and runs in the stream's original session, where adaptive query execution is enabled. Scratch tables are
    removed after each batch. The checkpoint is stored under ``output_dir``.
    """
    spark = stream.sparkSession

    def materialize_and_process(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            path = new_scratch_path(spark)
            batch.write.parquet(path)
            process_batch(batch_id + 1, spark.read.schema(batch.schema).parquet(path))

    return stream.writeStream.foreachBatch(materialize_and_process).option(
        "checkpointLocation", f"{output_dir}/progress"
    )


def count_completed_batches(spark: SparkSession, output_dir: str) -> int:
    """Count the micro-batches committed across all runs of the stream checkpointed under ``output_dir``."""
    names = files.children(spark, f"{output_dir}/progress/commits")
    return max((int(name) + 1 for name in names if name.isdigit()), default=0)


def filter_new_records(
    batch: DataFrame, existing: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate the batch on ``id_column`` and drop IDs already in ``existing``.

    IDs increase over time, so filtering on the batch's ID range skips older files in ``existing``.
    """
    min_id, max_id = batch.agg(F.min(id_column), F.max(id_column)).first()
    seen_ids = existing.where(F.col(id_column).between(min_id, max_id)).select(
        id_column
    )
    return materialize(
        batch.dropDuplicates([id_column]).join(seen_ids, id_column, "left_anti")
    )
