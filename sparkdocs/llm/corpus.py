"""Bucketed corpus storage for multi-pass processing without shuffling the text.

Documents are split into blocks and written once to the shared checkpoint directory. Consecutive
blocks form a *block group* (the ``shelf`` column), stored in one file of a table bucketed by that
column. Results computed elsewhere come back as small *annotations* keyed by block id, and only
these annotations are shuffled when they are cogrouped with the blocks.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from sparkdocs.llm.arrays import pieces
from sparkdocs.llm.limits import BLOCK_BYTES, SHELF_BLOCKS, SHELF_GROWTH
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.scratch import new_scratch_path
from sparkdocs.session import configured
from sparkdocs.settings import SHUFFLE_PARTITIONS, IntSetting

# The row id (``place``) bit-packs the input partition, the block index within it, and the row index within the block.
_BLOCK_BITS, _ROW_BITS = 18, 22

_MAX_BUCKETS = IntSetting("spark.sql.sources.bucketing.maxBuckets", 100_000)
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

Columns = Mapping[str, object]


@dataclass(frozen=True)
class Corpus:
    """Documents stored as ``(block, place, doc_id, text, n_bytes, ...)``, where ``place`` is a unique row id."""

    rows: DataFrame
    input_columns: list[str]
    shelf_of_block: Column

    @classmethod
    def of(cls, docs: DataFrame, **extra_cols: Column) -> "Corpus":
        """Build a corpus from the ids and texts of ``docs``, plus any extra named columns."""
        aliased_cols = [value.alias(name) for name, value in extra_cols.items()]
        rows = docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string"), *aliased_cols
        )
        group_id = _block_group_id(docs.sparkSession)
        blocks = _split_into_blocks(rows).withColumns(
            {"n_bytes": F.octet_length("text"), "shelf": group_id}
        )
        return cls(_write_bucketed(blocks), docs.columns, group_id)

    @classmethod
    def of_whole_rows(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus that retains all columns of ``docs``, for use with :meth:`rewrite`."""
        names = _safe_column_names(docs.columns)
        corpus = cls.of(
            docs.toDF(*names), **{name: F.col(name) for name in names if name[0] == "_"}
        )
        return replace(corpus, input_columns=docs.columns)

    def n_bytes(self) -> int:
        return self.rows.agg(F.sum("n_bytes")).first()[0] or 0

    def map(self, func: Callable[[pa.Table], Columns], schema: str) -> DataFrame:
        """Apply a function to each block. Row order within a block is deterministic."""
        output_schema = arrow_schema(schema)

        def process_group(group: pa.Table) -> pa.Table:
            return pa.concat_tables(
                to_arrow_table(func(block), output_schema)
                for block in _iter_blocks(group)
            )

        return self._texts().groupBy("shelf").applyInArrow(process_group, schema)

    def map_with(
        self,
        annotations: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply a function to each block and its annotations."""
        output_schema = arrow_schema(schema)
        return self._meet(
            self._texts(),
            annotations,
            lambda block, block_annotations: to_arrow_table(
                func(block, block_annotations), output_schema
            ),
            schema,
        )

    def rewrite(
        self, annotations: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table]
    ) -> DataFrame:
        """Filter or update each block's rows based on its annotations, and return the original input columns."""
        updated = self._meet(self.rows, annotations, func, self.rows.schema)
        return updated.select(*_safe_column_names(self.input_columns)).toDF(
            *self.input_columns
        )

    def _texts(self) -> DataFrame:
        return self.rows.select(*(name for name in self.rows.columns if name[0] != "_"))

    def _meet(
        self,
        rows: DataFrame,
        annotations: DataFrame,
        func: Callable,
        schema: StructType | str,
    ) -> DataFrame:
        def process_group(group: pa.Table, group_annotations: pa.Table) -> pa.Table:
            return pa.concat_tables(
                func(block, _filter_by_block(group_annotations, block["block"][0]))
                for block in _iter_blocks(group)
            )

        keyed_annotations = annotations.toDF(*annotations.columns).withColumn(
            "shelf", self.shelf_of_block
        )
        return (
            rows.groupBy("shelf")
            .cogroup(keyed_annotations.groupBy("shelf"))
            .applyInArrow(process_group, schema)
        )


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory, and return a DataFrame that reads them back."""
    path = new_scratch_path(rows.sparkSession)
    write(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new directory, using Parquet options tuned for long texts."""
    with low_memory_conf(rows.sparkSession):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)


def low_memory_conf(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches to one block and cleans up shuffle files after each job.

    Larger batches are built in off-heap memory, which executors are slow to release.
    """
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": BLOCK_BYTES.of(spark),
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    }
    return configured(spark, settings)


def row_key(*extra_cols: str) -> Column:
    """Build a key from the id and a hash of the text and extra columns, to disambiguate null or duplicate ids."""
    content_hash = F.xxhash64("text", *extra_cols).alias("content")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), content_hash).alias(
        "key"
    )


def exclude_keys(docs: DataFrame, keys: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rows whose :func:`row_key` is not in ``keys``."""
    keyed = docs.select(row_key(*extra_cols), F.struct("*").alias("row"))
    return join_skewed(keyed, keys, ["key"], "left_anti").select("row.*")


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from to_arrow_table(columns, output_schema).to_batches()

    return rows.mapInArrow(process_batches, schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with nulls."""
    table = pa.table(dict(columns))
    arrays = [
        (
            table[f.name].cast(f.type)
            if f.name in columns
            else pa.nulls(len(table), f.type)
        )
        for f in schema
    ]
    return pa.Table.from_arrays(arrays, schema=schema)


def block_column(block: pa.Table, n_rows: int) -> np.ndarray:
    """Repeat the block's id for each of its ``n_rows`` output rows."""
    return np.full(n_rows, block["block"][0].as_py())


def _safe_column_names(columns: list[str]) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"_{position}"
        for position, name in enumerate(columns)
    ]


def _iter_blocks(group: pa.Table) -> Iterator[pa.Table]:
    return (
        _filter_by_block(group, block_id).sort_by("place")
        for block_id in group["block"].unique()
    )


def _filter_by_block(rows: pa.Table, block_id: pa.Scalar) -> pa.Table:
    return rows.filter(pc.equal(rows["block"], block_id))


def _block_group_id(spark: SparkSession) -> Column:
    """Return the id of the group's first block. It is derived from the block id, so it also works for annotations."""
    max_blocks = SHELF_BLOCKS.of(spark)
    partition = F.shiftright("block", _BLOCK_BITS)
    group_size = F.least(
        F.ceil((partition + 1) * max_blocks / SHELF_GROWTH.of(spark)), F.lit(max_blocks)
    )
    return F.col("block") - F.col("block") % 2**_BLOCK_BITS % group_size


def _split_into_blocks(rows: DataFrame) -> DataFrame:
    block_bytes = BLOCK_BYTES.of(rows.sparkSession)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[row_slice]
            for batch in batches
            for row_slice in pieces(batch["text"], block_bytes)
        )
        for block_id, block in enumerate(
            blocks, TaskContext.get().partitionId() << _BLOCK_BITS
        ):
            row_ids = (block_id << _ROW_BITS) + np.arange(len(block))
            arrays = [pa.array(row_ids >> _ROW_BITS), pa.array(row_ids), *block.columns]
            yield pa.RecordBatch.from_arrays(
                arrays, ["block", "place", *block.schema.names]
            )

    id_fields = [StructField("block", LongType()), StructField("place", LongType())]
    return rows.mapInArrow(split_batches, StructType([*id_fields, *rows.schema]))


def _write_bucketed(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as a bucketed table, and return a DataFrame that reads it.

    Bucketing requires a catalog entry. The scan retains the bucket spec, so the entry can be dropped immediately.
    """
    spark = rows.sparkSession
    table_name = f"sparkdocs_blocks_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").options(
        path=new_scratch_path(spark), **_PARQUET_OPTIONS
    )
    with low_memory_conf(spark):
        writer.bucketBy(
            min(SHUFFLE_PARTITIONS.of(spark), _MAX_BUCKETS.of(spark)), "shelf"
        ).saveAsTable(table_name)
    try:
        return spark.table(table_name).select("*")
    finally:
        spark.sql(f"DROP TABLE {table_name}")
