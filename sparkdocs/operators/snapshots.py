"""Derive a new snapshot of the store from the previous one and a table of changes.

Snapshots are immutable. Write operators first reduce their changes to one patch per
address, which prevents skew from hot keys, and then call :func:`merge`.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdocs.functions.columns import null_as_false, is_non_empty
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.membership import join_sparse
from sparkdocs.plans.ranking import get_latest_per_key
from sparkdocs.plans.scratch import materialize
from sparkdocs.settings import BLOOM_FILTER_ABOVE_CHANGES
from sparkdocs.sources.layout import (
    align_to_buckets,
    get_bucket_count,
    mark_bucket_aligned,
)
from sparkdocs.sources.schemas import (
    ADDRESS_COLUMNS,
    METADATA_FIELDS,
    PLACE_TYPE,
    SOURCE_FIELDS,
)

# The fields that are overwritten when a document is replaced.
FULL_DOCUMENT_FIELDS = (*METADATA_FIELDS, *SOURCE_FIELDS)

# New documents are numbered from this many interleaved sequences, each generated by a single task.
_NUM_ID_SEQUENCES = 4096


class ApplyResult(NamedTuple):
    """The new ``snapshot`` and the rejected changes (``refused``), with ``seq``, address and ``reason``."""

    snapshot: DataFrame
    refused: DataFrame


def merge(
    stored: DataFrame,
    patches: DataFrame,
    assignments: Mapping[str, Column],
    delete: Column | None = None,
    insert: bool = False,
) -> DataFrame:
    """Apply one patch per address to the store, like SQL MERGE.

    ``assignments`` and ``delete`` can reference the patch as the struct ``patch``; ``assignments`` can also
    reference the stored columns, which are null for a new document. Patches are materialized first so Spark
    knows their size: a small batch is broadcast, and the store is not shuffled. For a large batch, little
    more than the affected documents is shuffled. A store with a
    :class:`~sparkdocs.sources.layout.Layout` is never shuffled, regardless of batch size.
    """
    patch_structs = materialize(patches).select(
        *ADDRESS_COLUMNS,
        F.struct(*patches.drop(*ADDRESS_COLUMNS).columns).alias("patch"),
    )
    not_deleted = F.lit(True) if delete is None else ~null_as_false(delete)
    merged = join_changes(stored, patch_structs).where(not_deleted)
    if insert:
        # Number only the addresses, to avoid sorting full documents.
        new_addresses = (
            patch_structs.where(not_deleted)
            .select(*ADDRESS_COLUMNS)
            .join(
                get_affected_documents(stored, patch_structs),
                list(ADDRESS_COLUMNS),
                "left_anti",
            )
        )
        inserts = patch_structs.join(
            assign_doc_numbers(new_addresses, stored), list(ADDRESS_COLUMNS)
        )
        merged = merged.unionByName(
            align_to_buckets(stored, inserts), allowMissingColumns=True
        )
    patched_columns = {
        name: F.when(F.col("patch").isNull(), F.col(name)).otherwise(value)
        for name, value in assignments.items()
    }
    return mark_bucket_aligned(
        merged.withColumns(patched_columns).select(*stored.columns)
    )


def join_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Left-join stored documents to ``changes`` by address. ``changes`` should be cheap to count and read."""
    if get_bucket_count(stored) or changes.count() <= BLOOM_FILTER_ABOVE_CHANGES.of(
        stored.sparkSession
    ):
        return stored.join(changes, list(ADDRESS_COLUMNS), "left")
    return join_sparse(stored, changes, ADDRESS_COLUMNS)


def replace_documents(
    stored: DataFrame, patches: DataFrame, version: Column, delete: Column | None = None
) -> DataFrame:
    """Upsert documents from patches that each contain all :data:`FULL_DOCUMENT_FIELDS`."""
    assignments = {name: F.col(f"patch.{name}") for name in FULL_DOCUMENT_FIELDS}
    return merge(
        stored, patches, {**assignments, "doc_version": version}, delete, insert=True
    )


def assign_doc_numbers(new_addresses: DataFrame, stored: DataFrame) -> DataFrame:
    """Assign each new address a ``doc_no`` above the stored maximum, if the store has that column.

    The numbers have gaps but are independent of partitioning, so reruns are deterministic.
    """
    if "doc_no" not in stored.columns:
        return new_addresses
    max_doc_no = stored.agg(F.max("doc_no")).first()[0] or 0
    sequence_id = F.pmod(F.xxhash64(*ADDRESS_COLUMNS), _NUM_ID_SEQUENCES)
    position = (
        F.row_number()
        .over(Window.partitionBy(sequence_id).orderBy(*ADDRESS_COLUMNS))
        .cast("long")
        - 1
    )
    return new_addresses.withColumn(
        "doc_no", position * _NUM_ID_SEQUENCES + sequence_id + 1 + max_doc_no
    )


def build_document_columns() -> dict[str, Column]:
    """Build the :data:`FULL_DOCUMENT_FIELDS` columns from a ``doc_changes`` row. ``ts`` defaults to ``sent_at``."""
    return {name: F.col(f"doc.{name}") for name in SOURCE_FIELDS} | {
        "place": F.lit(None).cast(PLACE_TYPE),
        "parent_id": F.col("parent_id"),
        "routing": F.lit(None).cast("string"),
        "ts": F.coalesce("ts", "sent_at"),
        "ttl_ms": F.col("ttl_ms"),
    }


def select_full_writes(changes: DataFrame, *ops: str) -> DataFrame:
    """Select ``seq``, ``op``, address and :data:`FULL_DOCUMENT_FIELDS` for changes with one of ``ops`` and an id."""
    writes = changes.where(F.col("op").isin(*ops) & is_non_empty("doc_id"))
    return writes.withColumns(build_document_columns()).select(
        "seq", "op", *ADDRESS_COLUMNS, *FULL_DOCUMENT_FIELDS
    )


def select_index_or_delete(changes: DataFrame) -> DataFrame:
    """Return the index and delete changes that have a non-empty ``doc_id``."""
    return changes.where(F.col("op").isin("index", "delete") & is_non_empty("doc_id"))


def get_latest_writes(changes: DataFrame) -> DataFrame:
    """Return ``seq``, ``op`` and ``doc`` of the latest index or delete for each address."""
    return get_latest_per_key(
        select_index_or_delete(changes).select(*ADDRESS_COLUMNS, "seq", "op", "doc"),
        ADDRESS_COLUMNS,
        "seq",
    )


def build_rejections(changes: DataFrame, reason: Column) -> DataFrame:
    """Project changes to the schema of :attr:`ApplyResult.refused`."""
    return changes.select("seq", *ADDRESS_COLUMNS, reason.alias("reason"))


def get_affected_documents(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the stored documents targeted by at least one change.

    An outer or anti join from the changes would shuffle the whole store, even for a small batch. This
    semi-join can broadcast the changes, so apply it first.
    """
    return stored.join(
        changes.select(*ADDRESS_COLUMNS).distinct(), list(ADDRESS_COLUMNS), "left_semi"
    )


def find_unmatched_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the changes whose address matches no stored document."""
    return join_skewed(
        changes,
        get_affected_documents(stored, changes).select(*ADDRESS_COLUMNS),
        ADDRESS_COLUMNS,
        "left_anti",
    )


def sum_since_reset(events: DataFrame) -> DataFrame:
    """Return, per address, ``was_reset`` and the ``total`` of the amounts since the last reset (null if none).

    ``events`` must be distinct rows with the address, the ordering column ``at``, and an ``amount`` (null for a reset).
    """
    resets = (
        events.where("amount IS NULL")
        .groupBy(*ADDRESS_COLUMNS)
        .agg(F.max("at").alias("reset_at"))
    )
    return (
        join_skewed(events, resets, ADDRESS_COLUMNS, "left")
        .groupBy(*ADDRESS_COLUMNS)
        .agg(
            F.expr("count(reset_at) > 0 AS was_reset"),
            F.expr("sum(IF(at < reset_at, NULL, amount)) AS total"),
        )
    )


def set_when(condition: Column, value: Column) -> Column:
    """Build an edit that sets a field (possibly to null) where ``condition`` is true and is otherwise a no-op."""
    return F.when(condition, F.struct(value.alias("value")))


def reduce_edits(
    edits: DataFrame, fields: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Reduce each address's edits, in ``seq`` order, to one patch. Duplicate rows count once.

    ``edits`` has one :func:`set_when` column per field, and the last write wins. If it also has
    ``views_added``, the patch sums the increments after the last assignment to ``view_count``.
    """
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("seq"))).alias(name)
        for name in fields
    ]
    patches = edits.groupBy(*ADDRESS_COLUMNS).agg(*latest_values, *aggregates)
    if "views_added" not in edits.columns:
        return patches
    counter_edits = edits.where("view_count IS NOT NULL OR views_added IS NOT NULL")
    totals = sum_since_reset(
        counter_edits.selectExpr(
            *ADDRESS_COLUMNS, "seq AS at", "views_added AS amount"
        ).distinct()
    )
    return patches.join(
        totals.selectExpr(*ADDRESS_COLUMNS, "total AS views_added"),
        list(ADDRESS_COLUMNS),
        "left",
    )


def build_patch_assignments(
    patches: DataFrame, fields: Sequence[str]
) -> dict[str, Column]:
    """Build the :func:`merge` assignments that apply patches from :func:`reduce_edits`."""
    assignments = {
        name: F.expr(f"IF(patch.{name} IS NULL, {name}, patch.{name}.value)")
        for name in fields
    }
    if "views_added" in patches.columns:
        increment = F.col("patch.views_added")
        new_count = F.try_add(
            F.coalesce(assignments["view_count"], F.lit(0)), increment
        )
        assignments["view_count"] = F.when(
            increment.isNull(), assignments["view_count"]
        ).otherwise(new_count)
    return assignments
