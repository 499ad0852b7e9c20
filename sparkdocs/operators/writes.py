"""Insert and replace whole documents. Duplicate change log rows are applied only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.columns import (
    ColumnOrName,
    as_column,
    content_hash,
    is_non_empty,
)
from sparkdocs.operators.snapshots import (
    FULL_DOCUMENT_FIELDS,
    ApplyResult,
    assign_doc_numbers,
    build_rejections,
    replace_documents,
    build_document_columns,
    sum_since_reset,
    select_full_writes,
    find_unmatched_changes,
)
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.ranking import get_latest_per_key
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.schemas import ADDRESS_COLUMNS, DOC_FIELDS


def upsert(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert all ``index`` changes. The latest write per address wins, and each write increments the version."""
    latest = get_latest_per_key(
        select_full_writes(changes, "index"),
        ADDRESS_COLUMNS,
        "seq",
        F.count_distinct("seq").alias("writes"),
    )
    return replace_documents(
        stored, latest, F.expr("coalesce(doc_version, 0) + patch.writes")
    )


def index_and_delete(
    stored: DataFrame, writes: DataFrame, order: ColumnOrName
) -> DataFrame:
    """Apply ``index`` and ``delete`` writes in the given ``order`` and return the updated store.

    A delete resets the version, so only writes after an address's last delete count towards it.
    """
    increments = writes.select(
        *ADDRESS_COLUMNS,
        as_column(order).alias("at"),
        F.expr("IF(op = 'index', 1, NULL) AS amount"),
    )
    latest = get_latest_per_key(writes, ADDRESS_COLUMNS, order).join(
        sum_since_reset(increments.distinct()), list(ADDRESS_COLUMNS)
    )
    version = F.expr("IF(patch.was_reset, 0, coalesce(doc_version, 0)) + patch.total")
    return replace_documents(
        stored, latest, version, delete=F.col("patch.op") == "delete"
    )


def get_first_creates(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``create`` with the lowest ``seq`` for each address not already in the store."""
    return find_unmatched_changes(
        get_latest_per_key(
            select_full_writes(changes, "create"), ADDRESS_COLUMNS, F.bitwise_not("seq")
        ),
        stored,
    )


def create(stored: DataFrame, changes: DataFrame) -> tuple[ApplyResult, DataFrame]:
    """Apply ``create`` changes only for addresses that do not exist yet. Also returns the accepted changes."""
    accepted = materialize(get_first_creates(stored, changes))
    doc_numbers = assign_doc_numbers(accepted.select(*ADDRESS_COLUMNS), stored)
    new_docs = accepted.join(doc_numbers, list(ADDRESS_COLUMNS)).withColumn(
        "doc_version", F.lit(1)
    )
    rejected = build_rejections(
        select_full_writes(changes, "create").join(accepted, "seq", "left_anti"),
        F.lit("exists"),
    ).distinct()
    return (
        ApplyResult(stored.union(new_docs.select(*stored.columns)), rejected),
        accepted,
    )


def assign_content_ids(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Generate missing ids and return the ``(seq, assigned_id, first_seq)`` mapping and the deduplicated documents.

    Each id is a hash of the index, type, parent and source, so resubmitting a document yields the same id.
    """
    content_id = content_hash(
        "index_name", "doc_type", "parent_id", *[f"doc.{name}" for name in DOC_FIELDS]
    )
    writes = (
        changes.where(F.col("op").isin("index", "create") & ~is_non_empty("doc_id"))
        .withColumns({"doc_id": content_id, **build_document_columns()})
        .select("seq", *ADDRESS_COLUMNS, *FULL_DOCUMENT_FIELDS)
    )
    first_writes = get_latest_per_key(writes, ["doc_id"], F.bitwise_not("seq"))
    documents = materialize(first_writes.withColumnRenamed("seq", "first_seq"))
    id_mapping = join_skewed(
        writes.select("seq", "doc_id").distinct(),
        documents.select("doc_id", "first_seq"),
        ["doc_id"],
    )
    return id_mapping.selectExpr("seq", "doc_id AS assigned_id", "first_seq"), documents
