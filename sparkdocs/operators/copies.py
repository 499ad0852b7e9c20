"""Reindex documents and compute the diff needed to sync a copy of the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.operators.snapshots import (
    FULL_DOCUMENT_FIELDS,
    get_affected_documents,
    select_full_writes,
)
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.ranking import get_latest_per_key
from sparkdocs.sources.schemas import ADDRESS_COLUMNS, DOC_FIELDS


def get_reindex_candidates(
    catalog: DataFrame, stored: DataFrame, alias: str, target: str
) -> DataFrame:
    """Return the documents in ``target`` and in all indices, open or closed, that ``alias`` resolves to."""
    source_indices = catalog.where(F.array_contains("aliases", alias)).select(
        "index_name"
    )
    indices = source_indices.union(
        catalog.sparkSession.range(1, numPartitions=1).select(F.lit(target))
    )
    return join_skewed(stored, indices, ["index_name"], "left_semi").select(
        *stored.columns
    )


def resolve_reindex_conflicts(candidates: DataFrame, target: str) -> DataFrame:
    """Deduplicate candidates by type and id into ``target``, adding ``from_index`` and a ``candidates`` count.

    Precedence goes to the highest version, then the document already in the target, then the lowest ``doc_no``.
    """
    precedence = F.struct(
        "doc_version", F.col("index_name") == target, F.bitwise_not("doc_no")
    )
    deduplicated = get_latest_per_key(
        candidates, ["doc_type", "doc_id"], precedence, F.count("*").alias("candidates")
    )
    reindexed = deduplicated.withColumns(
        {"from_index": F.col("index_name"), "index_name": F.lit(target)}
    )
    return reindexed.select(*candidates.columns, "from_index", "candidates")


def diff_documents(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each address whose source is modified by the index and delete changes, with its new document.

    ``change_kind`` is added, removed or changed; changed rows also list their ``changed_fields``. Only
    addresses with writes are compared, so the updated store is never built.
    """
    fields = sorted(DOC_FIELDS)
    latest_writes = get_latest_per_key(
        select_full_writes(changes, "index", "delete"), ADDRESS_COLUMNS, "seq"
    )
    changed_fields = F.concat_ws(
        ",",
        *[
            F.when(~F.col(name).eqNullSafe(F.col(f"old.{name}")), name)
            for name in fields
        ],
    )
    change_kind = F.expr(
        """CASE WHEN op = 'delete' THEN IF(old IS NULL, NULL, 'removed')
                WHEN old IS NULL THEN 'added'
                WHEN differing != '' THEN 'changed' END"""
    )
    old_docs = get_affected_documents(stored, latest_writes).select(
        *ADDRESS_COLUMNS, F.struct(*fields).alias("old")
    )
    return (
        latest_writes.join(old_docs, list(ADDRESS_COLUMNS), "left")
        .withColumn("differing", changed_fields)
        .withColumn("change_kind", change_kind)
        .where("change_kind IS NOT NULL")
        .withColumn(
            "changed_fields", F.expr("IF(change_kind = 'changed', differing, NULL)")
        )
        .select(
            *ADDRESS_COLUMNS, "change_kind", "changed_fields", *FULL_DOCUMENT_FIELDS
        )
    )
