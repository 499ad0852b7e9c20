"""Delete documents by condition, query, id or TTL."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sparkdocs.functions.columns import evaluate_once, null_as_false
from sparkdocs.functions.options import is_and_operator
from sparkdocs.functions.predicates import all_of, any_of, match
from sparkdocs.functions.text import terms
from sparkdocs.functions.times import expiry_time, timestamp
from sparkdocs.operators.matching import find_hits, plan_searches, parse_scope, words
from sparkdocs.operators.postings import build_postings
from sparkdocs.operators.snapshots import ApplyResult, build_rejections
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.scratch import materialize
from sparkdocs.settings import PREDICATES_PER_SCAN
from sparkdocs.sources.schemas import ADDRESS_COLUMNS


def delete_where(stored: DataFrame, condition: Column) -> DataFrame:
    """Remove the documents that satisfy ``condition``. Documents for which it is null are kept."""
    return stored.where(~null_as_false(condition))


def delete_by_doc_no(stored: DataFrame, to_delete: DataFrame) -> DataFrame:
    """Remove the documents whose ``doc_no`` is in ``to_delete``."""
    return stored.join(to_delete.select("doc_no").distinct(), "doc_no", "left_anti")


def delete_expired(stored: DataFrame, now: str) -> DataFrame:
    """Remove the documents whose TTL has expired as of the UTC timestamp ``now``."""
    return delete_where(
        stored, expiry_time(F.col("ts"), F.col("ttl_ms")) <= timestamp(now)
    )


def purge(stored: DataFrame, purges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete by query, returning the remaining store and each deleted document's ``doc_no`` and ``index_name``.

    A small batch of searches is ORed into one filter, which avoids a shuffle and analyses only in-scope
    texts. Batches larger than ``PREDICATES_PER_SCAN`` are joined with the postings instead.
    """
    searches = purges.select(
        "q", is_and_operator("default_op").alias("require_all"), *parse_scope()
    ).distinct()
    max_predicates = PREDICATES_PER_SCAN.of(stored.sparkSession)
    if len(search_rows := searches.take(max_predicates + 1)) <= max_predicates:
        condition = _matches_any(search_rows)
        return delete_where(stored, condition), stored.where(condition).select(
            "doc_no", "index_name"
        )
    searches = purges.select("saved_id", *words(), *parse_scope())
    postings = build_postings(
        stored, searches, key=("doc_no", "index_name"), scored=False
    )
    hits = find_hits(
        postings, plan_searches(postings, searches, share_common=True).probes
    )
    purged = materialize(hits.select("doc_no", "index_name").distinct())
    return delete_by_doc_no(stored, purged), purged


def delete_by_address(stored: DataFrame, changes: DataFrame) -> ApplyResult:
    """Apply the ``delete`` changes whose parent and version, if specified, are valid for the stored document."""
    deletes = changes.where("op = 'delete'").select(
        "seq", *ADDRESS_COLUMNS, "parent_id", "doc_version", "version_type"
    )
    targets = stored.selectExpr(
        *ADDRESS_COLUMNS,
        "doc_no",
        "parent_id AS stored_parent",
        "doc_version AS stored_version",
    )
    rejection_reason = F.expr("""CASE WHEN doc_no IS NULL THEN 'missing'
                WHEN parent_id IS NOT NULL AND NOT (parent_id <=> stored_parent) THEN 'wrong parent'
                WHEN IF(version_type = 'external', doc_version <= stored_version, doc_version != stored_version)
                THEN 'conflict' END""")
    checked_deletes = materialize(
        join_skewed(deletes.distinct(), targets, ADDRESS_COLUMNS, "left").withColumn(
            "reason", rejection_reason
        )
    )
    return ApplyResult(
        delete_by_doc_no(stored, checked_deletes.where("reason IS NULL")),
        build_rejections(checked_deletes.where("reason IS NOT NULL"), F.col("reason")),
    )


def _matches_any(searches: list[Row]) -> Column:
    def in_scope(search: Row) -> Column:
        scope_filters = {"index_name": search.indices, "doc_type": search.doc_types}
        return all_of(
            [
                F.col(column).isin(values)
                for column, values in scope_filters.items()
                if values
            ]
        )

    def matches_any_search(doc_terms: Column) -> Column:
        return any_of(
            [
                in_scope(search) & match(doc_terms, search.q, search.require_all)
                for search in searches
            ]
        )

    return F.when(
        any_of(list(map(in_scope, searches))),
        evaluate_once(terms("text"), matches_any_search),
    )
