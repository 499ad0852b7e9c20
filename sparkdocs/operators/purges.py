"""Replay writes and delete-by-query requests (purges) in time order, without building a snapshot per purge.

Every version of a document is matched once against the distinct purge queries. The first matching
purge within the version's validity interval then becomes an ordinary delete.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.operators.matching import find_hits, plan_searches
from sparkdocs.operators.postings import build_postings
from sparkdocs.operators.snapshots import (
    FULL_DOCUMENT_FIELDS,
    select_index_or_delete,
    build_document_columns,
)
from sparkdocs.operators.writes import index_and_delete
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.ordered import with_preceding_aggregates
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.schemas import ADDRESS_COLUMNS

# Events sort by timestamp, then writes before purges, then by number. Stored documents sort first.
_STORED_AT = "struct(CAST(NULL AS TIMESTAMP_NTZ) AS sent_at, false AS is_purge, 0L AS number) AS at"
_WRITTEN_AT = "struct(sent_at, false AS is_purge, seq AS number) AS at"
_PURGED_AT = "struct(sent_at, true AS is_purge, request_id AS number) AS at"


def replay_with_purges(
    snapshot: DataFrame, changes: DataFrame, purges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new snapshot and the purge status of every address that ever held a document.

    ``purged_by`` identifies the request, if any, that purged the latest version at an address.
    ``purges`` are searches with ``request_id`` and ``sent_at``.
    """
    full_writes = select_index_or_delete(changes).withColumns(build_document_columns())
    writes = materialize(
        full_writes.dropDuplicates(["seq"]).selectExpr(
            *ADDRESS_COLUMNS, "op", _WRITTEN_AT, *FULL_DOCUMENT_FIELDS
        )
    )
    versions = snapshot.selectExpr(*ADDRESS_COLUMNS, _STORED_AT, "text")
    versions = versions.union(writes.where("op = 'index'").select(*versions.columns))
    purged = _filter_purged_before_next_write(
        _find_first_matching_purges(versions, purges),
        writes.select(*ADDRESS_COLUMNS, "at"),
    )
    deletes = purged.selectExpr(*ADDRESS_COLUMNS, "'delete' AS op", "purged_at AS at")
    latest_versions = (
        versions.groupBy(*ADDRESS_COLUMNS)
        .agg(F.max("at").alias("at"))
        .join(purged, [*ADDRESS_COLUMNS, "at"], "left")
    )
    return (
        index_and_delete(
            snapshot, writes.unionByName(deletes, allowMissingColumns=True), "at"
        ),
        latest_versions.select(
            *ADDRESS_COLUMNS, F.col("purged_at.number").alias("purged_by")
        ),
    )


def get_final_states(snapshot: DataFrame, purge_statuses: DataFrame) -> DataFrame:
    """Combine the results of :func:`replay_with_purges` into ``present``, ``text`` and ``purged_by`` per address.

    A document still in the snapshot was not purged, so no join is needed for its text.
    """
    present = snapshot.dropna(subset=ADDRESS_COLUMNS).selectExpr(
        *ADDRESS_COLUMNS, "doc_no IS NOT NULL AS present", "text"
    )
    absent = purge_statuses.join(
        snapshot, list(ADDRESS_COLUMNS), "left_anti"
    ).withColumn("present", F.lit(False))
    return present.unionByName(absent, allowMissingColumns=True)


def _find_first_matching_purges(versions: DataFrame, purges: DataFrame) -> DataFrame:
    """Find the first matching purge after each document version.

    Each query's hits and purges are scanned in reverse time order to avoid joining every hit to every repeated purge.
    """
    postings = build_postings(
        versions, purges, key=(*ADDRESS_COLUMNS, "at"), scored=False
    )
    search_plan = plan_searches(postings, purges, share_common=True)
    hits = find_hits(postings, search_plan.probes).select(
        "query", *ADDRESS_COLUMNS, "at"
    )
    events = materialize(
        hits.unionByName(
            search_plan.routes.selectExpr("query", _PURGED_AT), allowMissingColumns=True
        )
    )
    with_next_purge = with_preceding_aggregates(
        events,
        ["query"],
        [F.desc("at")],
        purged_at=(F.min, F.expr("IF(at.is_purge, at, NULL)")),
    )
    matches = with_next_purge.where("NOT at.is_purge AND purged_at IS NOT NULL")
    return matches.groupBy(*ADDRESS_COLUMNS, "at").agg(
        F.min("purged_at").alias("purged_at")
    )


def _filter_purged_before_next_write(
    matches: DataFrame, writes: DataFrame
) -> DataFrame:
    """Keep the versions that were purged before the next write to their address."""
    with_previous_write = with_preceding_aggregates(
        writes, ADDRESS_COLUMNS, ["at"], previous=(F.max, F.col("at"))
    )
    intervals = with_previous_write.selectExpr(
        *ADDRESS_COLUMNS, "at AS ended_at", "previous", _STORED_AT
    )
    intervals = intervals.withColumn("at", F.coalesce("previous", "at"))
    purged = join_skewed(matches, intervals, [*ADDRESS_COLUMNS, "at"], "left").where(
        "ended_at IS NULL OR purged_at < ended_at"
    )
    return materialize(purged.select(*matches.columns))
