"""Apply write log operations to the document store.

Jobs never modify their input. The new snapshot is written to the ``stored_docs`` table in the output
directory, and rejected changes are written to ``refused`` with the rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdocs.functions.times import expiry_time
from sparkdocs.jobs.run import JobRun
from sparkdocs.operators import (
    catalog,
    deletes,
    hierarchy,
    json_merge,
    purges,
    scripts,
    updates,
    write_log,
    writes,
)
from sparkdocs.operators.snapshots import ApplyResult
from sparkdocs.sources.schemas import ADDRESS_COLUMNS


def upsert_docs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert full documents by id."""
    run = JobRun("upsert_docs", spark, input_dir, output_dir)
    snapshot = run.write("stored_docs", writes.upsert(*_load_store_and_changes(run)))
    return snapshot.select(
        *ADDRESS_COLUMNS,
        "parent_id",
        "doc_version",
        "author",
        "title",
        "text",
        "view_count"
    )


def create_docs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert documents whose id does not exist yet, and count rejected creates per document key."""
    run = JobRun("create_docs", spark, input_dir, output_dir)
    result, accepted = writes.create(*_load_store_and_changes(run))
    snapshot, rejected = _publish(run, result)
    return (
        snapshot.select(*ADDRESS_COLUMNS, "doc_version", "title", "text")
        .join(
            accepted.selectExpr(*ADDRESS_COLUMNS, "seq AS created_seq"),
            list(ADDRESS_COLUMNS),
            "left",
        )
        .join(
            rejected.groupBy(*ADDRESS_COLUMNS).agg(F.count("*").alias("refused_count")),
            list(ADDRESS_COLUMNS),
            "left",
        )
        .fillna({"refused_count": 0})
    )


def assign_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign deterministic ids to documents submitted without one, and write them deduplicated."""
    run = JobRun("assign_ids", spark, input_dir, output_dir)
    ids, documents = writes.assign_content_ids(run.table("doc_changes"))
    run.write("new_docs", documents)
    return run.answer("ids", ids)


def update_partial(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply partial updates to stored documents, distinguishing omitted fields from explicit nulls."""
    run = JobRun("update_partial", spark, input_dir, output_dir)
    snapshot = _publish(
        run, updates.update_fields(*_load_store_and_changes(run))
    ).snapshot
    return snapshot.select(
        "doc_no", "doc_version", "author", "title", "text", "view_count", "attrs"
    )


def update_json_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge partial JSON into the schemaless attributes of stored documents, and return the leaf values."""
    run = JobRun("update_json_merge", spark, input_dir, output_dir)
    result, nodes = json_merge.merge_attrs(*_load_store_and_changes(run))
    _publish(run, result)
    return run.answer("values", json_merge.extract_leaf_values(nodes))


def update_script(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update view counts by applying each document's scripts in order."""
    run = JobRun("update_script", spark, input_dir, output_dir)
    stored, changes = _load_store_and_changes(run)
    snapshot = _publish(run, updates.update_counters(stored, changes)).snapshot
    return snapshot.join(
        stored.selectExpr("doc_no", "doc_version AS old_version"), "doc_no"
    ).selectExpr(
        "doc_no",
        "doc_version - old_version AS scripts_run",
        "doc_version",
        "view_count",
    )


def free_script_update(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run user-defined scripts that compute fields with Spark SQL expressions or delete the document."""
    run = JobRun("free_script_update", spark, input_dir, output_dir)
    snapshot = _publish(
        run, scripts.run_scripts(*_load_store_and_changes(run))
    ).snapshot
    fields = [
        "author",
        "title",
        "text",
        F.to_json("tags").alias("tags"),
        "view_count",
        "attrs",
    ]
    return snapshot.select("doc_no", *ADDRESS_COLUMNS, "doc_version", *fields)


def update_by_query(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the tags of all matching registered queries to each document."""
    run = JobRun("update_by_query", spark, input_dir, output_dir)
    tagged, added_tags = updates.add_query_tags(
        run.table("stored_docs"), run.table("registered_queries")
    )
    updated = run.write("stored_docs", tagged).join(added_tags, "doc_no", "left")
    return updated.selectExpr(
        "doc_no",
        "concat_ws(',', added_tags) AS added_tags",
        "coalesce(array_size(tags), 0) AS tag_count",
        "doc_version",
    )


def delete_by_id(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete documents by id, subject to parent and version checks."""
    run = JobRun("delete_by_id", spark, input_dir, output_dir)
    snapshot = _publish(
        run, deletes.delete_by_address(*_load_store_and_changes(run))
    ).snapshot
    return snapshot.select("doc_no", *ADDRESS_COLUMNS, "doc_version")


def delete_by_query(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete documents matching any saved purge query, and report the deleted count per index."""
    run = JobRun("delete_by_query", spark, input_dir, output_dir)
    remaining, purged = deletes.purge(
        run.table("stored_docs"), run.saved_searches("purge")
    )
    run.write(
        "deleted_counts",
        purged.groupBy("index_name").agg(F.count("*").alias("deleted_count")),
    )
    return run.write("stored_docs", remaining).select(
        "doc_no", *ADDRESS_COLUMNS, "doc_version"
    )


def purge_log_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay writes and purges in time order, report invalid purges, and return the final state per document key."""
    run = JobRun("purge_log_replay", spark, input_dir, output_dir)
    searches, invalid_purges = catalog.resolve_searches(
        run.table("index_catalog"), run.query_requests("purge")
    )
    run.write("void", invalid_purges)
    snapshot, outcomes = purges.replay_with_purges(
        *_load_store_and_changes(run), searches
    )
    return run.answer(
        "fates", purges.get_final_states(run.write("stored_docs", snapshot), outcomes)
    )


def cascade_delete(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete documents by id along with all their descendants, and return each deletion with its reason."""
    run = JobRun("cascade_delete", spark, input_dir, output_dir)
    stored, changes = _load_store_and_changes(run)
    removed = hierarchy.find_descendants(stored, changes.where("op = 'delete'"))
    run.write("stored_docs", deletes.delete_by_doc_no(stored, removed))
    return run.answer("removed", removed)


def expire_docs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: str = "2025-01-01 00:00:00",
) -> DataFrame:
    """Delete documents whose TTL has expired, and return the expiry time of each remaining document."""
    run = JobRun("expire_docs", spark, input_dir, output_dir, now)
    snapshot = run.write(
        "stored_docs", deletes.delete_expired(run.table("stored_docs"), now)
    )
    return snapshot.select(
        "doc_no",
        *ADDRESS_COLUMNS,
        expiry_time(F.col("ts"), F.col("ttl_ms")).alias("expires_at")
    )


def version_match(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply optimistic concurrency control: accept a write only if it specifies the document's current version."""
    run = JobRun("version_match", spark, input_dir, output_dir)
    result, outcomes = write_log.replace_if_version_matches(
        *_load_store_and_changes(run)
    )
    _publish(run, result)
    return run.answer("outcomes", outcomes)


def version_external(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply external versioning: accept a write only if its version is newer than the current one."""
    run = JobRun("version_external", spark, input_dir, output_dir)
    result, outcomes = write_log.replace_if_version_newer(*_load_store_and_changes(run))
    _publish(run, result)
    return run.answer("outcomes", outcomes)


def write_log_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the full log of index, create, update and delete requests against the store."""
    run = JobRun("write_log_replay", spark, input_dir, output_dir)
    stored, changes = _load_store_and_changes(run)
    snapshot = _publish(
        run, write_log.replay(stored, write_log.normalize_writes(changes))
    ).snapshot
    return snapshot.select(
        *ADDRESS_COLUMNS,
        "doc_version",
        "author",
        "title",
        "text",
        "view_count",
        "attrs"
    )


def write_log_replies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a response for every logged write, with its outcome and the resulting version."""
    run = JobRun("write_log_replies", spark, input_dir, output_dir)
    stored, changes = _load_store_and_changes(run)
    responses = write_log.compute_write_results(
        stored, write_log.normalize_writes(changes)
    )
    return run.write(
        "replies", responses.withColumnRenamed("version_after", "doc_version")
    )


def _load_store_and_changes(run: JobRun) -> tuple[DataFrame, DataFrame]:
    return run.table("stored_docs"), run.table("doc_changes")


def _publish(run: JobRun, result: ApplyResult) -> ApplyResult:
    """Write the rejected changes and the snapshot. The snapshot goes last so that it marks job completion."""
    rejected = run.write("refused", result.refused)
    return ApplyResult(run.write("stored_docs", result.snapshot), rejected)
