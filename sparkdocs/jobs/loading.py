"""Ingestion and export jobs: bulk requests, the message front end, backups, reindexing and snapshot diffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdocs.jobs.run import JobRun
from sparkdocs.operators import bulk, copies, messages, nesting
from sparkdocs.plans.balance import ensure_parallelism
from sparkdocs.sources.bulk_text import (
    format_bulk_lines,
    pack_bulk_requests,
    assign_address_positions,
    read_dump,
    unpack_bulk_requests,
)
from sparkdocs.sources.layout import PARTITION_COLUMNS, Layout
from sparkdocs.sources.schemas import ADDRESS_COLUMNS, SCHEMAS


def bulk_validate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw bulk requests: write valid items as changes, quarantine the rest and summarise each request."""
    run = JobRun("bulk_validate", spark, input_dir, output_dir)
    parsed = _validate_bulk_requests(run)
    run.write("changes", bulk.get_valid_items(parsed))
    return run.answer("calls", bulk.summarise_calls(parsed))


def bulk_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw bulk requests into a new snapshot of the store, quarantining rejected items."""
    run = JobRun("bulk_load", spark, input_dir, output_dir)
    snapshot = run.write(
        "stored_docs",
        bulk.apply_items(run.table("stored_docs"), _validate_bulk_requests(run)),
    )
    return snapshot.select(*ADDRESS_COLUMNS, "doc_version", "author", "title", "text")


def bulk_item_replies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a response for each bulk request item with the result of applying it to the store."""
    run = JobRun("bulk_item_replies", spark, input_dir, output_dir)
    return run.write(
        "replies",
        bulk.get_item_results(run.table("stored_docs"), _validate_bulk_requests(run)),
    )


def index_joined_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    docs_per_request: int = 500,
) -> DataFrame:
    """Denormalize orders, customers and line items into one nested document per order, batched into bulk requests.

    The requests are written to ``bulk_requests``, the input of ``bulk_load``, and read back to produce the result.
    Line items with no matching order are written to ``quarantine``.
    """
    run = JobRun("index_joined_tables", spark, input_dir, output_dir, docs_per_request)
    orders, orphaned_lines = nesting.build_order_documents(
        *map(run.table, ("orders", "lineitem", "customer", "nation", "part"))
    )
    run.write("quarantine", orphaned_lines)
    address_exprs = (
        "'orders' AS index_name",
        "'order' AS doc_type",
        "string(order_key) AS doc_id",
    )
    positions = assign_address_positions(orders.selectExpr("order_key", *address_exprs))
    # The nested orders are already partitioned by the join key, so only the positions are shuffled.
    docs = orders.join(positions, "order_key")
    requests = run.write(
        "bulk_requests", pack_bulk_requests(docs, docs_per_request, is_placed=True)
    )
    unpacked_docs = unpack_bulk_requests(
        ensure_parallelism(requests), docs.schema["source"].dataType
    )
    return unpacked_docs.selectExpr(
        *ADDRESS_COLUMNS, "request_id AS call_no", "source.*"
    )


def message_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the messages table from the front end's POST and DELETE requests, quarantining malformed requests."""
    run = JobRun("message_store", spark, input_dir, output_dir)
    requests = run.table("message_requests")
    run.write("quarantine", messages.find_malformed_requests(requests))
    return run.write("messages", messages.get_final_messages(requests))


def message_replies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a response for each front-end GET request, using the message state as of that request."""
    run = JobRun("message_replies", spark, input_dir, output_dir)
    return run.write(
        "replies", messages.build_read_responses(run.table("message_requests"))
    )


def dump_and_restore(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the whole store as bulk text files, and restore it from those files alone."""
    run = JobRun("dump_and_restore", spark, input_dir, output_dir)
    dump = run.write_text("dump", format_bulk_lines(run.table("stored_docs")))
    restored = run.write("stored_docs", read_dump(spark, dump, SCHEMAS["stored_docs"]))
    metadata_columns = ["parent_id", "routing", "doc_version", "ts", "ttl_ms"]
    source_columns = [
        "author",
        "title",
        "text",
        F.array_size("tags").alias("tag_count"),
        "view_count",
    ]
    return restored.select(
        *ADDRESS_COLUMNS,
        *metadata_columns,
        *source_columns,
        "place.city",
        "place.geo.lat",
        "place.geo.lon",
        "attrs"
    )


def lay_out_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    partition_by: tuple[str, ...] = PARTITION_COLUMNS,
) -> DataFrame:
    """Copy the store, partitioned by index and type for pruning and bucketed by id so merges do not shuffle it."""
    run = JobRun("lay_out_store", spark, input_dir, output_dir, partition_by)
    stored_docs = run.table("stored_docs")
    snapshot = run.write_laid_out(
        stored_docs, Layout.suiting(stored_docs, partition_by)
    )
    return snapshot.select("doc_no", *ADDRESS_COLUMNS, "doc_version", "title", "text")


def reindex_alias(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    alias: str = "articles",
    target: str = "articles-v3",
) -> DataFrame:
    """Reindex all documents behind an alias into one index, resolving id conflicts by version.

    The candidate documents are first checkpointed as ``view``. A resumed run reads that
    checkpoint, even if the store or the alias has since changed.
    """
    run = JobRun("reindex_alias", spark, input_dir, output_dir, alias, target)
    catalog = run.live_table("index_catalog")
    stored_docs = run.live_table("stored_docs")
    candidates = copies.get_reindex_candidates(catalog, stored_docs, alias, target)
    reindexed = run.write(
        "target_index",
        copies.resolve_reindex_conflicts(run.write("view", candidates), target),
    )
    return reindexed.select(
        "doc_type", "doc_id", "from_index", "doc_version", "title", "text", "candidates"
    )


def snapshot_diff(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write, as bulk text, the minimal set of actions that syncs a replica of the store with the logged writes."""
    run = JobRun("snapshot_diff", spark, input_dir, output_dir)
    differences = run.write(
        "differences",
        copies.diff_documents(run.table("stored_docs"), run.table("doc_changes")),
    )
    run.write_text(
        "actions",
        format_bulk_lines(differences, delete=F.col("change_kind") == "removed"),
    )
    return differences.select(*ADDRESS_COLUMNS, "change_kind", "changed_fields")


def _validate_bulk_requests(run: JobRun) -> DataFrame:
    parsed = bulk.parse_calls(run.table("bulk_requests"))
    run.write("quarantine", bulk.get_rejected_items(parsed))
    return parsed
