"""Maintain a document store from a stream that may contain late and duplicate writes.

The base snapshot is never rewritten. The current store is that snapshot merged with a live table of the
modified addresses. Each function stores its tables and checkpoint under ``output_dir`` and resumes when
called with the same directory. A large snapshot is copied there once and clustered by address, so a
batch reads only the pages that may contain its addresses.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkdocs.operators import bulk
from sparkdocs.operators.snapshots import (
    FULL_DOCUMENT_FIELDS,
    select_index_or_delete,
    replace_documents,
    get_affected_documents,
    select_full_writes,
)
from sparkdocs.operators.write_log import normalize_writes, replay
from sparkdocs.operators.writes import get_first_creates, index_and_delete
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.ranking import get_latest_per_key
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.keyed import Lookup
from sparkdocs.sources.layout import clear_bucket_layout
from sparkdocs.sources.schemas import ADDRESS_COLUMNS
from sparkdocs.streaming.live_table import (
    LiveResult,
    LiveTable,
    append_to_table,
    build_batch_writer,
    keep_last,
    filter_new_records,
)
from sparkdocs.streaming.state import HighestVersionProcessor, deduplicate_arrow_batches


def stream_bulk_requests(
    requests: DataFrame, stored_docs: DataFrame, output_dir: str
) -> LiveResult:
    """Apply a stream of bulk requests to the store, keeping the latest item per address regardless of arrival order.

    Documents include ``last_request_id``, which is null if unmodified. Rejected requests and items are written
    to ``quarantine``.
    """
    spark = stored_docs.sparkSession
    base_docs = stored_docs.select(
        *ADDRESS_COLUMNS,
        *FULL_DOCUMENT_FIELDS,
        F.lit(None).cast("long").alias("request_id"),
    )
    item_schema = base_docs.selectExpr("*", "0 AS item_no", "'' AS op").schema
    latest_items = LiveTable(
        spark,
        f"{output_dir}/written",
        item_schema,
        keep_last(ADDRESS_COLUMNS, bulk.item_order()),
    )
    # Superseded items also count toward the document version, so log the metadata of every item.
    log_schema = latest_items.read().drop(*FULL_DOCUMENT_FIELDS).schema
    item_log = LiveTable(spark, f"{output_dir}/steps", log_schema)
    quarantine = LiveTable(
        spark,
        f"{output_dir}/quarantine",
        "request_id bigint, item_no int, reason string",
        DataFrame.distinct,
    )

    def process_batch(batch_no: int, batch: DataFrame) -> None:
        parsed = bulk.parse_calls(batch)
        quarantine.commit(batch_no, bulk.get_rejected_items(parsed))
        item_log.commit(batch_no, bulk.get_valid_items(parsed))
        latest_items.commit(batch_no, bulk.get_valid_items(parsed))

    def read_current() -> DataFrame:
        return _overlay_writes(
            base_docs, latest_items.read(), "op = 'index'"
        ).withColumnRenamed("request_id", "last_request_id")

    def build_snapshot() -> DataFrame:
        return index_and_delete(
            stored_docs,
            item_log.read().join(latest_items.read(), log_schema.names, "left"),
            bulk.item_order(),
        )

    tables = {"quarantine": quarantine.read, "stored_docs": build_snapshot}
    return LiveResult(
        build_batch_writer(requests, output_dir, process_batch), read_current, tables
    )


def stream_write_log(
    changes: DataFrame, stored_docs: DataFrame, output_dir: str
) -> LiveResult:
    """Apply a stream of index, create, update and delete requests to the store in ``seq`` order.

    Each batch saves the state of the addresses it writes, and the next batch usually resumes from that
    state. Retries are deduplicated first. A late write can change the outcome of every subsequent write, so
    its address is rolled back to the last state before it and only the history since then is replayed.
    """
    spark = stored_docs.sparkSession
    base_docs = clear_bucket_layout(stored_docs.drop("doc_no"))
    snapshot_lookup = Lookup.of(base_docs, ADDRESS_COLUMNS, f"{output_dir}/start")
    writes = normalize_writes(changes).drop("received_at", "percolate")
    history = LiveTable(
        spark, f"{output_dir}/history", writes.schema, keys=ADDRESS_COLUMNS
    )
    seen_seqs = LiveTable(spark, f"{output_dir}/seen", "seq bigint", sorted_by="seq")
    state_schema = base_docs.selectExpr(
        "*", "0L AS first_seq", "0L AS last_seq", "0L AS batch_no"
    ).schema
    states = LiveTable(
        spark, f"{output_dir}/states", state_schema, keys=ADDRESS_COLUMNS
    )

    def process_batch(batch_no: int, batch: DataFrame) -> None:
        new_writes = filter_new_records(batch, seen_seqs.rows_before(batch_no), "seq")
        seq_ranges = new_writes.groupBy(*ADDRESS_COLUMNS).agg(
            F.min("seq").alias("first_seq"), F.max("seq").alias("top_seq")
        )
        resume_points = _find_resume_points(
            seq_ranges, states.look_up(new_writes, batch_no)
        )
        restored_docs = (
            resume_points.where("state.doc_version IS NOT NULL")
            .select("state.*")
            .select(*base_docs.columns)
        )
        initial_docs = materialize(
            snapshot_lookup.at(resume_points.where("state IS NULL")).union(
                restored_docs
            )
        )
        rollback_points = resume_points.where("first_seq < known_seq").selectExpr(
            *ADDRESS_COLUMNS, "state.last_seq AS since"
        )
        previous_writes = history.look_up(rollback_points, batch_no)
        writes_to_replay = (
            join_skewed(previous_writes, rollback_points, ADDRESS_COLUMNS)
            .where("since IS NULL OR seq > since")
            .drop("since")
        )
        updated_docs = replay(
            initial_docs, new_writes.unionByName(materialize(writes_to_replay))
        ).snapshot
        last_seq = F.greatest("top_seq", "known_seq").alias("last_seq")
        state_metadata = resume_points.select(
            *ADDRESS_COLUMNS, "first_seq", last_seq, F.lit(batch_no).alias("batch_no")
        )
        history.commit(batch_no, new_writes)
        seen_seqs.commit(batch_no, new_writes)
        states.commit(
            batch_no, state_metadata.join(updated_docs, list(ADDRESS_COLUMNS), "left")
        )

    def read_latest_states() -> DataFrame:
        return get_latest_per_key(states.read(), ADDRESS_COLUMNS, "batch_no")

    def build_snapshot() -> DataFrame:
        is_deleted = F.expr("patch IS NOT NULL AND patch.doc_version IS NULL")
        return replace_documents(
            stored_docs, read_latest_states(), F.col("patch.doc_version"), is_deleted
        )

    def read_current() -> DataFrame:
        return _overlay_writes(
            base_docs, read_latest_states(), "doc_version IS NOT NULL"
        )

    return LiveResult(
        build_batch_writer(writes, output_dir, process_batch),
        read_current,
        {"stored_docs": build_snapshot},
    )


def stream_creates(
    changes: DataFrame, stored_docs: DataFrame, output_dir: str
) -> LiveResult:
    """Track new documents from a stream of creates.

    For each address not already in the store, keep the create with the lowest ``seq``, however late it arrives.
    """
    creates = changes.where("op = 'create'")
    schema = select_full_writes(creates, "create").schema
    created_docs = LiveTable(
        stored_docs.sparkSession,
        f"{output_dir}/created",
        schema,
        keep_last(ADDRESS_COLUMNS, F.bitwise_not("seq")),
    )
    existing_addresses = Lookup.of(
        stored_docs.select(*ADDRESS_COLUMNS), ADDRESS_COLUMNS, f"{output_dir}/start"
    )

    def process_batch(batch_no: int, batch: DataFrame) -> None:
        created_docs.commit(
            batch_no, get_first_creates(existing_addresses.at(batch), batch)
        )

    return LiveResult(
        build_batch_writer(creates, output_dir, process_batch), created_docs.read
    )


def stream_external_versions(
    changes: DataFrame, stored_docs: DataFrame, output_dir: str
) -> LiveResult:
    """Track the highest external version per written address: ``doc_version``, ``seq``, ``deleted`` and ``text``.

    Ties go to the stored document (null ``seq``), then to the lowest ``seq``. A delete leaves a versioned
    tombstone, so a late-arriving older write cannot restore the document.

    State is two numbers per address, encoding the version and ``seq``. A write that supersedes them is appended
    to the table ``versions`` in ``output_dir``. Batches read neither that table nor the store; the two are
    merged on read.
    """
    writes = (
        select_index_or_delete(changes)
        .where("version_type = 'external' AND doc_version IS NOT NULL")
        .withColumns(
            {
                "deleted": F.col("op") == "delete",
                "text": F.expr("IF(op = 'index', doc.text, NULL)"),
            }
        )
        .select(*ADDRESS_COLUMNS, "doc_version", "seq", "deleted", "text")
    )
    by_address = deduplicate_arrow_batches(
        writes, [("doc_version", "descending"), ("seq", "ascending")]
    ).groupBy(*ADDRESS_COLUMNS)
    accepted_writes = by_address.transformWithState(
        HighestVersionProcessor(), writes.schema.toNullable(), "Append", "None"
    )
    versions = append_to_table(accepted_writes, output_dir, "versions")

    def read_current() -> DataFrame:
        streamed_versions = versions.current()
        stored_versions = get_affected_documents(
            stored_docs, streamed_versions
        ).selectExpr(*ADDRESS_COLUMNS, "doc_version", "NULL", "false", "text")
        precedence = F.struct("doc_version", F.isnull("seq"), F.bitwise_not("seq"))
        return get_latest_per_key(
            streamed_versions.union(stored_versions), ADDRESS_COLUMNS, precedence
        )

    return replace(versions, current=read_current)


def _find_resume_points(seq_ranges: DataFrame, states: DataFrame) -> DataFrame:
    """Return each affected address with its ``known_seq`` and the latest ``state`` preceding all its new writes.

    A saved state becomes invalid once a later batch contains a write that precedes the state's ``last_seq``.
    """
    later_batches = (
        Window.partitionBy(*ADDRESS_COLUMNS)
        .orderBy(F.desc("batch_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    states = states.select(
        *ADDRESS_COLUMNS,
        F.struct("*").alias("state"),
        F.min("first_seq").over(later_batches).alias("next_seq"),
    )
    valid_state = F.expr("IF(state.last_seq < least(first_seq, next_seq), state, NULL)")
    candidates = seq_ranges.join(states, list(ADDRESS_COLUMNS), "left")
    candidates = candidates.withColumns(
        {"known": F.col("state.last_seq"), "state": valid_state}
    )
    resume_points = get_latest_per_key(
        candidates,
        ADDRESS_COLUMNS,
        F.coalesce("state.batch_no", F.lit(0)),
        F.max("known").alias("known_seq"),
    )
    return materialize(resume_points.drop("known", "next_seq"))


def _overlay_writes(
    base_docs: DataFrame, latest_writes: DataFrame, exists_condition: str
) -> DataFrame:
    unchanged_docs = base_docs.join(latest_writes, list(ADDRESS_COLUMNS), "left_anti")
    return unchanged_docs.unionByName(
        latest_writes.where(exists_condition).select(*base_docs.columns)
    )
