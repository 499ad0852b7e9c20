"""Incremental jobs over append-only logs.

Each job reads its log as a file stream, processes all available data, and returns the current
result. Rerun it with the same output directory to resume where it stopped. To run continuously,
call ``start`` on the result of the corresponding function in :mod:`sparkdocs.streaming` instead.

After each run, the ``as-of-N`` subdirectory of the output directory holds the results after N micro-batches
as ordinary tables. Streams that maintain the store include a full ``stored_docs`` snapshot,
which any batch job can use as input; the others write ``result``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sparkdocs.jobs.run import JobRun
from sparkdocs.sources.schemas import ADDRESS_COLUMNS
from sparkdocs.streaming import alerts, lifetimes, monitoring, stores
from sparkdocs.streaming.live_table import LiveResult, count_completed_batches

FILES_PER_BATCH = 1_000


def bulk_load_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the store from a stream of raw bulk requests, handling retries and late arrivals."""
    run = JobRun("bulk_load_stream", spark, input_dir, output_dir)
    requests = run.stream("bulk_requests", files_per_batch)
    live_result = stores.stream_bulk_requests(
        requests, run.table("stored_docs"), run.stream_folder()
    )
    return _run_until_caught_up(run, live_result).select(
        *ADDRESS_COLUMNS, "title", "text", "last_request_id"
    )


def write_log_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply a stream of index, create, update and delete requests to the store, exactly once and in order."""
    run = JobRun("write_log_stream", spark, input_dir, output_dir)
    changes = run.stream("doc_changes", files_per_batch)
    live_result = stores.stream_write_log(
        changes, run.table("stored_docs"), run.stream_folder()
    )
    return _run_until_caught_up(run, live_result).select(
        *ADDRESS_COLUMNS, "doc_version", "title", "text", "view_count"
    )


def create_once_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate a stream of create requests, keeping the first for each document key not already stored."""
    run = JobRun("create_once_stream", spark, input_dir, output_dir)
    changes = run.stream("doc_changes", files_per_batch)
    live_result = stores.stream_creates(
        changes, run.table("stored_docs"), run.stream_folder()
    )
    return _run_until_caught_up(run, live_result).select(
        *ADDRESS_COLUMNS, "seq", "title", "text"
    )


def create_within_delay_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    delay_hours: int = 72,
    disorder_hours: int = 72,
) -> DataFrame:
    """Deduplicate create requests by document key within a time window, using bounded state."""
    run = JobRun(
        "create_within_delay_stream",
        spark,
        input_dir,
        output_dir,
        delay_hours,
        disorder_hours,
    )
    changes = run.stream("doc_changes", files_per_batch)
    dedup_window = timedelta(hours=delay_hours)
    max_lateness = timedelta(hours=disorder_hours)
    return _run_until_caught_up(
        run,
        lifetimes.stream_deduplicated_creates(
            changes, run.stream_folder(), dedup_window, max_lateness
        ),
    )


def version_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep the highest external version of each document from an out-of-order stream."""
    run = JobRun("version_stream", spark, input_dir, output_dir)
    changes = run.stream("doc_changes", files_per_batch)
    return _run_until_caught_up(
        run,
        stores.stream_external_versions(
            changes, run.table("stored_docs"), run.stream_folder()
        ),
    )


def expire_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Expire streamed documents when their TTL elapses in event time, unless a later write renews them."""
    run = JobRun("expire_stream", spark, input_dir, output_dir)
    return _run_until_caught_up(
        run,
        lifetimes.stream_expiry(
            run.stream("doc_changes", files_per_batch), run.stream_folder()
        ),
    )


def percolate_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert for each match between an incoming document and a registered query."""
    run = JobRun("percolate_stream", spark, input_dir, output_dir)
    changes = run.stream("doc_changes", files_per_batch)
    stream_dir = run.stream_folder()
    # Document frequencies identify rare terms. They are computed once, from the documents available on the first run.
    available_docs = run.live_table("doc_changes").select("index_name", "doc.text")
    doc_freqs = run.write(
        "doc_freqs", alerts.compute_index_doc_frequencies(available_docs)
    )
    return _run_until_caught_up(
        run,
        alerts.stream_alerts(
            changes, run.live_table("registered_queries"), doc_freqs, stream_dir
        ),
    )


def term_dictionary_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain per-index term statistics as documents are written and deleted."""
    run = JobRun("term_dictionary_stream", spark, input_dir, output_dir)
    changes = run.stream("doc_changes", files_per_batch)
    return _run_until_caught_up(
        run,
        monitoring.stream_term_dictionary(
            changes, run.table("stored_docs"), run.stream_folder()
        ),
    )


def search_stats_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count incoming searches and zero-hit searches per hour and stats tag."""
    run = JobRun("search_stats_stream", spark, input_dir, output_dir)
    requests = run.stream("search_requests", files_per_batch)
    return _run_until_caught_up(
        run,
        monitoring.stream_search_stats(
            requests, run.table("stored_docs"), run.stream_folder()
        ),
    )


def _run_until_caught_up(run: JobRun, live_result: LiveResult) -> DataFrame:
    result = live_result.catch_up()
    if run.is_durable:
        snapshot_dir = f"as-of-{count_completed_batches(run.spark, run.output_dir)}"
        readers = (
            live_result.tables
            if "stored_docs" in live_result.tables
            else {**live_result.tables, "result": live_result.current}
        )
        for name, read_fn in readers.items():
            run.write(f"{snapshot_dir}/{name}", read_fn())
    return result
