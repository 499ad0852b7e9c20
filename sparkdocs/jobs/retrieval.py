"""Retrieval jobs: key lookups, index scans and sorted pagination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdocs.jobs.run import JobRun
from sparkdocs.operators import catalog, hierarchy, lookup, paging, projection
from sparkdocs.sources.collections import find_collections, read_collections

SOURCE_PATHS = (
    "author",
    "title",
    "text",
    "view_count",
    "place.city",
    "place.geo.lat",
    "place.geo.lon",
)

# Number of exported pages per output partition, so that reading one page opens only a few files.
PAGES_PER_VOLUME = 10_000


def multi_get(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    resolve_aliases: bool = False,
) -> DataFrame:
    """Fetch the document for each requested key and write a response indicating whether it was found."""
    run = JobRun("multi_get", spark, input_dir, output_dir, resolve_aliases)
    requests = _load_requested_keys(run, resolve_aliases)
    return run.write(
        "replies", lookup.get_documents(run.table("stored_docs"), requests)
    )


def exists_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    resolve_aliases: bool = False,
) -> DataFrame:
    """Check whether a document exists for each requested key."""
    run = JobRun("exists_batch", spark, input_dir, output_dir, resolve_aliases)
    requests = _load_requested_keys(run, resolve_aliases)
    return run.answer("replies", lookup.exists(run.table("stored_docs"), requests))


def get_source(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    resolve_aliases: bool = False,
) -> DataFrame:
    """Fetch only the source fields of requested documents, filtered by each request's include and exclude lists."""
    run = JobRun("get_source", spark, input_dir, output_dir, resolve_aliases)
    requests = _load_requested_keys(run, resolve_aliases)
    return run.answer(
        "sources", lookup.get_sources(run.table("stored_docs"), requests, SOURCE_PATHS)
    )


def source_filter(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    include: tuple[str, ...] = ("author", "title", "place", "colour"),
    exclude: tuple[str, ...] = ("author", "place.geo.lon"),
) -> DataFrame:
    """Project every stored document to the fields in ``include`` minus ``exclude``, preserving nested structure."""
    run = JobRun("source_filter", spark, input_dir, output_dir, include, exclude)
    return run.answer(
        "sources", projection.filter_source(run.table("stored_docs"), include, exclude)
    )


def scan_indices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the documents selected by each saved list of indices, aliases and patterns, and report failures."""
    run = JobRun("scan_indices", spark, input_dir, output_dir)
    saved_scans = run.saved_searches("scan")
    resolved_indices, failed = catalog.resolve_indices(
        run.table("index_catalog"), saved_scans
    )
    run.write("failed", failed)
    scanned = catalog.scan_selected(
        run.table("stored_docs"), saved_scans, resolved_indices
    )
    return run.answer(
        "scanned",
        scanned.select("saved_id", "doc_no", "index_name", "doc_type", "doc_id"),
    )


def scan_collections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    names: tuple[str, ...] = ("documents", "pages", "conversations", "retired"),
    doc_types: tuple[str, ...] = (),
    ignore_missing: bool = True,
) -> DataFrame:
    """Union collections with different schemas into one document table and report missing collections."""
    run = JobRun("scan_collections", spark, input_dir, output_dir, names, doc_types)
    existing, missing = find_collections(spark, run.input_dir, names, ignore_missing)
    for name in existing:
        run.depend_on(name)
    missing_name_column = F.explode(F.lit(missing).cast("array<string>")).alias(
        "index_name"
    )
    run.write("missing", spark.range(1, numPartitions=1).select(missing_name_column))
    return run.answer(
        "scanned", read_collections(spark, run.input_dir, existing, doc_types)
    )


def sort_page(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one page of documents for each saved sort order and offset."""
    run = JobRun("sort_page", spark, input_dir, output_dir)
    return run.answer(
        "pages",
        paging.get_sorted_pages(run.table("stored_docs"), run.saved_searches("sort")),
    )


def scroll_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    page_size: int = 250,
) -> DataFrame:
    """Export the whole store, newest first, in fixed-size pages.

    The sorted store is first checkpointed as ``view``. A resumed export paginates that
    checkpoint, even if the store has since changed.
    """
    run = JobRun("scroll_export", spark, input_dir, output_dir, page_size)
    sort_keys = [F.desc_nulls_last("ts"), "doc_no"]
    pages = paging.paginate(
        run.live_table("stored_docs"),
        sort_keys,
        page_size,
        keep=lambda df: run.write("view", df),
    )
    pages_with_volume = pages.drop("hit_rank").withColumn(
        "volume", F.expr(f"(page_no - 1) DIV {PAGES_PER_VOLUME} + 1")
    )
    exported = run.write(
        "pages",
        pages_with_volume.sortWithinPartitions("volume", "page_no", "page_pos"),
        partition_by="volume",
    )
    return exported.select("doc_no", "index_name", "ts", "page_no", "page_pos")


def thread_roots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Follow parent ids to each document's root, detecting orphans and cycles."""
    run = JobRun("thread_roots", spark, input_dir, output_dir)
    return run.answer("roots", hierarchy.find_roots(run.table("stored_docs")))


def _load_requested_keys(run: JobRun, resolve_aliases: bool) -> DataFrame:
    requests = run.table("get_requests")
    return (
        lookup.through_aliases(requests, run.table("index_catalog"))
        if resolve_aliases
        else requests
    )
