"""Unranked matching jobs: run saved searches on the store and percolate documents against registered queries."""

from pyspark.sql import DataFrame, SparkSession

from sparkdocs.jobs.run import JobRun
from sparkdocs.operators import (
    fields,
    filters,
    hierarchy,
    open_fields,
    patterns,
    percolate,
    snapshots,
    write_log,
)
from sparkdocs.operators.query_strings import match_query_strings


def match_fields(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find documents containing any or all terms of each saved match query, using its field and analyzer."""
    run = JobRun("match_fields", spark, input_dir, output_dir)
    return run.answer(
        "matches",
        fields.match_in_fields(run.table("stored_docs"), run.saved_searches("match")),
    )


def prefix_match(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the documents in which a field, or one of its terms, starts with each saved prefix."""
    run = JobRun("prefix_match", spark, input_dir, output_dir)
    return run.answer(
        "matches",
        patterns.match_prefixes(run.table("stored_docs"), run.saved_searches("prefix")),
    )


def wildcard_match(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the documents in which a field, or one of its terms, matches each saved wildcard pattern (* and ?)."""
    run = JobRun("wildcard_match", spark, input_dir, output_dir)
    return run.answer(
        "matches",
        patterns.match_wildcards(
            run.table("stored_docs"), run.saved_searches("wildcard")
        ),
    )


def query_string_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run saved query strings with +/- operators, fields, prefixes and phrases, and report invalid queries."""
    run = JobRun("query_string_search", spark, input_dir, output_dir)
    matches, invalid_queries = match_query_strings(
        run.table("stored_docs"), run.saved_searches("syntax")
    )
    run.write("unreadable", invalid_queries)
    return run.answer("matches", matches)


def json_query_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run saved JSON queries with nested text, value and range conditions, and report invalid queries."""
    run = JobRun("json_query_search", spark, input_dir, output_dir)
    matches, invalid_queries = filters.match_definitions(
        run.table("stored_docs"), run.saved_searches("json")
    )
    run.write("unreadable", invalid_queries)
    return run.answer("matches", matches)


def lenient_compare(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count matches for each saved numeric comparison on a dynamic field, skipping or failing on non-numeric values."""
    run = JobRun("lenient_compare", spark, input_dir, output_dir)
    return run.answer(
        "counts",
        open_fields.count_comparisons(
            run.table("stored_docs"), run.saved_searches("compare")
        ),
    )


def parents_by_child_match(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every logged search on child documents and return their parents, counting the matching children."""
    run = JobRun("parents_by_child_match", spark, input_dir, output_dir)
    return run.answer(
        "parents",
        hierarchy.find_parents_of_matches(
            run.table("stored_docs"), run.table("search_requests")
        ),
    )


def percolate_docs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the registered queries that match each stored document."""
    run = JobRun("percolate_docs", spark, input_dir, output_dir)
    return run.write(
        "matches",
        percolate.percolate(run.table("stored_docs"), run.table("registered_queries")),
    )


def percolate_on_write(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Percolate the document in each logged write against the registered queries that the write selects."""
    run = JobRun("percolate_on_write", spark, input_dir, output_dir)
    doc_writes = percolate.extract_document_writes(
        run.table("doc_changes").where("percolate IS NOT NULL")
    )
    return run.write(
        "matches",
        percolate.percolate_writes(doc_writes, run.table("registered_queries")),
    )


def percolate_on_update(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Percolate the full document after each accepted update against the registered queries that the update selects."""
    run = JobRun("percolate_on_update", spark, input_dir, output_dir)
    updated_docs = write_log.get_texts_after_updates(
        run.table("stored_docs"), write_log.normalize_writes(run.table("doc_changes"))
    )
    return run.write(
        "matches",
        percolate.percolate_writes(updated_docs, run.table("registered_queries")),
    )


def percolate_transitions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the documents that enter or leave each registered query's result set once the logged writes are applied."""
    run = JobRun("percolate_transitions", spark, input_dir, output_dir)
    latest_writes = snapshots.get_latest_writes(run.table("doc_changes"))
    transitions = percolate.find_match_transitions(
        run.table("stored_docs"), latest_writes, run.table("registered_queries")
    )
    return run.answer("transitions", transitions)
