"""Jobs for ranked search, hit counts and score explanation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdocs.functions import languages
from sparkdocs.functions.options import first_page_bounds, page_bounds
from sparkdocs.functions.scoring import score_desc
from sparkdocs.functions.text import ANALYZERS
from sparkdocs.jobs.run import JobRun
from sparkdocs.operators import (
    catalog,
    compound,
    counts,
    explain,
    field_search,
    paging,
    search,
    snapshots,
    writes,
)
from sparkdocs.operators.facets import build_dashboard_facets, summarise_hits
from sparkdocs.operators.matching import parse_scope, words
from sparkdocs.operators.postings import Postings, build_postings, build_posting_rows
from sparkdocs.operators.substrings import search_substrings
from sparkdocs.plans.balance import ensure_parallelism
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.multi_search_text import parse_multi_search
from sparkdocs.sources.schemas import ADDRESS_COLUMNS

_ITEM_KEY = ("request_id", "item_no")


def search_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    postings_dir: str = "",
) -> DataFrame:
    """Run every logged search against the store and write its requested page of hits, ranked by score.

    If ``postings_dir`` is set, the first run on a snapshot persists its postings there for later runs to reuse.
    """
    run = JobRun("search_batch", spark, input_dir, output_dir)
    docs = run.table("stored_docs")
    searches = search.read_searches(run.table("search_requests"))
    pages = search.search_postings(
        _load_or_build_postings(run, docs, searches, postings_dir),
        searches,
        ["search_id"],
    )
    hits = pages.select("search_id", "hit_rank", "score", "doc_no")
    return run.write(
        "hits", search.fetch(hits, docs, [*ADDRESS_COLUMNS, "doc_version", "title"])
    )


def sorted_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run text searches sorted by field values instead of score, and write the requested page of each."""
    run = JobRun("sorted_search", spark, input_dir, output_dir)
    docs = run.table("stored_docs")
    pages = paging.get_sorted_hits(docs, run.query_requests("sorted"))
    return run.write(
        "hits", search.fetch(pages, docs, [*ADDRESS_COLUMNS, *paging.SORT_FIELDS])
    )


def multi_field_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank documents across each request's search fields, and write the hits with the requested output fields."""
    run = JobRun("multi_field_search", spark, input_dir, output_dir)
    return run.write(
        "hits",
        field_search.search_fields(
            run.table("stored_docs"), run.query_requests("fields")
        ),
    )


def unspaced_text_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every logged search with substring matching, to find terms in unsegmented text and compound words."""
    run = JobRun("unspaced_text_search", spark, input_dir, output_dir)
    searches = run.table("search_requests").select(
        "search_id", *words(), *parse_scope()
    )
    return run.write(
        "hits", search_substrings(run.table("stored_docs"), searches, ["search_id"])
    )


def search_facets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, size: int = 10
) -> DataFrame:
    """Compute facets over all hits of each logged search: top tags and authors and monthly counts, with mean views."""
    run = JobRun("search_facets", spark, input_dir, output_dir, size)
    searches = run.table("search_requests").select(
        "search_id", *words(null_finds_all=True), *parse_scope()
    )
    buckets = summarise_hits(
        run.table("stored_docs"),
        searches,
        ["search_id"],
        build_dashboard_facets(size),
        "view_count",
    )
    return run.write("buckets", buckets.withColumnRenamed("mean", "mean_views"))


def alias_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search and count through aliases and index patterns, and report requests for closed or missing indices."""
    run = JobRun("alias_search", spark, input_dir, output_dir)
    docs = run.table("stored_docs")
    searches, failed_requests = catalog.resolve_searches(
        run.table("index_catalog"), run.query_requests("alias")
    )
    run.write("failed", failed_requests)
    postings = build_postings(docs, searches)
    totals = run.write(
        "totals",
        counts.count_hits(postings, searches, ["request_id"]).drop("total_kept"),
    )
    pages = search.search_postings(
        postings, searches.select("*", *first_page_bounds()), ["request_id"]
    )
    hits = search.fetch(pages, docs, ADDRESS_COLUMNS).join(totals, "request_id")
    return run.write(
        "hits",
        hits.select(
            "request_id", "hit_rank", "doc_no", *ADDRESS_COLUMNS, "score", "total"
        ),
    )


def search_ranked(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    text: str = "License with REST, avec license",
) -> DataFrame:
    """Run one search against the text corpus, and return the top ten documents and the total hit count."""
    run = JobRun("search_ranked", spark, input_dir, output_dir, text)
    return run.answer("hits", search.search(run.table("documents"), text, key="doc_id"))


def search_long_queries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Use whole passages as queries, and return the top ten documents in the text corpus for each."""
    run = JobRun("search_long_queries", spark, input_dir, output_dir)
    passages = run.table("benchmark").select(
        "item_id", *words("text", F.lit("OR")), *first_page_bounds()
    )
    return run.answer(
        "hits",
        search.search_many(run.table("documents"), passages, ["item_id"], ["doc_id"]),
    )


def language_analyzer_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search the documents in each passage's language, using stemming so that inflected forms match."""
    run = JobRun("language_analyzer_search", spark, input_dir, output_dir)
    docs = run.table("documents").withColumn(
        "lang", languages.resolve_language("text", "lang")
    )
    stems = languages.language_terms("text", "lang")
    passages = (
        run.table("benchmark")
        .withColumn("lang", languages.detect_language("text"))
        .withColumns({"terms": F.array_distinct(stems), "require_all": F.lit(False)})
        .select("item_id", "lang", "terms", "require_all", *first_page_bounds())
    )
    return run.answer(
        "hits",
        search.search_many(docs, passages, ["item_id", "lang"], ["doc_id"], stems),
    )


def search_index_boost(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the saved match searches on all indices, multiplying each hit's score by its index boost."""
    run = JobRun("search_index_boost", spark, input_dir, output_dir)
    return run.answer(
        "hits",
        search.search_with_boosts(
            run.table("stored_docs"), run.saved_searches("match")
        ),
    )


def search_after_writes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the logged index and delete requests, write the updated snapshot, and run all searches against it."""
    run = JobRun("search_after_writes", spark, input_dir, output_dir)
    searches = run.table("search_requests").select(
        "search_id", *words(), *parse_scope(), *first_page_bounds()
    )
    changes = snapshots.select_full_writes(run.table("doc_changes"), "index", "delete")
    updated_docs = run.write(
        "stored_docs", writes.index_and_delete(run.table("stored_docs"), changes, "seq")
    )
    return run.answer(
        "hits",
        search.search_many(updated_docs, searches, ["search_id"], ADDRESS_COLUMNS),
    )


def scroll_search_hits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Export all hits of each saved match search, paginated in relevance order and partitioned by search."""
    run = JobRun("scroll_search_hits", spark, input_dir, output_dir, page_size)
    hits = search.all_hits(run.table("stored_docs"), run.saved_searches("match"))
    pages = paging.paginate(
        hits, [score_desc(), "doc_no"], page_size, keys=["saved_id"]
    )
    columns = ["saved_id", "hit_rank", "page_no", "doc_no", "score"]
    return run.write("pages", pages.select(*columns), partition_by="saved_id").select(
        *columns
    )


def score_percentiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute approximate score percentiles for each saved match search, to help choose a minimum score."""
    run = JobRun("score_percentiles", spark, input_dir, output_dir)
    return run.answer(
        "percentiles",
        search.score_spread(run.table("stored_docs"), run.saved_searches("match")),
    )


def explain_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    field: str = "text",
    analyzer: str = "standard",
) -> DataFrame:
    """Report whether each rated document matches its search, with a per-term score breakdown."""
    run = JobRun("explain_scores", spark, input_dir, output_dir, field, analyzer)
    tables = map(run.table, ("stored_docs", "search_requests", "hit_ratings"))
    return run.answer(
        "explanations", explain.explain(*tables, field, ANALYZERS[analyzer])
    )


def explain_hits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    field: str = "text",
    analyzer: str = "standard",
) -> DataFrame:
    """Write each logged search's page of hits, with a per-term score breakdown."""
    run = JobRun("explain_hits", spark, input_dir, output_dir, field, analyzer)
    tables = map(run.table, ("stored_docs", "search_requests"))
    return run.write("hits", explain.explain_pages(*tables, field, ANALYZERS[analyzer]))


def multi_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw multi-search requests, quarantine invalid searches, and write the hits of the valid ones."""
    run = JobRun("multi_search", spark, input_dir, output_dir)
    items = _load_multi_search_items(run)
    run.write(
        "quarantine", items.where("reason IS NOT NULL").select(*_ITEM_KEY, "reason")
    )
    searches = items.where("reason IS NULL").select(
        *_ITEM_KEY, *words(), *parse_scope(), *page_bounds(F.lit(0), "size")
    )
    return run.write(
        "hits", search.search_many(run.table("stored_docs"), searches, _ITEM_KEY)
    )


def multi_search_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run raw multi-search requests in count mode, and write each search's hit count or failure status."""
    run = JobRun("multi_search_counts", spark, input_dir, output_dir)
    items = _load_multi_search_items(run)
    searches = items.where("reason IS NULL").select(
        *_ITEM_KEY, *words(), *parse_scope()
    )
    totals = counts.count_hits(
        build_postings(run.table("stored_docs"), searches, scored=False),
        searches,
        _ITEM_KEY,
    )
    failures = items.where("reason IS NOT NULL").selectExpr(
        *_ITEM_KEY, "'invalid'", "NULL"
    )
    return run.write(
        "replies",
        totals.selectExpr(*_ITEM_KEY, "'ok' AS status", "total").union(failures),
    )


def full_query_language_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the hits of saved and multi-search queries with fuzzy, proximity, boosted and grouped clauses."""
    run = JobRun("full_query_language_search", spark, input_dir, output_dir)
    request_columns = ["indices", "doc_types", "size", "definition"]
    saved_requests = compound.saved_searches_to_requests(
        run.saved_searches("syntax", "json")
    )
    requests = (
        _load_multi_search_items(run)
        .selectExpr("'multi_search' AS origin", *_ITEM_KEY, *request_columns)
        .union(saved_requests.selectExpr("'saved'", "saved_id", "1", *request_columns))
    )
    hits, parse_failures = compound.search_definitions(
        run.table("stored_docs"), requests, ["origin", *_ITEM_KEY]
    )
    run.write("unreadable", parse_failures)
    return run.answer("hits", hits)


def count_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    postings_dir: str = "",
) -> DataFrame:
    """Write the hit count of each logged search, with and without its minimum score filter.

    ``postings_dir`` works as in :func:`search_batch`, and the two jobs can share it.
    """
    run = JobRun("count_matches", spark, input_dir, output_dir)
    searches = search.read_searches(run.table("search_requests")).drop("skip", "depth")
    postings = _load_or_build_postings(
        run, run.table("stored_docs"), searches, postings_dir
    )
    return run.write("counts", counts.count_hits(postings, searches, ["search_id"]))


def count_by_index_type(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the hits of each logged search by index and document type."""
    run = JobRun("count_by_index_type", spark, input_dir, output_dir)
    group_by = ["index_name", "doc_type"]
    searches = run.table("search_requests").select(
        "search_id", *words(null_finds_all=True), *parse_scope()
    )
    postings = build_postings(
        run.table("stored_docs"), searches, key=["doc_no", *group_by], scored=False
    )
    return run.answer(
        "counts",
        counts.count_hits_by(postings, searches, ["search_id"], group_by).drop(
            "total_kept"
        ),
    )


def count_estimate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Use sketches to estimate how many documents contain any term of each logged search."""
    run = JobRun("count_estimate", spark, input_dir, output_dir)
    return run.answer(
        "estimates",
        counts.estimate_hits(run.table("stored_docs"), run.table("search_requests")),
    )


def count_as_of_request(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the point-in-time hit count of each logged search, as of when it was sent."""
    run = JobRun("count_as_of_request", spark, input_dir, output_dir)
    changes = snapshots.select_index_or_delete(run.table("doc_changes"))
    return run.answer(
        "counts",
        counts.count_as_of(
            run.table("stored_docs"), changes, run.table("search_requests")
        ),
    )


def _load_or_build_postings(
    run: JobRun, docs: DataFrame, searches: DataFrame, postings_dir: str
) -> Postings:
    if not postings_dir:
        return build_postings(docs, searches)
    postings_run = JobRun("postings", run.spark, run.input_dir, postings_dir)
    return Postings.of(
        postings_run.write(
            "postings", build_posting_rows(postings_run.table("stored_docs"))
        )
    ).narrowed_to(searches)


def _load_multi_search_items(run: JobRun) -> DataFrame:
    return materialize(
        parse_multi_search(
            ensure_parallelism(run.table("multi_search_requests").distinct())
        )
    )
