"""Count hits for a batch of searches. Hits are counted per distinct query, never per search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.options import explode_query_scopes, explode_doc_scopes
from sparkdocs.functions.text import distinct_terms
from sparkdocs.operators.matching import find_hits, plan_searches, parse_scope, words
from sparkdocs.operators.postings import Postings, build_postings
from sparkdocs.operators.snapshots import join_changes
from sparkdocs.plans.balance import join_skewed, ensure_parallelism
from sparkdocs.plans.ordered import with_preceding_aggregates
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.schemas import ADDRESS_COLUMNS

# 2**13 registers give HyperLogLog a standard error of about 1.1%; low cardinalities are nearly exact.
_SKETCH_BITS = 13


def count_hits(
    postings: Postings, searches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each search's ``total`` hits and ``total_kept``, the number that meet its minimum score."""
    zero_counts = searches.select(
        *keys, F.lit(0).alias("total"), F.lit(0).alias("total_kept")
    )
    return _sum_counts(
        _count_per_route(postings, searches, keys, []).union(zero_counts), keys
    )


def count_hits_by(
    postings: Postings,
    searches: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str],
) -> DataFrame:
    """Count hits like :func:`count_hits`, per non-empty group. ``group_by`` must be part of the postings key."""
    return _sum_counts(
        _count_per_route(postings, searches, keys, group_by), [*keys, *group_by]
    )


def estimate_hits(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each search's ``term_count`` and an ``estimate`` of the in-scope documents matching any term.

    Documents are aggregated into one HyperLogLog sketch (Flajolet et al., 2007) per term, index and
    type. Each search merges its sketches, so its cost does not depend on how common its terms are.
    """
    searches = requests.select(
        "search_id", distinct_terms("q").alias("terms"), *parse_scope()
    )
    doc_terms = ensure_parallelism(docs).select(
        "doc_no",
        "index_name",
        "doc_type",
        F.explode(distinct_terms("text")).alias("term"),
    )
    sketches = (
        join_skewed(
            doc_terms,
            searches.select(F.explode("terms").alias("term")).distinct(),
            ["term"],
            "left_semi",
        )
        .select("*", explode_doc_scopes())
        .groupBy("term", "scope", "doc_type")
        .agg(F.hll_sketch_agg("doc_no", _SKETCH_BITS).alias("sketch"))
    )
    probes = searches.select(
        "search_id",
        "doc_types",
        F.explode("terms").alias("term"),
        explode_query_scopes(),
    )
    estimates = (
        join_skewed(probes, sketches, ["term", "scope"])
        .where("doc_types IS NULL OR array_contains(doc_types, doc_type)")
        .groupBy("search_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))
    )
    term_counts = searches.select(
        "search_id", F.size("terms").alias("term_count")
    ).distinct()
    return term_counts.join(estimates, "search_id", "left").fillna({"estimate": 0})


def count_as_of(stored: DataFrame, writes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each search's point-in-time ``total``, given the index and delete ``writes`` up to its ``sent_at``.

    The store is not rebuilt per search. Each document version is matched once per distinct query.
    A hit emits a +1 delta when the version becomes visible and -1 when it is superseded, and each
    search reads the running total at its own timestamp.
    """
    searches = requests.select(
        "search_id", "sent_at", *words(null_finds_all=True), *parse_scope()
    )
    postings = build_postings(
        _build_version_history(stored, writes), searches, key=("version",), scored=False
    )
    queries = plan_searches(postings, searches, share_common=True)
    deltas = (
        find_hits(postings, queries.probes)
        .where("shared_score IS NULL")
        .selectExpr(
            "query", "stack(2, version.since, 1, version.until, -1) AS (sent_at, step)"
        )
        .where("step = 1 OR sent_at IS NOT NULL")
        .groupBy("query", "sent_at")
        .agg(F.sum("step").alias("step"))
    )
    timeline = materialize(deltas.unionByName(queries.routes, allowMissingColumns=True))
    # Nulls sort first: stored versions precede all timestamps, and writes precede searches with the same timestamp.
    running_totals = with_preceding_aggregates(
        timeline, ["query"], ["sent_at", "search_id"], total=(F.sum, F.col("step"))
    )
    totals = running_totals.where("search_id IS NOT NULL").select("search_id", "total")
    return (
        totals.union(requests.select("search_id", F.lit(0)))
        .groupBy("search_id")
        .agg(F.sum("total").alias("total"))
    )


def _build_version_history(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return every text that was ever visible, with a ``version`` struct of ``number``, ``since`` and ``until``.

    A version is valid until the first write with a higher ``seq`` is sent. Unbounded endpoints are null.
    """
    unique_writes = writes.select(
        "seq", "sent_at", "op", *ADDRESS_COLUMNS, "doc.text"
    ).dropDuplicates(["seq"])
    written_versions = (
        with_preceding_aggregates(
            unique_writes,
            ADDRESS_COLUMNS,
            [F.desc("seq")],
            until=(F.min, F.col("sent_at")),
        )
        .where("op = 'index' AND (until IS NULL OR sent_at < until)")
        .selectExpr(
            "index_name",
            "doc_type",
            "text",
            "struct(seq AS number, sent_at AS since, until) AS version",
        )
    )
    first_writes = materialize(
        writes.groupBy(*ADDRESS_COLUMNS).agg(F.min("sent_at").alias("until"))
    )
    stored_versions = join_changes(stored, first_writes).selectExpr(
        "index_name",
        "doc_type",
        "text",
        "struct(doc_no AS number, CAST(NULL AS TIMESTAMP_NTZ) AS since, until)",
    )
    return written_versions.union(stored_versions)


def _count_per_route(
    postings: Postings,
    searches: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str],
) -> DataFrame:
    """Return partial counts to sum per search. A split search's own query excludes hits its shared query counts."""
    queries = plan_searches(postings, searches, share_common=True)
    counts = (
        find_hits(postings, queries.probes)
        .groupBy("query", *group_by)
        .agg(
            F.expr("count_if(shared_score IS NULL) AS total"),
            F.expr(
                "count_if(score >= min_score) - count_if(shared_score >= min_score) AS total_kept"
            ),
        )
    )
    return queries.per_search(counts).select(*keys, *group_by, "total", "total_kept")


def _sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("total").alias("total"), F.sum("total_kept").alias("total_kept")
    )
