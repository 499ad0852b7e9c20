"""Reverse search: find the registered queries that each document matches.

A registered query applies to the documents in its own index. Queries with identical terms are evaluated
once, and an AND query is evaluated only against the documents that contain its rarest term.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.options import is_and_operator
from sparkdocs.functions.predicates import matches_glob
from sparkdocs.functions.text import distinct_terms, prefix_terms
from sparkdocs.operators.matching import Queries, find_hits, plan_searches
from sparkdocs.operators.postings import build_postings
from sparkdocs.operators.snapshots import get_affected_documents
from sparkdocs.plans.balance import join_skewed
from sparkdocs.sources.schemas import ADDRESS_COLUMNS


def percolate(
    docs: DataFrame,
    registered_queries: DataFrame,
    doc_key: Sequence[str] = ("doc_no",),
    query_columns: Sequence[str] = ("query_name",),
) -> DataFrame:
    """Return ``doc_key``, ``query_id`` and ``query_columns`` for each document and query that matches its text."""
    queries, hits = _match_registered(docs, registered_queries, doc_key, query_columns)
    return queries.per_search(hits).select(*doc_key, "query_id", *query_columns)


def get_matching_tags(docs: DataFrame, registered_queries: DataFrame) -> DataFrame:
    """Return each ``doc_no`` matched by tagged queries, with their sorted, distinct tags as ``query_tags``."""
    queries, hits = _match_registered(
        docs, registered_queries.where("tag IS NOT NULL"), ["doc_no"], ["tag"]
    )
    tagged_hits = join_skewed(
        hits, queries.routes.select("query", "tag").distinct(), ["query"]
    )
    return tagged_hits.groupBy("doc_no").agg(
        F.sort_array(F.collect_set("tag")).alias("query_tags")
    )


def extract_document_writes(changes: DataFrame) -> DataFrame:
    """Return the deduplicated index and create writes in a table or stream of changes, with the document ``text``."""
    full_writes = changes.where("op IN ('index', 'create')")
    return full_writes.select(
        "seq", "sent_at", "index_name", "percolate", "doc.text"
    ).dropDuplicates(["seq"])


def percolate_writes(writes: DataFrame, registered_queries: DataFrame) -> DataFrame:
    """Return ``seq``, ``query_id`` and ``query_name`` for the matching queries that each write selects.

    ``writes`` must be distinct and have ``seq``, ``index_name``, ``text`` and the selector ``percolate``:
    either ``tag:X`` for the queries tagged X, or a query name in which ``*`` matches any sequence.
    """
    writes_to_percolate = writes.where("percolate IS NOT NULL")
    queries, hits = _match_registered(
        writes_to_percolate,
        registered_queries,
        ["seq", "percolate"],
        ["query_name", "tag"],
    )
    # Tags and exact names are part of the join key, so only wildcard patterns are evaluated per query.
    selector_key = F.expr("""CASE WHEN startswith(percolate, 'tag:') THEN percolate
                WHEN contains(percolate, '*') THEN 'pattern'
                ELSE 'name:' || percolate END""")
    query_selector_keys = F.expr(
        "explode(array('tag:' || tag, 'pattern', 'name:' || query_name))"
    )
    keyed_routes = queries.routes.withColumn("choice", query_selector_keys)
    return (
        join_skewed(
            hits.withColumn("choice", selector_key), keyed_routes, ["query", "choice"]
        )
        .where(
            (F.col("choice") != "pattern")
            | matches_glob(F.col("query_name"), F.col("percolate"))
        )
        .select("seq", "query_id", "query_name")
    )


def build_alerts(writes: DataFrame, registered_queries: DataFrame) -> DataFrame:
    """Match writes from :func:`extract_document_writes` against the queries registered as of their ``sent_at``."""
    matches = percolate(
        writes, registered_queries, ["seq", "sent_at"], ["query_name", "registered_at"]
    )
    active_matches = matches.where("registered_at IS NULL OR registered_at <= sent_at")
    return active_matches.select("seq", "query_id", "sent_at", "query_name")


def find_match_transitions(
    stored_docs: DataFrame, latest_writes: DataFrame, registered_queries: DataFrame
) -> DataFrame:
    """For each query, return the document addresses that ``entered`` or ``left`` its results on their latest write.

    Only changed texts are analysed, so the cost scales with the number of writes rather than the store size.
    """
    changed_texts = (
        latest_writes.select(
            *ADDRESS_COLUMNS, F.expr("IF(op = 'index', doc.text, NULL) AS new_text")
        )
        .join(
            get_affected_documents(stored_docs, latest_writes).select(
                *ADDRESS_COLUMNS, "text"
            ),
            list(ADDRESS_COLUMNS),
            "left",
        )
        .where("NOT (text <=> new_text)")
        .selectExpr(*ADDRESS_COLUMNS, "stack(2, -1, text, 1, new_text) AS (step, text)")
    )
    queries, hits = _match_registered(
        changed_texts, registered_queries, [*ADDRESS_COLUMNS, "step"], []
    )
    transitions = (
        hits.groupBy("query", *ADDRESS_COLUMNS)
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
    )
    return queries.per_search(transitions).selectExpr(
        "query_id", *ADDRESS_COLUMNS, "IF(step > 0, 'entered', 'left') AS transition"
    )


def _match_registered(
    docs: DataFrame,
    registered_queries: DataFrame,
    doc_key: Sequence[str],
    query_columns: Sequence[str],
) -> tuple[Queries, DataFrame]:
    # Prefix each term with its index name, so postings are kept only if a query on the same index needs them.
    searches = registered_queries.select(
        "query_id",
        *query_columns,
        prefix_terms(distinct_terms("q"), "index_name").alias("terms"),
        is_and_operator("default_op").alias("require_all"),
    )
    texts = docs.select(*doc_key, "text", F.col("index_name").alias("label"))
    postings = build_postings(
        texts,
        searches,
        doc_key,
        prefix_terms(distinct_terms("text"), "label"),
        scored=False,
    )
    queries = plan_searches(postings, searches)
    return queries, find_hits(postings, queries.probes).select("query", *doc_key)
