"""Parent-child hierarchy operators. A document's ``parent_id`` references a ``doc_id`` in the same index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.operators.matching import find_hits, plan_searches, parse_scope, words
from sparkdocs.operators.postings import build_postings
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.graphs import resolve_chain_ends
from sparkdocs.sources.schemas import ADDRESS_COLUMNS


def with_parents(children: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``parent_doc_no`` and drop rows without a parent. Duplicate ids resolve to the lowest ``doc_no``."""
    parent_lookup = docs.groupBy("index_name", F.col("doc_id").alias("parent_id")).agg(
        F.min("doc_no").alias("parent_doc_no")
    )
    return join_skewed(children, parent_lookup, ["index_name", "parent_id"])


def find_roots(docs: DataFrame) -> DataFrame:
    """Return the ``root_doc_no``, ``depth`` and ``status`` of each ``doc_no`` in the hierarchy.

    The status is ``rooted``, ``orphan`` if the root references a missing parent, or ``loop`` for a cycle.
    """
    chains = _follow_parents(docs, docs).toDF("doc_no", "root_doc_no", "depth")
    root_candidates = docs.selectExpr(
        "doc_no",
        "IF(parent_id IS NULL, 'rooted', 'orphan') AS status",
        "doc_no AS root_doc_no",
    )
    roots = root_candidates.join(chains, "doc_no", "left_anti").withColumn(
        "depth", F.lit(0)
    )
    descendants = join_skewed(
        chains, root_candidates.drop("doc_no"), ["root_doc_no"], "left"
    ).fillna({"status": "loop"})
    return roots.unionByName(descendants)


def find_descendants(docs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return ``doc_no``, ``cause_doc_no`` and ``depth`` for the documents in ``addresses`` and their descendants.

    ``cause_doc_no`` is the document itself if it is in ``addresses``, otherwise its nearest ancestor that is.
    """
    target_keys = addresses.select(*ADDRESS_COLUMNS).distinct()
    matched = docs.join(target_keys, list(ADDRESS_COLUMNS), "left_semi").selectExpr(
        "doc_no", "doc_no AS cause_doc_no", "0 AS depth"
    )
    unmatched = docs.join(target_keys, list(ADDRESS_COLUMNS), "left_anti")
    chains = _follow_parents(unmatched, docs).toDF(*matched.columns)
    return matched.unionByName(
        join_skewed(chains, matched, ["cause_doc_no"], "left_semi")
    )


def find_parents_of_matches(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate matching children into ``child_count`` and ``first_child_no`` per search and ``parent_doc_no``."""
    children = with_parents(docs, docs)
    searches = requests.select("search_id", *words(), *parse_scope())
    postings = build_postings(
        children, searches, key=("doc_no", "parent_doc_no"), scored=False
    )
    queries = plan_searches(postings, searches, share_common=True)
    child_stats = (
        find_hits(postings, queries.probes)
        .where("shared_score IS NULL")
        .groupBy("query", "parent_doc_no")
        .agg(F.count("*").alias("children"), F.min("doc_no").alias("first_child"))
    )
    return (
        queries.per_search(child_stats)
        .groupBy("search_id", "parent_doc_no")
        .agg(
            F.sum("children").alias("child_count"),
            F.min("first_child").alias("first_child_no"),
        )
    )


def _follow_parents(children: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the terminal ancestor, and the distance to it, for each child that has a parent.

    Traversal stops at the first ancestor that has no parent or is not in ``children``.
    """
    edges = with_parents(children, docs).selectExpr(
        "doc_no AS node", "parent_doc_no AS next"
    )
    return resolve_chain_ends(edges).withColumn("steps", F.col("steps").cast("int"))
