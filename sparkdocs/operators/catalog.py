"""Resolve index names, aliases and patterns against the catalog, and describe the indices."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.columns import content_key
from sparkdocs.functions.options import parse_name_list
from sparkdocs.functions.predicates import matches_glob
from sparkdocs.operators.matching import words
from sparkdocs.plans.balance import fits_broadcast, join_skewed
from sparkdocs.plans.scratch import materialize

# Maximum number of (index, type) pairs to inline in a filter.
_MAX_INLINE_SCOPES = 1_000


class ResolvedIndices(NamedTuple):
    """Results keyed by request: ``selected`` has ``index_name``, and ``failed`` has ``entry`` and ``reason``."""

    selected: DataFrame
    failed: DataFrame


def resolve_indices(catalog: DataFrame, saved_searches: DataFrame) -> ResolvedIndices:
    """Resolve each request's ``indices`` to concrete indices. A request with a failed entry selects none.

    An entry is an index name, an alias or a ``*`` pattern. A pattern matches indices in the states given
    by ``expand_wildcards``, and fails if nothing matches and ``allow_no_indices`` is false. A literal
    entry fails on a missing or closed index, unless ``ignore_unavailable`` is true.
    """
    ignore_options = dict.fromkeys(
        ["ignore_missing", "ignore_closed"], F.col("ignore_unavailable")
    )
    return _resolve_requests(
        catalog, saved_searches.withColumns(ignore_options), "saved_id"
    )


def resolve_searches(
    catalog: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolve the indices of ``query_requests`` rows, returning the searches and the failed entries.

    Patterns skip closed indices. A literal entry fails its request on a closed index, and on a missing
    one unless ``ignore_indices`` is ``missing``.
    """
    options = {
        "expand_wildcards": F.lit("open"),
        "allow_no_indices": F.lit(True),
        "ignore_missing": F.col("ignore_indices") == "missing",
        "ignore_closed": F.lit(False),
    }
    keyed_requests = requests.withColumn(
        "selection", content_key("indices", "ignore_indices")
    )
    selections = keyed_requests.select(
        "selection", "indices", "ignore_indices"
    ).distinct()
    selected, failed = _resolve_requests(
        catalog, selections.withColumns(options), "selection"
    )
    scopes = selected.groupBy("selection").agg(
        F.sort_array(F.collect_list("index_name")).alias("names")
    )
    valid_requests = join_skewed(
        join_skewed(keyed_requests, failed, ["selection"], "left_anti"),
        scopes,
        ["selection"],
        "left",
    )
    searches = valid_requests.select(
        "request_id",
        "sent_at",
        *words(),
        F.coalesce("names", F.array()).alias("indices"),
    )
    failures = join_skewed(keyed_requests, failed, ["selection"]).select(
        "request_id", "entry", "reason"
    )
    return materialize(searches.distinct()), failures.distinct()


def scan_selected(
    docs: DataFrame, saved_searches: DataFrame, selected: DataFrame
) -> DataFrame:
    """Return ``saved_id`` with every full document in the request's selected indices and ``doc_types``.

    If the store is partitioned by index and type, only the selected partitions are read. Indices use dynamic
    partition pruning from the broadcast side of the join. Types are pruned by a separate filter.
    """
    scopes = materialize(
        selected.join(
            saved_searches.select(
                "saved_id", parse_name_list("doc_types").alias("doc_types")
            ),
            "saved_id",
        )
    )
    filtered_docs = docs.where(_matches_requested_type(scopes))
    if fits_broadcast(scopes, ["index_name", "doc_types"]):
        # Dynamic partition pruning requires a filter on the broadcast side, so add an always-true predicate.
        joined = filtered_docs.join(
            F.broadcast(scopes.where("length(index_name) >= 0")), "index_name"
        )
    else:
        joined = join_skewed(filtered_docs, scopes, ["index_name"])
    return joined.where(
        "doc_types IS NULL OR array_contains(doc_types, doc_type)"
    ).select("saved_id", *docs.columns)


def describe_indices(catalog: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the state, aliases, counts and latest timestamp of every index in the catalog or the documents."""
    metadata = catalog.select(
        "index_name",
        "index_state",
        F.sort_array(F.array_distinct("aliases")).alias("aliases"),
    )
    doc_stats = docs.groupBy("index_name").agg(
        F.count("*").alias("doc_count"),
        F.count_distinct("doc_type").alias("type_count"),
        F.max("ts").alias("newest_ts"),
    )
    summary = metadata.join(doc_stats, "index_name", "full").fillna(
        0, ["doc_count", "type_count"]
    )
    return summary.withColumn("aliases", F.concat_ws(",", "aliases"))


def describe_aliases(catalog: DataFrame, docs: DataFrame) -> DataFrame:
    """Return every alias with its ``indices``, ``doc_count`` and ``clash_count``.

    ``clash_count`` counts the (type, ID) keys present in several of the indices. These collisions make
    lookups through the alias ambiguous, and copying the alias into one index would lose documents.
    """
    alias_indices = catalog.select(
        F.explode(F.array_distinct(F.array_compact("aliases"))).alias("alias"),
        "index_name",
    )
    counts = (
        join_skewed(docs, alias_indices, ["index_name"])
        .groupBy("alias", "doc_type", "doc_id")
        .agg(F.count("*").alias("holders"))
        .groupBy("alias")
        .agg(
            F.sum("holders").alias("doc_count"),
            F.expr("count_if(holders > 1) AS clash_count"),
        )
    )
    index_lists = alias_indices.groupBy("alias").agg(
        F.expr("array_join(sort_array(collect_list(index_name)), ',') AS indices")
    )
    return index_lists.join(counts, "alias", "left").fillna(
        0, ["doc_count", "clash_count"]
    )


def _matches_requested_type(scopes: DataFrame) -> Column:
    """Build a prefilter that matches every document in ``scopes``, and possibly others."""
    pairs = (
        scopes.select("index_name", F.explode_outer("doc_types"))
        .distinct()
        .take(_MAX_INLINE_SCOPES + 1)
    )
    index_type_keys = [
        f"{index_name}/{doc_type}"
        for index_name, doc_type in pairs
        if doc_type is not None
    ]
    if not index_type_keys or len(pairs) > _MAX_INLINE_SCOPES:
        return F.lit(True)
    unfiltered_indices = [
        index_name for index_name, doc_type in pairs if doc_type is None
    ]
    return F.col("index_name").isin(unfiltered_indices) | F.concat_ws(
        "/", "index_name", "doc_type"
    ).isin(index_type_keys)


def _resolve_requests(
    catalog: DataFrame, requests: DataFrame, key: str
) -> ResolvedIndices:
    options = [
        "expand_wildcards",
        "allow_no_indices",
        "ignore_missing",
        "ignore_closed",
    ]
    entry = F.explode(F.coalesce(parse_name_list("indices"), F.lit(["*"]))).alias(
        "entry"
    )
    entries = requests.select(key, *options, entry).withColumn(
        "is_pattern", F.col("entry").contains("*")
    )
    is_usable = F.expr(
        """index_name IS NOT NULL AND CASE IF(is_pattern, expand_wildcards, 'open')
           WHEN 'all' THEN true WHEN 'none' THEN false WHEN 'closed' THEN closed ELSE NOT closed END"""
    )
    matches = materialize(
        _with_matching_indices(entries, catalog).withColumn("usable", is_usable)
    )
    reason = F.expr(
        """CASE WHEN is_pattern THEN IF(NOT any(usable) AND NOT allow_no_indices, 'pattern selects no index', NULL)
                WHEN count(index_name) = 0 THEN IF(ignore_missing, NULL, 'index is missing')
                WHEN any(closed) THEN IF(ignore_closed, NULL, 'index is closed') END"""
    )
    failed = (
        matches.groupBy(key, "entry", "is_pattern", *options)
        .agg(reason.alias("reason"))
        .where("reason IS NOT NULL")
        .select(key, "entry", "reason")
    )
    selected = (
        matches.where("usable")
        .join(failed, key, "left_anti")
        .select(key, "index_name")
        .distinct()
    )
    return ResolvedIndices(selected, failed)


def _with_matching_indices(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join each ``entry`` to the ``index_name`` and ``closed`` flag of every index it matches.

    Names are exploded into prefixes for the join key, so an entry is compared only to names with its literal prefix.
    """
    name_prefixes = (
        catalog.withColumn(
            "name",
            F.expr("explode(array_append(coalesce(aliases, array()), index_name))"),
        )
        .withColumn("cut", F.expr("explode(sequence(0, length(name)))"))
        .selectExpr(
            "index_name",
            "index_state = 'closed' AS closed",
            "name",
            "left(name, cut) AS start",
        )
    )
    has_same_prefix = F.substring_index("entry", "*", 1) == F.col("start")
    return entries.join(
        name_prefixes,
        has_same_prefix & matches_glob(F.col("name"), F.col("entry")),
        "left",
    )
