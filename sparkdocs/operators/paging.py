"""Sort documents by their fields and paginate the results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.columns import ColumnOrName, content_key
from sparkdocs.functions.options import (
    explode_query_scopes,
    parse_comma_list,
    parse_name_list,
    explode_doc_scopes,
    page_bounds,
)
from sparkdocs.operators.matching import find_hits, plan_searches, parse_scope, words
from sparkdocs.operators.postings import build_postings
from sparkdocs.plans.balance import join_skewed, ensure_parallelism
from sparkdocs.plans.membership import join_wanted
from sparkdocs.plans.ordered import add_row_numbers
from sparkdocs.plans.ranking import top_rows
from sparkdocs.plans.scratch import materialize

SORT_FIELDS = ("ts", "view_count", "author", "title")

# Sampling more than one in this many of a query's hits saves too little to be worthwhile.
_MIN_STRIDE = 4


def paginate(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    page_size: int | Column,
    keys: Sequence[str] = (),
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add 1-based ``hit_rank``, ``page_no`` and ``page_pos`` columns within each group.

    The rows are sorted once and materialized by ``keep``, so all pages come from one consistent snapshot.
    """
    offset = F.col("hit_rank") - 1
    size = F.lit(page_size)
    page_columns = {
        "page_no": F.call_function("div", offset, size) + 1,
        "page_pos": (offset % size + 1).cast("int"),
    }
    return add_row_numbers(rows, keys, order, "hit_rank", keep).withColumns(
        page_columns
    )


def get_sorted_pages(
    docs: DataFrame, saved_searches: DataFrame, fields: Sequence[str] = SORT_FIELDS
) -> DataFrame:
    """Return ``saved_id``, ``hit_rank`` and ``doc_no`` for one page per request, ordered by its ``sort_spec``.

    ``sort_spec`` is a comma-separated list of ``field`` or ``field:desc``; entries not in ``fields`` are ignored.
    Nulls sort last and ``doc_no`` breaks ties. Requests with the same order and indices share one sorted
    listing, which is joined only to the documents that can rank within its depth by the first sort field.
    """
    requests = (
        saved_searches.select(
            "saved_id",
            _parse_sort_codes(fields).alias("codes"),
            parse_name_list("indices").alias("indices"),
            *page_bounds("from_hit", "page_size"),
        )
        .where("depth > skip")
        .withColumn("listing", content_key("codes", "indices"))
    )
    listings = materialize(
        requests.groupBy("listing", "codes", "indices").agg(
            F.max("depth").alias("most")
        )
    )
    order, limit = _get_order_and_limit(docs, fields, listings)
    first_sort_code = F.coalesce(F.get("codes", 0), F.lit(0)).alias("lead")
    scoped_listings = listings.select(
        "listing", "codes", "most", first_sort_code, explode_query_scopes()
    )
    candidates = join_skewed(
        _find_top_candidates(docs, fields, scoped_listings, limit),
        scoped_listings,
        ["scope", "lead"],
    )
    ranked = top_rows(
        candidates, ["listing"], order, ["doc_no"], limit, F.col("most")
    ).drop("codes")
    pages = join_skewed(requests, ranked, ["listing"]).where(
        "hit_rank > skip AND hit_rank <= depth"
    )
    return pages.select("saved_id", "hit_rank", "doc_no")


def get_sorted_hits(
    docs: DataFrame, requests: DataFrame, fields: Sequence[str] = SORT_FIELDS
) -> DataFrame:
    """Return ``request_id``, ``hit_rank`` and ``doc_no`` for one page per text search, ordered by its ``sort_spec``.

    Ordering follows :func:`get_sorted_pages`, and a null ``q`` matches everything in scope. Each distinct
    query is ranked once per sort order, and a request merges the top hits of its queries. The terms of an OR
    search need no combined score, so each runs as a separate query, shared by all searches for that term.
    """
    searches = requests.select(
        "request_id",
        *words(null_finds_all=True),
        *parse_scope(),
        _parse_sort_codes(fields).alias("codes"),
        *page_bounds("from_hit", "page_size"),
    ).where("depth > skip")
    postings = build_postings(docs, searches, scored=False)
    subqueries = F.expr(
        "posexplode(IF(require_all, array(terms), transform(terms, term -> array(term)))) AS (part, terms)"
    )
    queries = plan_searches(
        postings, searches.select(*searches.drop("terms").columns, subqueries)
    )
    routes = queries.routes.drop("part").withColumn(
        "listing", content_key("query", "codes")
    )
    listings = materialize(
        routes.groupBy("listing", "query", "codes").agg(F.max("depth").alias("most"))
    )
    order, limit = _get_order_and_limit(docs, fields, listings)
    hits = find_hits(postings, queries.probes).select("query", "doc_no")
    hits_with_fields = materialize(
        join_skewed(hits, docs.select("doc_no", *fields), ["doc_no"])
    )
    candidates = _prune_hits(hits_with_fields, listings, fields, order, limit)
    ranked = top_rows(
        candidates, ["listing"], order, ["doc_no"], limit, F.col("most")
    ).drop("query", "codes")
    top_hits = join_skewed(routes, ranked, ["listing"]).where("hit_rank <= depth")
    merged = top_hits.select(
        "request_id", "codes", "skip", "depth", "doc_no", *fields
    ).distinct()
    pages = top_rows(
        merged, ["request_id"], order, ["doc_no"], limit, F.col("depth"), trimmed=True
    )
    return pages.where("hit_rank > skip").select("request_id", "hit_rank", "doc_no")


def _prune_hits(
    hits: DataFrame,
    listings: DataFrame,
    fields: Sequence[str],
    order: Sequence[Column],
    limit: int,
) -> DataFrame:
    """Join each listing to the hits of its query that can rank in its top ``most``.

    For a large query, a sample of the hits is ranked first. The full listing ends no later than the sample's, so
    hits past that boundary (``bar``) are dropped before sorting. Both passes sort about sqrt(hits * depth) rows.
    """
    hit_counts = (
        hits.groupBy("query")
        .count()
        .join(listings.groupBy("query").agg(F.max("most").alias("most")), "query")
    )
    strides = hit_counts.selectExpr(
        "query", "floor(sqrt(count / most)) AS stride"
    ).where(F.col("stride") >= _MIN_STRIDE)
    sampled_hits = (
        join_wanted(hits, materialize(strides), ["query"])
        .where("xxhash64(doc_no) % stride = 0")
        .drop("stride")
    )
    ranked_sample = top_rows(
        join_skewed(sampled_hits, listings, ["query"]),
        ["listing"],
        order,
        ["doc_no"],
        limit,
        F.col("most"),
    )
    boundary = F.struct("doc_no", *fields).alias("bar")
    bounded_listings = materialize(
        ranked_sample.where("hit_rank = most").select(*listings.columns, boundary)
    )
    key_count = bounded_listings.agg(F.max(F.size("codes"))).first()[0] or 0
    bounded_hits = (
        join_wanted(hits, bounded_listings, ["query"])
        .where(_at_or_before_boundary(fields, key_count))
        .drop("bar")
    )
    unbounded_listings = materialize(
        listings.join(bounded_listings, "listing", "left_anti")
    )
    return bounded_hits.unionByName(join_wanted(hits, unbounded_listings, ["query"]))


def _at_or_before_boundary(fields: Sequence[str], key_count: int) -> Column:
    """Return whether a document sorts at or before its row's boundary (``bar``), ordered by the row's ``codes``."""

    def compare_field(code: Column, position: int, field: str) -> Column:
        value = F.col(field)
        boundary = F.col("bar")[field]
        precedes = F.coalesce((value < boundary) == (code > 0), boundary.isNull())
        return F.when((F.abs(code) == position) & ~value.eqNullSafe(boundary), precedes)

    codes = [F.get("codes", index) for index in range(key_count)]
    comparisons = [
        compare_field(code, position, field)
        for code in codes
        for position, field in enumerate(fields, 1)
    ]
    return F.coalesce(*comparisons, F.expr("doc_no <= bar.doc_no"))


def _find_top_candidates(
    docs: DataFrame, fields: Sequence[str], scoped_listings: DataFrame, limit: int
) -> DataFrame:
    """Return the top documents per ``scope`` and ``lead``, ranked by that sort code alone and including ties.

    There are only two codes per field, so the work per document does not grow with the number of requests.
    """
    keys = ["scope", "lead"]
    max_depths = scoped_listings.groupBy(*keys).agg(F.max("most").alias("most"))
    sort_value_hash = F.xxhash64(
        *(
            F.when(F.abs("lead") == code, F.col(name))
            for code, name in enumerate(["doc_no", *fields])
        )
    )
    scoped_docs = ensure_parallelism(docs).select(
        "doc_no", *fields, explode_doc_scopes()
    )
    candidates = join_skewed(scoped_docs, max_depths, ["scope"]).withColumn(
        "_value", sort_value_hash
    )
    top_docs = top_rows(
        candidates,
        keys,
        _build_sort_keys(docs, fields, F.col("lead")),
        ["doc_no"],
        limit,
        F.col("most"),
    )
    top_values = materialize(top_docs.select(*keys, "_value").distinct())
    return join_skewed(candidates, top_values, top_values.columns, "left_semi").select(
        *keys, "doc_no", *fields
    )


def _get_order_and_limit(
    docs: DataFrame, fields: Sequence[str], listings: DataFrame
) -> tuple[list[Column], int]:
    """Return sort keys based on each row's ``codes``, and the maximum depth across all listings."""
    limit, key_count = listings.selectExpr(
        "coalesce(max(most), 1)", "coalesce(max(size(codes)), 0)"
    ).first()
    return [
        key
        for index in range(key_count)
        for key in _build_sort_keys(docs, fields, F.get("codes", index))
    ], limit


def _parse_sort_codes(fields: Sequence[str]) -> Column:
    """Parse ``sort_spec`` into 1-based positions in ``fields``, negated for descending order."""

    def parse_entry(entry: Column) -> Column:
        field = F.substring_index(entry, ":", 1)
        sign = F.when(entry == F.concat(field, F.lit(":desc")), -1).otherwise(1)
        return sign * F.array_position(F.lit(list(fields)), field)

    codes = F.transform(
        parse_comma_list(F.coalesce("sort_spec", F.lit(""))), parse_entry
    )
    return F.array_distinct(F.array_remove(codes, 0))


def _build_sort_keys(
    docs: DataFrame, fields: Sequence[str], code: Column
) -> list[Column]:
    """Build one sort key per data type and direction. All but the key selected by ``code`` are null."""
    fields_by_type = {}
    for position, field in enumerate(fields, 1):
        fields_by_type.setdefault(docs.schema[field].dataType, []).append(
            (position, field)
        )
    keys = []
    for field_group in fields_by_type.values():
        keys.append(
            F.coalesce(
                *[
                    F.when(code == position, F.col(field))
                    for position, field in field_group
                ]
            ).asc_nulls_last()
        )
        keys.append(
            F.coalesce(
                *[
                    F.when(code == -position, F.col(field))
                    for position, field in field_group
                ]
            ).desc_nulls_last()
        )
    return keys
