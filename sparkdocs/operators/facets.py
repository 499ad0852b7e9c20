"""Compute facet aggregations over all hits for a batch of searches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdocs.functions.columns import content_key
from sparkdocs.operators.matching import Queries, find_hits, plan_searches
from sparkdocs.operators.postings import build_postings
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.ranking import top_rows
from sparkdocs.plans.scratch import materialize
from sparkdocs.settings import COMMON_TERM_DOCS

_DEFINITION_COLUMNS = ("terms", "require_all", "indices", "doc_types")


class Facet(NamedTuple):
    """A facet that assigns a document to one bucket per distinct non-null string in the ``values`` array.

    If ``size`` is set, only that many top buckets by document count are returned. Otherwise all buckets are
    returned, ordered by value; this is intended for low-cardinality histograms.
    """

    name: str
    values: Column
    size: int | None = None


def build_dashboard_facets(size: int = 10) -> list[Facet]:
    """Build facets for the top tags, the top authors and a monthly histogram."""
    month = F.regexp_substr(F.col("ts").cast("string"), F.lit(r".\d+-\d\d"))
    return [
        Facet("tag", F.col("tags"), size),
        Facet("author", F.array("author"), size),
        Facet("month", F.array(month)),
    ]


def summarise_hits(
    docs: DataFrame,
    searches: DataFrame,
    keys: Sequence[str],
    facets: Sequence[Facet],
    measure: str,
) -> DataFrame:
    """Return ``keys``, ``facet``, ``bucket_rank``, ``bucket``, ``doc_count``, ``mean`` and ``missing_count`` per bucket.

    ``searches`` has the columns of :func:`~sparkdocs.operators.matching.words` and
    :func:`~sparkdocs.operators.matching.parse_scope`. ``mean`` averages the non-null values of the integer column
    ``measure``. ``missing_count`` counts the search's hits that have no value for the facet.

    Duplicate searches are aggregated once, and only the final buckets are joined back. Searches with many hits
    are aggregated per distinct query, so those with an index or a frequent term in common share that work. The
    hits of every other search go to a single task, which counts and ranks them without shuffling buckets.
    """
    sorted_arrays = {
        name: F.sort_array(name)
        for name in _DEFINITION_COLUMNS
        if name != "require_all"
    }
    keyed_searches = searches.withColumns(sorted_arrays).withColumn(
        "search", content_key(*_DEFINITION_COLUMNS)
    )
    distinct_searches = materialize(
        keyed_searches.select("search", *_DEFINITION_COLUMNS).distinct()
    )
    buckets = _aggregate_buckets(docs, distinct_searches, facets, measure)
    mean = F.try_divide(F.col("measure_sum").cast("double"), "measure_count").alias(
        "mean"
    )
    results = join_skewed(
        keyed_searches.select(*keys, "search").distinct(), buckets, ["search"]
    )
    return results.select(
        *keys, "facet", "bucket_rank", "bucket", "doc_count", mean, "missing_count"
    )


def _aggregate_buckets(
    docs: DataFrame, searches: DataFrame, facets: Sequence[Facet], measure: str
) -> DataFrame:
    """Aggregate and rank the output buckets of each search. Hits without a value count towards the null bucket."""

    def get_bucket_values(facet: Facet) -> Column:
        values = F.array_distinct(F.array_compact(facet.values))
        return F.when(F.size(values) > 0, values).otherwise(F.array(F.lit(None)))

    def aggregate_hits(hits: DataFrame, key: str) -> DataFrame:
        facet_structs = [
            F.struct(F.lit(facet.name).alias("facet"), F.col(name).alias("in"))
            for name, facet in facets_by_column.items()
        ]
        exploded = hits.select(
            key, "measure", F.inline(F.array(*facet_structs))
        ).withColumn("bucket", F.explode_outer("in"))
        return exploded.groupBy(key, "facet", "bucket").agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )

    decimal_measure = F.col("measure").cast("decimal(20,0)")
    aggregates = {
        "doc_count": F.count("*"),
        "measure_sum": F.sum(decimal_measure),
        "measure_count": F.count(decimal_measure),
    }
    facets_by_column = {f"buckets_{i}": facet for i, facet in enumerate(facets)}
    sizes = {facet.name: facet.size for facet in facets if facet.size is not None}
    bucket_columns = [
        get_bucket_values(facet).alias(name) for name, facet in facets_by_column.items()
    ]
    doc_buckets = docs.select(
        "doc_no", F.col(measure).alias("measure"), *bucket_columns
    )

    postings = build_postings(docs, searches, scored=False)
    queries = plan_searches(postings, searches, share_common=True)
    narrow_routes, broad_routes = _split_routes(queries)
    hits = (
        find_hits(postings, queries.probes)
        .where("shared_score IS NULL")
        .select("query", "doc_no")
    )
    # Count each hit once per narrow search of its query, and once under the query key for all broad searches.
    aggregation_keys = narrow_routes.selectExpr(
        "query", "search AS tally", "true AS is_own"
    )
    aggregation_keys = aggregation_keys.union(
        broad_routes.selectExpr("query", "query AS tally", "false AS is_own").distinct()
    )
    hits = join_skewed(
        join_skewed(hits, aggregation_keys, ["query"]), doc_buckets, ["doc_no"]
    )
    hits = materialize(hits.drop("query", "doc_no"))

    narrow_buckets = aggregate_hits(
        hits.where("is_own").withColumnRenamed("tally", "search").repartition("search"),
        "search",
    )
    query_buckets = aggregate_hits(
        hits.where("NOT is_own").withColumnRenamed("tally", "query"), "query"
    )
    broad_buckets = join_skewed(broad_routes, query_buckets, ["query"])
    broad_buckets = materialize(
        broad_buckets.groupBy("search", "facet", "bucket").agg(
            *[F.sum(name).alias(name) for name in aggregates]
        )
    )
    return _rank_buckets(narrow_buckets, sizes).unionByName(
        _rank_buckets(_select_top_buckets(broad_buckets, sizes), sizes)
    )


def _split_routes(queries: Queries) -> tuple[DataFrame, DataFrame]:
    """Split routes into those of narrow searches, which can only have few hits, and those of broad searches."""
    posting_counts = (
        queries.probes.where("leads")
        .groupBy("query")
        .agg(F.sum("doc_freq").alias("postings"))
    )
    # A search's queries for different scopes have the same terms but match disjoint documents.
    max_postings = F.max("postings").over(Window.partitionBy("search"))
    is_narrow = (
        max_postings <= COMMON_TERM_DOCS.of(posting_counts.sparkSession)
    ).alias("narrow")
    routes = materialize(
        join_skewed(queries.routes, posting_counts, ["query"]).select(
            "query", "search", is_narrow
        )
    )
    return routes.where("narrow").drop("narrow"), routes.where("NOT narrow").drop(
        "narrow"
    )


def _size_and_order(sizes: dict[str, int]) -> tuple[Column, list[Column]]:
    """Return expressions for a facet's bucket limit and sort order. The null bucket sorts first."""
    size = F.coalesce(
        *[F.when(F.col("facet") == name, limit) for name, limit in sizes.items()],
        F.lit(None).cast("int"),
    )
    return size, [
        F.isnull("bucket").desc(),
        F.when(size.isNotNull(), F.col("doc_count")).desc(),
    ]


def _select_top_buckets(buckets: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Select the candidate output buckets and the null buckets without sorting a large facet in a single task."""
    (size, order), max_buckets = (
        _size_and_order(sizes),
        max(sizes.values(), default=0) + 1,
    )
    top_buckets = top_rows(
        buckets.where(size.isNotNull()),
        ["search", "facet"],
        order,
        ["bucket"],
        max_buckets,
    )
    return buckets.where(size.isNull()).unionByName(top_buckets.drop("hit_rank"))


def _rank_buckets(buckets: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Rank buckets and apply the size limits. The null bucket is dropped after ``missing_count`` is computed."""
    size, order = _size_and_order(sizes)
    facet_window = Window.partitionBy("search", "facet").orderBy(*order, "bucket")
    return (
        buckets.withColumn(
            "missing_count",
            F.expr("sum(IF(bucket IS NULL, doc_count, 0))").over(facet_window),
        )
        .withColumn("bucket_rank", F.count("bucket").over(facet_window).cast("int"))
        .where(F.col("bucket_rank").between(1, F.coalesce(size, "bucket_rank")))
    )
