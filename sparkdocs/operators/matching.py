"""Match a table of term searches against postings by joining on the term.

Searches and documents both grow, so joining every search to every posting of its terms would be
quadratic. Three optimizations avoid that without changing the results:

* Searches are normalized into *queries*: terms plus one index and one type, or all. Identical queries
  are deduplicated and run once, however many searches use them.
* Only a query's *leading* terms, its rarest, generate candidates. The *trailing* terms are looked up
  for those candidates only. If ``m`` of ``n`` terms are required, ``n - m + 1`` must be leading.
* An OR search with rare and common terms can be split. Its own query uses the rare terms as leading
  terms, and a second query for the common terms is shared with all other searches for them. The shared
  query is split again wherever some of its terms are far more frequent than the rest.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdocs.functions.columns import ColumnOrName, as_column, content_key
from sparkdocs.functions.options import (
    explode_query_scopes,
    parse_name_list,
    non_negative_or_default,
    is_and_operator,
)
from sparkdocs.functions.text import Analyzer, terms
from sparkdocs.operators.postings import MATCH_ALL_TERM, Postings
from sparkdocs.plans.balance import (
    find_broadcast_cutoff,
    join_salted,
    join_skewed,
    prevent_broadcast,
)
from sparkdocs.plans.membership import bloom_prefilter_compact
from sparkdocs.plans.ranking import get_latest_per_key
from sparkdocs.plans.scratch import materialize
from sparkdocs.settings import COMMON_TERM_DOCS, MAX_GROUP_ROWS

# The columns that define a query. ``terms`` is an array of (doc_freq, term, weight), rarest first.
# ``split`` means that another query covers the documents that contain a trailing term.
_PLAN_COLUMNS = (
    "terms",
    "leading",
    "required",
    "split",
    "min_score",
    "scope",
    "scope_type",
)

# Extra columns kept on a candidate until its trailing terms have been looked up.
_LOOKUP_COLUMNS = ("split", "trailing_count", "trailing_weight")

_DOC_TYPE_FILTER = "scope_type IS NULL OR scope_type = doc_type"

# Looking up a term for one candidate costs about as much as scanning this many postings.
_LOOKUP_COST = 5

# Only this many of the hottest terms are salted. The others are each too small to cause significant skew.
_MAX_SALTED_TERMS = 10_000

# Cutoffs and strides are broadcast for only this many of the most frequent terms. The others keep all their postings.
_MAX_BOUNDED_TERMS = 100_000

_STRIDE_SLOTS = 2**20

# Defaults for the optional columns of a table of searches.
_OPTIONAL_COLUMN_DEFAULTS = {
    "indices": "CAST(NULL AS ARRAY<STRING>)",
    "doc_types": "CAST(NULL AS ARRAY<STRING>)",
    "min_score": "0D",
    "split": "false",
}

ProbeJoin = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Queries:
    """The deduplicated queries for a table of searches.

    ``routes`` has one row per search and query, with the search's own columns and the join key
    ``query``. ``probes`` has one row per query and term. Besides the query definition, it has the term's
    ``doc_freq``, its ``weight``, whether it ``leads``, and its ``peak``, the fraction of the maximum
    impact that its postings can reach. A term with a ``cut`` is leading only for postings that reach that
    fraction, and is looked up elsewhere. A query samples one in every ``stride`` documents as candidates.
    """

    routes: DataFrame
    probes: DataFrame

    def per_search(self, query_results: DataFrame) -> DataFrame:
        """Join per-query results back to the searches that use each query."""
        return join_skewed(self.routes, query_results, ["query"]).drop("query")


def words(
    q: ColumnOrName = "q",
    operator: ColumnOrName = "default_op",
    null_finds_all: bool = False,
    analyzer: Analyzer = terms,
) -> list[Column]:
    """Return the ``terms`` and ``require_all`` columns for a plain-text search."""
    query_terms = F.array_distinct(analyzer(q))
    if null_finds_all:
        query_terms = F.when(
            as_column(q).isNull(), F.array(F.lit(MATCH_ALL_TERM))
        ).otherwise(query_terms)
    return [query_terms.alias("terms"), is_and_operator(operator).alias("require_all")]


def parse_scope(
    indices: ColumnOrName = "indices", doc_types: ColumnOrName = "doc_types"
) -> list[Column]:
    """Parse comma-separated lists into a search's ``indices`` and ``doc_types`` array columns."""
    return [
        parse_name_list(indices).alias("indices"),
        parse_name_list(doc_types).alias("doc_types"),
    ]


def normalize_min_score(min_score: ColumnOrName = "min_score") -> Column:
    """Return a search's ``min_score`` column. Scores are never negative, so 0 means no minimum."""
    return non_negative_or_default(min_score, 0.0).alias("min_score")


def match(postings: Postings, searches: DataFrame) -> DataFrame:
    """Return all hits of each search, with the search's own columns, the document key, ``matched`` and ``score``."""
    queries = plan_searches(postings, searches)
    hits = find_hits(postings, queries.probes).where("score >= min_score")
    return queries.per_search(hits.select("query", *postings.key, "matched", "score"))


def plan_searches(
    postings: Postings, searches: DataFrame, share_common: bool = False
) -> Queries:
    """Convert searches into deduplicated queries.

    ``searches`` has the columns of :func:`words`, optionally those of :func:`parse_scope` and
    :func:`normalize_min_score`, and its own identifying columns. Duplicate rows count once.
    With ``share_common``, a document can match two queries of the same search; see :func:`find_hits`.
    """
    group_columns = [name for name in searches.columns if name != "terms"]
    exploded_terms = searches.select(*group_columns, F.explode("terms").alias("term"))
    weighted_searches = (
        join_skewed(exploded_terms, postings.doc_freqs, ["term"], "left")
        .where("doc_freq IS NOT NULL OR require_all")
        .groupBy(*group_columns)
        .agg(
            F.sort_array(F.collect_set(build_term_struct(postings.term_weight))).alias(
                "terms"
            )
        )
        # An unknown term sorts first, and a search that requires one has no hits.
        .where("terms[0].doc_freq IS NOT NULL")
        .selectExpr(
            "*",
            "IF(require_all, size(terms), 1) AS required",
            "IF(require_all, 1, size(terms)) AS leading",
        )
        .drop("require_all")
    )
    return deduplicate_queries(
        _split_off_common_terms(weighted_searches)
        if share_common
        else weighted_searches
    )


def build_term_struct(weight: Column) -> Column:
    """Build an element of a query's ``terms`` array from the ``doc_freq`` and ``term`` columns."""
    return F.struct("doc_freq", "term", weight.alias("weight"))


def deduplicate_queries(searches: DataFrame) -> Queries:
    """Explode searches that have ``terms``, ``required`` and ``leading`` by scope, and deduplicate the queries.

    If the searches have a page ``depth``, each query gets the maximum depth requested for it.
    """
    input_columns = searches.columns
    depth_columns = ["depth"] if "depth" in input_columns else []
    scoped = (
        searches.selectExpr(
            "*",
            *[
                f"{value} AS {name}"
                for name, value in _OPTIONAL_COLUMN_DEFAULTS.items()
                if name not in input_columns
            ],
        )
        .select(
            "*",
            explode_query_scopes(),
            F.explode_outer("doc_types").alias("scope_type"),
        )
        .withColumn("query", content_key(*_PLAN_COLUMNS))
    )
    routes = scoped.drop("indices", "doc_types", *_PLAN_COLUMNS)
    plans = get_latest_per_key(
        scoped.select("query", *depth_columns, *_PLAN_COLUMNS),
        ["query"],
        "depth" if depth_columns else "required",
    )
    exploded_terms = plans.selectExpr(
        "*", "1D AS peak", "1L AS stride", "posexplode(terms) AS (place, planned)"
    )
    exploded_terms = exploded_terms.select("*", "planned.*")
    probes = mark_leading_probes(exploded_terms, F.expr("place < leading")).drop(
        "terms", "leading", "place", "planned"
    )
    # Routes and probes come from the same shuffle, so materialize them in one write.
    combined = materialize(routes.unionByName(probes, allowMissingColumns=True))
    is_route = F.isnull("term")
    return Queries(
        combined.where(is_route).select(*routes.columns),
        combined.where(~is_route).select(*probes.columns),
    )


def mark_leading_probes(
    probes: DataFrame, is_leading: Column, cutoff: Column | float = 0.0
) -> DataFrame:
    """Set ``leads`` and ``cut`` on each probe, and add the resulting per-query aggregates to every probe.

    ``visits`` counts the postings of the query's leading terms across the whole store. Match-all queries
    count as zero: there are few of them, so together they scan each document only a few times.
    """
    query_window = Window.partitionBy("query")
    return probes.withColumns({"leads": is_leading, "cut": F.lit(cutoff)}).withColumns(
        {
            "visits": F.expr(
                f"sum(IF(leads AND term != '{MATCH_ALL_TERM}', doc_freq, 0D))"
            ).over(query_window),
            "term_count": F.count("*").over(query_window),
            "trailing_count": F.expr("count_if(NOT leads OR cut > 0)").over(
                query_window
            ),
            "trailing_weight": F.expr(
                "sum(IF(leads AND cut = 0, 0D, weight * IF(leads, cut, peak)))"
            ).over(query_window),
        }
    )


def find_hits(
    postings: Postings,
    probes: DataFrame,
    score_floor: Column | None = None,
    offered: DataFrame | None = None,
) -> DataFrame:
    """Find the documents that contain the required number of each query's terms.

    Rows have ``query``, ``min_score``, the document key, ``matched`` and ``score``. For a split
    query, ``shared_score`` is the score that the shared query gives the same document; it is null
    where no other query of the search finds the document, and is undefined for probes with a ``cut``.
    ``min_score`` is not applied. ``score_floor`` is a per-query score below which the caller does not need
    hits; such hits may be pruned. Candidates come from ``offered``, by default ``postings.offered``. It is
    read several times, so materialize the result of :func:`filter_leading_postings` when that is small.
    """
    hit_columns = [
        *(name for name in ("query", "min_score", "depth") if name in probes.columns),
        *postings.key,
    ]
    leading_probes = probes.where("leads")
    join_postings = choose_join_strategy(
        postings.offered if offered is None else offered,
        leading_probes,
        ["term", "scope"],
        postings.key,
    )

    def join_and_filter(probe_subset: DataFrame) -> DataFrame:
        return join_postings(probe_subset).where(
            _meets_impact_cutoff(postings) & _in_stride_sample(postings)
        )

    multi_term_probes = leading_probes.where("term_count > 1")
    single_term_hits = _find_single_term_hits(
        join_and_filter(leading_probes.where("term_count = 1")), hit_columns
    )
    fully_scored = _find_candidates(
        join_and_filter(multi_term_probes.where("trailing_count = 0")), hit_columns
    ).union(single_term_hits)
    partially_scored = _find_candidates(
        join_and_filter(multi_term_probes.where("trailing_count > 0")),
        [*hit_columns, *_LOOKUP_COLUMNS],
    )
    candidates = partially_scored.where("matched + trailing_count >= required")
    if score_floor is not None:
        candidates = candidates.where(
            F.col("score") + F.col("trailing_weight") * postings.max_impact
            >= score_floor
        )
    rescored = _look_up_trailing_terms(
        postings, probes.where("NOT leads OR cut > 0"), candidates
    )
    hits = rescored.unionByName(fully_scored, allowMissingColumns=True)
    return hits.where("matched >= required").select(
        *hit_columns, "matched", "score", "shared_score"
    )


def filter_leading_postings(postings: Postings, probes: DataFrame) -> DataFrame:
    """Keep the offered postings that generate candidates, plus a few false positives, in one scan with no shuffle."""
    join_keys = ["term", "scope"]
    leading_probes = probes.where("leads")
    term_scope_hash = F.xxhash64(*join_keys).alias("term_in_scope")
    min_bounds = leading_probes.groupBy(term_scope_hash).agg(
        *[F.min(name).alias(name) for name in ("cut", "stride", "doc_freq")]
    )
    bounds = (
        min_bounds.where("cut > 0 OR stride > 1")
        .orderBy(F.desc("doc_freq"))
        .limit(_MAX_BOUNDED_TERMS)
        .drop("doc_freq")
    )
    return (
        bloom_prefilter_compact(postings.offered, leading_probes, join_keys)
        .select("*", term_scope_hash)
        .join(F.broadcast(bounds), "term_in_scope", "left")
        .where(
            F.isnull("cut")
            | _meets_impact_cutoff(postings) & _in_stride_sample(postings)
        )
        .select(*dict.fromkeys([*postings.key, "doc_type", *join_keys, "impact"]))
    )


def choose_join_strategy(
    postings: DataFrame, probes: DataFrame, join_keys: list[str], doc_key: Sequence[str]
) -> ProbeJoin:
    """Return a function that joins the postings to any subset of these probes.

    Probes for the most frequent terms are broadcast, as many as fit. The rest use a shuffle join with hot terms
    salted, and only the postings that pass their Bloom filter are shuffled.
    """
    rarity = -F.floor(F.log2(F.greatest("doc_freq", F.lit(1))))
    string_columns = [
        name for name, dtype in probes.dtypes if dtype in ("string", "array<string>")
    ]
    if (
        broadcast_cutoff := find_broadcast_cutoff(probes, string_columns, rarity)
    ) is None:
        return lambda probe_subset: postings.join(F.broadcast(probe_subset), join_keys)
    is_shuffled = rarity >= broadcast_cutoff
    pair_counts = (
        probes.where(is_shuffled)
        .groupBy("term")
        .agg(F.expr("sum(double(doc_freq)) AS pairs"))
    )
    hot_terms = pair_counts.where(
        F.col("pairs") > MAX_GROUP_ROWS.of(probes.sparkSession)
    ).orderBy(F.desc("pairs"))
    is_hot = F.col("term").isin([row.term for row in hot_terms.take(_MAX_SALTED_TERMS)])
    filtered_postings = bloom_prefilter_compact(
        postings, probes.where(is_shuffled), join_keys
    )

    def join_postings(probe_subset: DataFrame) -> DataFrame:
        shuffled = join_salted(
            filtered_postings,
            probe_subset.where(is_shuffled),
            join_keys,
            is_hot,
            doc_key,
        )
        return postings.join(
            F.broadcast(probe_subset.where(~is_shuffled)), join_keys
        ).union(shuffled)

    return join_postings


def _meets_impact_cutoff(postings: Postings) -> Column:
    return F.col("impact") >= F.col("cut") * postings.max_impact


def _in_stride_sample(postings: Postings) -> Column:
    """Sample one in every ``stride`` documents. A larger stride selects a subset of any smaller stride's sample."""
    return (F.col("stride") == 1) | (
        F.pmod(F.xxhash64(*postings.key), _STRIDE_SLOTS) * F.col("stride")
        < _STRIDE_SLOTS
    )


def _find_candidates(pairs: DataFrame, hit_columns: list[str]) -> DataFrame:
    """Return the in-scope documents that contain a leading term, with ``matched`` and ``score`` for those terms."""
    return (
        pairs.where(_DOC_TYPE_FILTER)
        .groupBy(*hit_columns, "required")
        .agg(F.expr("count(*) AS matched"), F.expr("sum(weight * impact) AS score"))
    )


def _find_single_term_hits(pairs: DataFrame, hit_columns: list[str]) -> DataFrame:
    """Like :func:`_find_candidates` for single-term queries. Each posting is a full hit, so no shuffle is needed."""
    return pairs.where(_DOC_TYPE_FILTER).select(
        *hit_columns, "required", F.lit(1), F.expr("weight * impact")
    )


def _look_up_trailing_terms(
    postings: Postings, trailing_probes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Add the trailing terms to each candidate's ``matched`` and ``score``, and compute its ``shared_score``."""
    join_keys = [*postings.key, "term"]
    lookups = join_skewed(
        candidates,
        trailing_probes.select("query", "term", "weight", "leads", "cut"),
        ["query"],
    )
    if postings.are_many:
        lookups = materialize(lookups)
        filtered_postings = bloom_prefilter_compact(postings.rows, lookups, join_keys)
    else:
        filtered_postings = join_skewed(
            postings.rows,
            trailing_probes.select("term").distinct(),
            ["term"],
            "left_semi",
        )
    impacts = filtered_postings.select(*join_keys, postings.impact.alias("impact"))
    already_scored = F.col("leads") & _meets_impact_cutoff(postings)
    return (
        lookups.join(prevent_broadcast(impacts), join_keys, "left")
        .withColumn("impact", F.when(~already_scored, F.col("impact")))
        .groupBy(*candidates.columns)
        .agg(
            F.expr("count(impact) AS more_matched"),
            F.expr("sum(weight * impact) AS more_score"),
        )
        .withColumns(
            {
                "matched": F.expr("matched + more_matched"),
                "score": F.expr("score + coalesce(more_score, 0D)"),
                "shared_score": F.expr("IF(split, more_score, NULL)"),
            }
        )
    )


def _split_off_common_terms(searches: DataFrame) -> DataFrame:
    """Split the OR searches for which looking up the common terms costs less than scanning them.

    More terms become common as the store grows, so a search is also split at each large frequency gap between
    its common terms. This limits the number of queries for the most frequent terms.
    """
    common_threshold = COMMON_TERM_DOCS.of(searches.sparkSession)
    posting_count_sql = "aggregate(slice(terms.doc_freq, {}, {}), 0D, (total, doc_freq) -> total + doc_freq)".format
    split_offsets_sql = f"""filter(sequence(0, size(terms) - 1), place -> place = 0 OR (
        required = 1 AND terms[place].doc_freq > {common_threshold}
        AND {posting_count_sql(1, "place")} * (size(terms) - place) * {_LOOKUP_COST} <= IF(
            get(terms, place - 1).doc_freq > {common_threshold},
            terms[place].doc_freq,
            {posting_count_sql("place + 1", "size(terms)")})))"""
    parts_sql = """inline(transform(firsts, (place, part) -> struct(
        slice(terms, place + 1, size(terms)) AS terms,
        coalesce(get(firsts, part + 1), leading) - place AS leading,
        part + 1 < size(firsts) AS split)))"""
    return searches.selectExpr("*", f"{split_offsets_sql} AS firsts").selectExpr(
        "* EXCEPT (terms, leading, firsts)", parts_sql
    )
