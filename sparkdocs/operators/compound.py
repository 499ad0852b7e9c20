"""Ranked search for compound queries: Boolean groups of required, optional and prohibited clauses, with
support for fuzzy, wildcard, proximity, range and boosted clauses.

Every leaf clause is rewritten to terms, the terms are joined with the postings, and the hits are
aggregated by group. Text clauses are scored with BM25 within their field, other clauses score 1,
and a group's score is the sum of its clause scores multiplied by its boost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdocs.functions import scoring
from sparkdocs.functions.clauses import (
    DEFAULT_FUZZINESS,
    KEYWORD_FIELDS,
    NUMBER_FIELDS,
    STRING_FIELDS,
    parse_clauses,
)
from sparkdocs.functions.columns import (
    ColumnOrName,
    evaluate_once,
    content_key,
    null_as_false,
)
from sparkdocs.functions.options import (
    DEFAULT_PAGE_SIZE,
    explode_query_scopes,
    explode_doc_scopes,
)
from sparkdocs.functions.predicates import matches_glob
from sparkdocs.functions.text import keyword_terms, terms
from sparkdocs.operators.field_search import field_postings, field_values
from sparkdocs.operators.matching import choose_join_strategy, parse_scope
from sparkdocs.operators.postings import MATCH_ALL_TERM
from sparkdocs.operators.vocabulary import find_similar_terms
from sparkdocs.plans.balance import join_skewed, prevent_broadcast, ensure_parallelism
from sparkdocs.plans.ranking import top_rows
from sparkdocs.plans.scratch import materialize

# N-gram length for prefiltering: a term must contain this many characters of a pattern's longest literal substring.
_GRAM_LENGTH = 3

# Materialize the hits after this many nesting levels to keep the plan small for deeply nested queries.
_LEVELS_PER_PLAN = 16

_TERM_KEY_COLUMNS = ["field", "term"]
_NEEDS_EXPANSION_SQL = "kind IN ('prefix', 'pattern', 'fuzzy')"


def saved_searches_to_requests(saved_searches: DataFrame) -> DataFrame:
    """Convert saved searches of kind ``syntax`` or ``json`` to requests for :func:`search_definitions`."""
    query_string = F.expr(
        "struct(struct(q AS query, default_op AS default_operator, '_all' AS default_field) AS query_string)"
    )
    definition = F.when(F.col("kind") == "json", F.col("q")).otherwise(
        F.to_json(query_string)
    )
    requests = saved_searches.withColumns(
        {"size": F.lit(DEFAULT_PAGE_SIZE), "definition": definition}
    )
    return requests.select("saved_id", "indices", "doc_types", "size", "definition")


def search_definitions(
    docs: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each request's top hits (``keys``, ``hit_rank``, ``doc_no``, ``score``) and the parse errors.

    Each request has a JSON ``definition``, ``indices``, ``doc_types`` and ``size``. Duplicate queries run once.
    """
    keyed_requests = requests.select(*keys, "definition", "size", *parse_scope())
    keyed_requests = keyed_requests.withColumn(
        "query", content_key("definition", "size", "indices", "doc_types")
    )
    queries = materialize(
        keyed_requests.drop(*keys)
        .distinct()
        .withColumn("read", parse_clauses(F.col("definition")))
    )
    parse_errors = join_skewed(
        keyed_requests, queries.select("query", "read.reason").dropna(), ["query"]
    ).select(*keys, "reason")

    leaves = materialize(_extract_leaf_clauses(queries))
    max_depth, limit, fields, expanded_fields = leaves.selectExpr(
        "coalesce(max(size(path)), 1)",
        "coalesce(max(size), 1)",
        "collect_set(IF(kind = 'range', NULL, field))",
        f"collect_set(IF({_NEEDS_EXPANSION_SQL}, field, NULL))",
    ).first()
    query_terms = _extract_literal_terms(leaves)
    if expanded_fields:
        query_terms = materialize(
            query_terms.union(
                _expand_terms(leaves, field_values(docs, expanded_fields))
            )
        )
    term_arrays = query_terms.selectExpr("array(term) AS terms")
    postings, dictionary = field_postings(
        field_values(docs, ["text", *fields]),
        term_arrays,
        _analyze_field_value("value"),
    )
    weighted_terms = join_skewed(query_terms, dictionary, _TERM_KEY_COLUMNS).withColumn(
        "weight", F.expr("weight / (1 + distance)")
    )
    leaf_terms = materialize(_with_scan_strategy(materialize(weighted_terms), leaves))
    hits = _combine_groups(
        _verify_leaf_hits(_find_leaf_hits(leaf_terms, postings), leaves, docs),
        max_depth,
    )
    ranked = top_rows(
        hits, ["query"], [scoring.score_desc()], ["doc_no"], limit, F.col("size")
    )
    return (
        join_skewed(keyed_requests, ranked, ["query"]).select(
            *keys, "hit_rank", "doc_no", "score"
        ),
        parse_errors,
    )


def _extract_leaf_clauses(queries: DataFrame) -> DataFrame:
    """Return one row per leaf clause, with its analyzed terms (``words``) and the number ``required`` to match."""
    exploded = queries.select(
        "query",
        "size",
        "indices",
        "doc_types",
        F.posexplode("read.leaves").alias("leaf", "clause"),
    )
    return (
        exploded.select("*", "clause.*")
        .withColumn("words", _analyze_field_value("text"))
        .withColumn(
            "required",
            F.expr(
                "IF(kind IN ('all', 'phrase', 'exact'), size(array_distinct(words)), 1)"
            ),
        )
        .drop("clause")
    )


def _analyze_field_value(value: ColumnOrName) -> Column:
    """Tokenize ``value`` with the analyzer for the row's ``field``."""
    return F.when(
        F.col("field").isin(*KEYWORD_FIELDS), keyword_terms(F.lower(value))
    ).otherwise(terms(value))


def _extract_literal_terms(leaves: DataFrame) -> DataFrame:
    """Return the terms of leaves that need no expansion. Range, match-all and termless exact leaves use ``MATCH_ALL_TERM``."""
    is_match_all = F.expr(
        "kind IN ('range', 'everything') OR kind = 'exact' AND size(words) = 0"
    )
    return leaves.where(f"NOT {_NEEDS_EXPANSION_SQL}").select(
        "query",
        "leaf",
        F.when(is_match_all, "text").otherwise(F.col("field")).alias("field"),
        F.explode(
            F.when(is_match_all, F.lit([MATCH_ALL_TERM])).otherwise(
                F.array_distinct("words")
            )
        ).alias("term"),
        F.lit(0).alias("distance"),
    )


def _expand_terms(leaves: DataFrame, values: DataFrame) -> DataFrame:
    """Expand prefix, pattern and fuzzy leaves to all matching vocabulary terms, with their edit ``distance``."""
    vocabulary = materialize(
        ensure_parallelism(values)
        .select("field", F.explode(_analyze_field_value("value")).alias("term"))
        .distinct()
    )
    leaf_tokens = leaves.where(_NEEDS_EXPANSION_SQL).select(
        "query", "leaf", "kind", "field", "slack", F.lower("text").alias("token")
    )
    has_low_fuzziness = F.expr(f"kind = 'fuzzy' AND slack <= {DEFAULT_FUZZINESS}")
    tokens = leaf_tokens.where(has_low_fuzziness).select("token").distinct()
    similar_terms = find_similar_terms(
        tokens, vocabulary.selectExpr("term", "0 AS doc_freq"), DEFAULT_FUZZINESS
    )
    columns = ["query", "leaf", *_TERM_KEY_COLUMNS, "distance"]
    fuzzy_matches = (
        join_skewed(leaf_tokens.where(has_low_fuzziness), similar_terms, ["token"])
        .where("distance <= slack")
        .select(*columns)
    )
    return fuzzy_matches.union(
        _expand_by_ngrams(leaf_tokens.where(~has_low_fuzziness), vocabulary)
        .select(*columns)
        .distinct()
    )


def _expand_by_ngrams(leaf_tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Match tokens to vocabulary terms, using an n-gram join to generate candidates.

    A term must contain a pattern's longest literal substring, or one of a fuzzy token's ``slack`` + 1 segments.
    """
    longest_literal = "array_max(transform(split(token, '[*?]'), run -> (length(run) AS width, run AS run))).run"
    width = "int(length(token) DIV (slack + 1L))"
    segments = f"""CASE WHEN kind = 'prefix' THEN array(token)
        WHEN kind = 'pattern' THEN array({longest_literal})
        ELSE transform(sequence(0, least(slack, length(token))), n -> substr(token, n * {width} + 1, {width})) END"""
    ngrams = f"""array_distinct(flatten(transform(sequence(1, length(term)),
                    at -> transform(sequence(0, {_GRAM_LENGTH}), width -> substr(term, at, width)))))"""
    candidates = join_skewed(
        vocabulary.selectExpr(*_TERM_KEY_COLUMNS, f"explode({ngrams}) AS gram"),
        leaf_tokens.selectExpr(
            "*",
            f"explode(array_distinct(transform({segments}, run -> left(run, {_GRAM_LENGTH})))) AS gram",
        ),
        ["field", "gram"],
    ).withColumn("distance", F.expr("IF(kind = 'fuzzy', levenshtein(token, term), 0)"))
    matches_pattern = matches_glob(F.col("term"), F.col("token"), any_one="?")
    matches_prefix_or_fuzzy = F.expr(
        "IF(kind = 'prefix', startswith(term, token), distance <= slack)"
    )
    return candidates.where(
        F.when(F.col("kind") == "pattern", matches_pattern).otherwise(
            matches_prefix_or_fuzzy
        )
    )


def _with_scan_strategy(leaf_terms: DataFrame, leaves: DataFrame) -> DataFrame:
    """Flag the ``lead`` terms (every hit contains at least one) and the terms cheap enough to ``scan``.

    Lead terms come from the root group's cheapest required clause, or else from all its optional clauses.
    A term with more postings than those is looked up for the candidate documents instead of being scanned.
    """
    rarest_term = F.min(F.struct("doc_freq", "term"))
    top_level_clause = "coalesce(get(path, 1), path[0])"
    costs = (
        leaves.join(
            leaf_terms.groupBy("query", "leaf").agg(
                F.sum("doc_freq").alias("postings"), rarest_term.alias("rarest")
            ),
            ["query", "leaf"],
            "left",
        )
        .withColumns(
            {
                "clause": F.expr(top_level_clause),
                "wanted": F.expr("NOT array_contains(path.role, 'must_not')"),
            }
        )
        .withColumn(
            "cost",
            F.expr(
                "IF(wanted, coalesce(IF(required > 1, rarest.doc_freq, postings), 0), 0)"
            ),
        )
        .withColumn(
            "clause_cost", F.sum("cost").over(Window.partitionBy("query", "clause"))
        )
    )
    query_window = Window.partitionBy("query")
    cheapest_clause = F.expr(
        "min(IF(clause.role = 'must', (clause_cost, clause), NULL))"
    ).over(query_window)
    leaf_plans = costs.select(
        "query",
        "leaf",
        "indices",
        "doc_types",
        F.when(F.col("required") > 1, F.col("rarest.term")).alias("only_term"),
        (
            F.col("wanted")
            & F.coalesce(cheapest_clause["clause"] == F.col("clause"), F.lit(True))
        ).alias("lead"),
        F.coalesce(
            cheapest_clause["clause_cost"], F.sum("cost").over(query_window)
        ).alias("budget"),
    )
    return join_skewed(leaf_terms, leaf_plans, ["query", "leaf"]).withColumns(
        {
            "lead": F.expr("lead AND coalesce(term = only_term, true)"),
            "scan": F.expr("doc_freq <= budget"),
        }
    )


def _find_leaf_hits(leaf_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute ``matched`` and ``score`` per leaf and in-scope document. Totals are complete for all candidate hits."""
    probes = leaf_terms.where("scan").select("*", explode_query_scopes())
    join_postings = choose_join_strategy(
        postings.select("*", explode_doc_scopes()),
        probes,
        [*_TERM_KEY_COLUMNS, "scope"],
        ["doc_no"],
    )

    def scan_postings(condition: str) -> DataFrame:
        return join_postings(probes.where(condition)).where(
            "doc_types IS NULL OR array_contains(doc_types, doc_type)"
        )

    candidates = scan_postings("lead").select("query", "doc_no").distinct()
    lookups = join_skewed(candidates, leaf_terms.where("NOT scan"), ["query"])
    lookup_hits = lookups.join(
        prevent_broadcast(postings), ["doc_no", *_TERM_KEY_COLUMNS]
    )
    hit_columns = ["query", "leaf", "doc_no", F.expr("weight * impact AS score")]
    term_hits = (
        scan_postings("scan")
        .select(*hit_columns)
        .union(lookup_hits.select(*hit_columns))
    )
    return term_hits.groupBy("query", "leaf", "doc_no").agg(
        F.count("*").alias("matched"), F.sum("score").alias("score")
    )


def _verify_leaf_hits(
    leaf_hits: DataFrame, leaves: DataFrame, docs: DataFrame
) -> DataFrame:
    """Keep hits that satisfy their leaf clause. Phrase, exact and range clauses are verified against the document."""
    hits = materialize(
        join_skewed(leaf_hits, leaves, ["query", "leaf"]).where("matched >= required")
    )
    needs_document = F.col("kind").isin("phrase", "exact", "range")

    def get_field_value(field_names: Sequence[str]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("field") == name, F.col("doc")[name])
                for name in field_names
            ]
        )

    is_match = (
        F.when(
            F.col("kind") == "range",
            get_field_value(NUMBER_FIELDS).between(F.col("low"), F.col("high")),
        )
        .when(F.col("kind") == "exact", get_field_value(STRING_FIELDS) == F.col("text"))
        .otherwise(
            evaluate_once(
                _analyze_field_value(get_field_value(STRING_FIELDS)), _has_phrase
            )
        )
    )
    doc_values = docs.select(
        "doc_no", F.struct(*STRING_FIELDS, *NUMBER_FIELDS).alias("doc")
    )
    verified_hits = (
        join_skewed(hits.where(needs_document), doc_values, ["doc_no"])
        .where(is_match)
        .drop("doc")
    )
    score = "IF(kind = 'exact', 1D, score) * element_at(path, -1).boost AS score"
    return (
        hits.where(~needs_document)
        .unionByName(verified_hits)
        .selectExpr("query", "size", "doc_no", "path", score)
    )


def _has_phrase(analyzed: Column) -> Column:
    """Check whether ``words`` occur in order with at most ``slack`` other terms between them."""

    def advance_match(num_matched: Column, position: Column) -> Column:
        return num_matched + null_as_false(
            F.get(analyzed, position) == F.get("words", num_matched)
        ).cast("int")

    def is_phrase_start(term: Column, position: Column) -> Column:
        end = (
            position
            + F.size("words")
            + F.least("slack", F.size(analyzed) - position)
            - 1
        )
        return (term == F.get("words", 0)) & (
            F.aggregate(F.sequence(position, end), F.lit(0), advance_match)
            == F.size("words")
        )

    return F.array_contains(F.transform(analyzed, is_phrase_start), True)


def _combine_groups(hits: DataFrame, max_depth: int) -> DataFrame:
    """Aggregate matching clauses into matching groups bottom-up, reusing one shuffle across levels."""
    hits = hits.repartition("query", "doc_no")
    for level in range(max_depth - 1, 0, -1):
        role = f"get(path, {level}).role"
        hits = (
            hits.groupBy(
                "query", "size", "doc_no", F.slice("path", 1, level).alias("path")
            )
            .agg(
                F.expr(f"count({role}) AS members"),
                F.expr(f"count_if({role} = 'must') AS musts"),
                F.expr(f"count_if({role} = 'must_not') AS forbidden"),
                F.sum("score").alias("score"),
            )
            .where(
                "members = 0 OR musts = element_at(path, -1).musts AND forbidden = 0"
            )
            .withColumn(
                "score",
                F.expr("score * IF(members = 0, 1, element_at(path, -1).boost)"),
            )
            .drop("members", "musts", "forbidden")
        )
        if level % _LEVELS_PER_PLAN == 0:
            hits = materialize(hits).repartition("query", "doc_no")
    return hits.drop("path")
