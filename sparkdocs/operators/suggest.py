"""Spelling suggestions from the store's vocabulary. Each distinct token is looked up once."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.options import non_negative_or_default, is_and_operator
from sparkdocs.functions.text import distinct_terms, terms
from sparkdocs.operators.counts import count_hits
from sparkdocs.operators.matching import parse_scope
from sparkdocs.operators.postings import build_postings
from sparkdocs.operators.vocabulary import find_similar_terms, build_vocabulary
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.ranking import top_rows
from sparkdocs.plans.scratch import materialize

MODES = ("missing", "always")

FIELDS = ("text", "title", "author")

_SUGGESTION_COLUMNS = (
    "search_id",
    "token",
    "suggestion_rank",
    "token_known",
    "suggestion",
    "distance",
    "doc_freq",
)


def suggest_terms(
    docs: DataFrame,
    requests: DataFrame,
    field: str = "text",
    mode: str = "missing",
    max_distance: int = 2,
    size: int = 5,
) -> DataFrame:
    """Return the closest alternative terms in ``field`` for each ``search_id`` and each ``token`` of its ``q``.

    Mode ``missing`` covers only tokens absent from the field's vocabulary; ``always`` covers every token.
    ``suggestion_rank`` is ordered by ``distance``, then descending ``doc_freq``, then ``suggestion``.
    """
    tokens = requests.select("search_id", F.explode(distinct_terms("q")).alias("token"))
    ranked = rank_suggestions(
        tokens, materialize(build_vocabulary(docs, field)), mode, max_distance, size
    )
    return join_skewed(tokens.distinct(), ranked, ["token"]).select(
        *_SUGGESTION_COLUMNS
    )


def suggest_terms_per_request(
    docs: DataFrame, requests: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Like :func:`suggest_terms`, with per-request ``suggest_field``, ``suggest_mode`` and ``suggest_size``.

    Null options default to ``text``, ``missing`` and 5 respectively. Fields not in :data:`FIELDS`
    produce no suggestions. Each requested field is analysed once.
    """
    tokens = requests.select(
        "search_id",
        F.coalesce("suggest_field", F.lit("text")).alias("field"),
        F.col("suggest_mode").eqNullSafe("always").alias("always"),
        non_negative_or_default("suggest_size", 5).alias("size"),
        F.explode(distinct_terms("q")).alias("token"),
    ).where(F.col("field").isin(*FIELDS) & (F.col("size") > 0))

    def suggest_for_field(field: str, always_suggest: bool, size: int) -> DataFrame:
        field_tokens = tokens.where(F.col("field") == field)
        vocabulary = materialize(build_vocabulary(docs, field))
        return join_skewed(
            field_tokens.distinct(),
            rank_suggestions(
                field_tokens, vocabulary, MODES[always_suggest], max_distance, size
            ),
            ["token"],
        )

    field_options = tokens.groupBy("field").agg(
        F.max("always"), F.max("size")
    ).collect() or [("text", False, 1)]
    suggestions = reduce(
        DataFrame.union, (suggest_for_field(*options) for options in field_options)
    )
    return suggestions.where(
        "suggestion_rank <= size AND (always OR NOT token_known)"
    ).select(*_SUGGESTION_COLUMNS)


def rank_suggestions(
    tokens: DataFrame, vocabulary: DataFrame, mode: str, max_distance: int, size: int
) -> DataFrame:
    """Return ranked suggestions for each distinct ``token`` from a materialized vocabulary."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    flagged_tokens = (
        tokens.select("token")
        .distinct()
        .join(vocabulary, F.col("token") == F.col("term"), "left")
        .select("token", F.col("term").isNotNull().alias("token_known"))
    )
    lookup_tokens = materialize(
        flagged_tokens if mode == "always" else flagged_tokens.where("NOT token_known")
    )
    # Fetch one extra candidate, because an in-vocabulary token is its own closest match.
    candidates = find_similar_terms(
        lookup_tokens, vocabulary, max_distance, best=size + 1
    ).where("distance > 0")
    ranked = top_rows(
        candidates,
        ["token"],
        ["distance", F.desc("doc_freq")],
        ["term"],
        size,
        rank="suggestion_rank",
    )
    return ranked.withColumnRenamed("term", "suggestion").join(lookup_tokens, "token")


def correct_searches(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Replace unknown tokens with the most frequent term at edit distance 1, and count hits before and after.

    Returns ``search_id``, ``corrected_q``, ``total_before`` and ``total_after`` for each corrected search.
    """
    vocabulary = materialize(build_vocabulary(docs))
    search_columns = ["search_id", "require_all", "indices", "doc_types"]
    tokens = requests.select(
        "search_id",
        is_and_operator("default_op").alias("require_all"),
        *parse_scope(),
        F.posexplode(terms("q")).alias("at", "token"),
    )
    corrections = rank_suggestions(
        tokens, vocabulary, "missing", max_distance=1, size=1
    ).select("token", "suggestion")
    corrected = materialize(
        join_skewed(tokens, corrections, ["token"], "left")
        .groupBy(*search_columns)
        .agg(
            F.expr(
                "sort_array(collect_set(struct(at, token, coalesce(suggestion, token) AS term))) AS words"
            )
        )
        .where("words.token != words.term")
        .selectExpr(
            *search_columns,
            "array_join(words.term, ' ') AS corrected_q",
            "words.token AS old",
            "words.term AS new",
        )
    )
    search_versions = corrected.selectExpr(
        *search_columns, "posexplode(array(old, new)) AS (after, terms)"
    )
    totals = (
        count_hits(
            build_postings(docs, search_versions, scored=False),
            search_versions,
            ["search_id", "after"],
        )
        .groupBy("search_id")
        .agg(
            F.expr("sum((1 - after) * total) AS total_before"),
            F.expr("sum(after * total) AS total_after"),
        )
    )
    return corrected.select("search_id", "corrected_q").join(totals, "search_id")
