"""Build a collection's vocabulary and fuzzy-match tokens against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.text import distinct_terms
from sparkdocs.operators.postings import compute_doc_frequencies
from sparkdocs.plans.balance import (
    fits_broadcast,
    join_skewed,
    prevent_broadcast,
    ensure_parallelism,
)
from sparkdocs.plans.membership import bloom_prefilter_compact
from sparkdocs.plans.ranking import top_rows

# Longer terms have too many deletion variants, so they are matched on segments instead.
_MAX_DELETION_TERM_LENGTH = 24

# Terms up to this length have such short deletion keys that very many terms can share one.
_SHORT_TERM_LENGTH = 4


def build_vocabulary(docs: DataFrame, field: str = "text") -> DataFrame:
    """Return every ``term`` in a field with its ``doc_freq``."""
    return compute_doc_frequencies(
        ensure_parallelism(docs).select(F.explode(distinct_terms(field)).alias("term"))
    )


def find_frequent_terms(docs: DataFrame, min_doc_fraction: float) -> DataFrame:
    """Return terms that occur in at least ``min_doc_fraction`` of documents, with ``doc_freq`` and ``doc_count``."""
    term_stats = build_vocabulary(docs).withColumn(
        "doc_count", F.lit(docs.count()).cast("long")
    )
    return term_stats.where(F.try_divide("doc_freq", "doc_count") >= min_doc_fraction)


def find_similar_terms(
    tokens: DataFrame, vocabulary: DataFrame, max_distance: int, best: int | None = None
) -> DataFrame:
    """Return ``term``, ``doc_freq`` and ``distance`` for terms within ``max_distance`` edits of each distinct ``token``.

    Equi-joins generate candidates with no false negatives, which are then verified by Levenshtein distance.
    If ``best`` is set, only the top ``best`` matches by distance, frequency and term are guaranteed to be returned.
    ``vocabulary`` is read several times, so it should be materialized.
    """
    use_deletions = F.length("term") <= _MAX_DELETION_TERM_LENGTH
    candidates = _join_on_deletions(
        tokens, vocabulary.where(use_deletions), max_distance, best
    ).unionByName(
        _join_on_segments(tokens, vocabulary.where(~use_deletions), max_distance)
    )
    with_distance = candidates.withColumn(
        "distance", F.levenshtein("token", "term", max_distance)
    )
    return with_distance.where("distance >= 0").distinct()


def _join_on_deletions(
    tokens: DataFrame, vocabulary: DataFrame, max_distance: int, best: int | None
) -> DataFrame:
    """Generate candidate pairs by joining on deletion variants.

    Words within edit distance d share a variant with at most d deletions from each (Mor and Fraenkel, 1982).
    """
    is_short = F.length("term") <= _SHORT_TERM_LENGTH
    short_keys = _generate_deletion_keys(
        vocabulary.where(is_short), "term", max_distance
    )
    if best is not None:
        # Terms that differ only at the deleted positions have the same distance to a token under
        # this alignment, so only the most frequent ones can be among its top matches.
        position_columns = [f"cut_{i}" for i in range(max_distance)]
        short_keys = top_rows(
            short_keys,
            ["key", "size", *position_columns],
            [F.desc("doc_freq")],
            ["term"],
            best,
        )
    long_keys = _generate_deletion_keys(
        ensure_parallelism(vocabulary).where(~is_short), "term", max_distance
    )
    term_keys = long_keys.select("key", "term", "doc_freq").union(
        short_keys.select("key", "term", "doc_freq")
    )
    token_keys = _generate_deletion_keys(
        tokens.where(F.length("token") <= _MAX_DELETION_TERM_LENGTH + max_distance),
        "token",
        max_distance,
    )
    token_keys = token_keys.select("key", "token")
    if fits_broadcast(token_keys, token_keys.columns):
        return term_keys.join(F.broadcast(token_keys), "key").drop("key")
    return join_skewed(
        bloom_prefilter_compact(term_keys, token_keys, ["key"]),
        prevent_broadcast(token_keys),
        ["key"],
    ).drop("key")


def _generate_deletion_keys(
    words: DataFrame, word_column: str, max_deletions: int
) -> DataFrame:
    """Explode each word into ``key`` variants with up to ``max_deletions`` characters removed.

    A deletion position past the end of the word is a no-op.
    """
    variants = words.withColumns(
        {"key": F.col(word_column), "size": F.length(word_column)}
    )
    start = "1"
    for i in range(max_deletions):
        position_column = f"cut_{i}"
        variants = variants.withColumn(
            position_column, F.expr(f"explode(sequence({start}, length(key) + 1))")
        )
        variants = variants.withColumn(
            "key",
            F.expr(
                f"left(key, {position_column} - 1) || substr(key, {position_column} + 1)"
            ),
        )
        start = position_column
    return variants


def _join_on_segments(
    tokens: DataFrame, vocabulary: DataFrame, max_distance: int
) -> DataFrame:
    """Generate candidate pairs by joining on term segments.

    After d edits, at least one of a term's d + 1 segments is intact and shifted by at most d (Li et al., 2011).
    """
    num_segments = max_distance + 1
    segment_indices = F.expr(f"explode(sequence(0, {max_distance}))")
    offsets = F.expr(f"explode(sequence(-{max_distance}, {max_distance}))")
    segment_length = f"CAST(size DIV {num_segments} AS INT)"
    term_keys = vocabulary.withColumns(
        {"size": F.length("term"), "piece": segment_indices}
    ).withColumn(
        "key", F.expr(f"substr(term, piece * {segment_length} + 1, {segment_length})")
    )
    token_keys = (
        tokens.where(F.length("token") > _MAX_DELETION_TERM_LENGTH - max_distance)
        .withColumns({"growth": offsets, "shift": offsets, "piece": segment_indices})
        .withColumn("size", F.length("token") + F.col("growth"))
        .withColumn(
            "key",
            F.expr(
                f"substr(token, piece * {segment_length} + 1 + shift, {segment_length})"
            ),
        )
    )
    return join_skewed(
        term_keys, prevent_broadcast(token_keys), ["size", "piece", "key"]
    ).select("token", "term", "doc_freq")
