"""Find the strongest collocations per language using best-first branch and bound.

A phrase's score is the minimum Dice coefficient over its splits: twice its count divided by the summed counts
of the two parts. Phrases are extended one word at a time. Any phrase with prefix ``p`` occurs at most ``f(p)``
times, and its suffix after the first word ``w`` is at least as frequent as the phrase itself. Its score is
therefore at most ``2 f(p) / (f(w) + f(p))``, the *upper bound* of ``p``.

*Expanding* a phrase counts its one-word extensions to the right (its children) and to the left. These counts
determine whether it is mostly nested in a longer phrase. Each pass over the texts expands the
highest-priority frontier phrases across all languages. The search ends for a language once no phrase on its
frontier can match or exceed its top-k score threshold.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdocs.llm.corpus import store
from sparkdocs.llm.phrase_counts import (
    TokenBlock,
    BloomFilter,
    lead_flags,
    rolling_all,
    build_bloom_filter,
    count_phrases,
)
from sparkdocs.plans.balance import join_skewed, ensure_parallelism
from sparkdocs.plans.ordered import add_row_numbers

# Scores are fixed-point integers, in millionths.
SCORE_SCALE = 1_000_000

UNKNOWN_LANGUAGE = "und"

# Score thresholds are rounded down to multiples of this, giving at most 10,001 histogram bins per language.
_SCORE_BIN_WIDTH = 100

_PHRASE_KEY = ["lang", "phrase"]


class CollocationCriteria(NamedTuple):
    """Selection criteria for collocations.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is dropped if a
    longer one contains it and has at least ``nested_percent`` of its count. The best ``top`` are kept per language.
    """

    top: int = 2_000
    min_count: int = 30
    max_words: int = 4
    nested_percent: int = 80


def mine_collocations(
    docs: DataFrame,
    criteria: CollocationCriteria = CollocationCriteria(),
    lang_col: str = "lang",
) -> DataFrame:
    """Return ``(lang, rank, phrase, count, left_count, right_count, n_words, score)`` for each language's top phrases.

    Phrases do not span the punctuation ``.,;:!?`` or line breaks, and ASCII letters are lowercased. The left and
    right counts come from the lowest-scoring split (the earliest on ties), and ``n_words`` is the language's
    total word count. Phrases are ranked by score, then count, then byte order.

    A null language maps to ``und``. Null and empty texts are ignored, and duplicate rows are each counted. Long texts
    are processed in full, chunk by chunk. Empty input and languages without candidates produce no rows.
    """
    if criteria.max_words < 2 or min(criteria.top, criteria.min_count) < 1:
        raise ValueError(
            "max_words must be at least 2, and top and min_count at least 1"
        )
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    texts = ensure_parallelism(docs.select(lang, "text"))
    is_frequent = F.col("count") >= criteria.min_count
    words, word_totals = _count_words(texts, is_frequent)
    # Any frequent word could start a phrase with the maximum score, so expand them all in one pass.
    bigrams = store(_count_bigrams(texts, build_bloom_filter(words)).where(is_frequent))
    bigram_filter = build_bloom_filter(bigrams)
    known = words.unionByName(bigrams).withColumn("expanded", F.lit(False))
    for iteration in count():
        phrases = store(_score_candidates(known, criteria))
        # Top candidates may turn out to be nested, so search past rank ``top``, doubling the margin each iteration.
        depth = criteria.top + (criteria.top // 4 + 1) * 2**iteration
        with_thresholds = join_skewed(
            phrases, _compute_score_thresholds(phrases, criteria.top, depth), ["lang"]
        )
        frontier = store(_select_phrases_to_expand(with_thresholds))
        lengths = frontier.agg(F.collect_set(_phrase_length("phrase"))).first()[0]
        if not lengths:
            break
        extensions = _expand_frontier(
            texts, build_bloom_filter(frontier), lengths, bigram_filter
        ).where(is_frequent)
        known = store(_combine(known, extensions, frontier))
    top_candidates = store(with_thresholds.where("score >= needed AND NOT nested"))
    ranked = add_row_numbers(
        top_candidates,
        ["lang"],
        [F.desc("score"), F.desc("count"), "phrase"],
        "rank",
        store,
    )
    top_phrases = join_skewed(
        ranked.where(F.col("rank") <= criteria.top), word_totals, ["lang"]
    )
    count_cols = ["count", "left_count", "right_count", "n_words"]
    return top_phrases.select("lang", "rank", "phrase", *count_cols, "score")


def dice_coefficient(joint_count: Column, left: Column, right: Column) -> Column:
    """Compute the Dice coefficient in millionths, rounded down. Decimals keep it exact for any 64-bit counts."""
    return F.call_function(
        "div",
        _to_decimal(joint_count) * (2 * SCORE_SCALE),
        _to_decimal(left) + _to_decimal(right),
    )


def _to_decimal(number: Column) -> Column:
    return number.cast("decimal(20,0)")


def _phrase_length(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def _count_words(texts: DataFrame, is_frequent: Column) -> tuple[DataFrame, DataFrame]:
    """Return frequent word counts and ``n_words`` per language. Rare words are stored only as a total."""
    word_counts = count_phrases(texts, lambda _: {1: True}, 1)
    grouped = word_counts.groupBy(
        "lang", F.when(is_frequent, F.col("phrase")).alias("phrase")
    )
    words = store(grouped.agg(F.sum("count").alias("count")))
    return words.where("phrase IS NOT NULL"), words.groupBy("lang").agg(
        F.sum("count").alias("n_words")
    )


def _count_bigrams(texts: DataFrame, word_filter: BloomFilter) -> DataFrame:
    return count_phrases(
        texts, lambda block: {2: rolling_all(word_filter.passes(block, 1), 2)}, 2
    )


def _expand_frontier(
    texts: DataFrame, frontier: BloomFilter, lengths: list[int], links: BloomFilter
) -> DataFrame:
    """Count one-word left and right extensions of the frontier. Those with a rare bigram are rare, so are pruned."""

    def select_ngrams(block: TokenBlock) -> dict:
        is_frequent_bigram = links.passes(block, 2)
        masks = {}
        for length in lengths:
            on_frontier = frontier.passes(block, length)
            masks[length + 1] = (
                on_frontier | lead_flags(on_frontier, 1)
            ) & rolling_all(is_frequent_bigram, length)
        return masks

    return count_phrases(texts, select_ngrams, max(lengths) + 1)


def _combine(known: DataFrame, grown: DataFrame, frontier: DataFrame) -> DataFrame:
    """Merge in new counts and mark the frontier as expanded. Each pass gives complete counts, so none are summed."""
    expanded = frontier.withColumn("expanded", F.lit(True))
    rows = known.unionByName(grown.withColumn("expanded", F.lit(False))).unionByName(
        expanded, allowMissingColumns=True
    )
    return rows.groupBy(*_PHRASE_KEY).agg(
        F.max("count").alias("count"), F.max("expanded").alias("expanded")
    )


def _score_candidates(known: DataFrame, criteria: CollocationCriteria) -> DataFrame:
    """Score each candidate by its lowest-scoring split, and flag those known to be ``nested``.

    ``score`` is null while a part's count is missing, which only happens under an unexpanded prefix.
    For frontier phrases, ``promise`` is the highest score that expansion could add to or remove from the results.
    """
    split_expr = "cut -> array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - length))"
    parts = (
        known.withColumn("length", _phrase_length("phrase"))
        .where("length > 1")
        .selectExpr(
            "*",
            f"posexplode(flatten(transform(sequence(1, length - 1), {split_expr}))) AS (place, part)",
        )
    )
    part_counts = known.selectExpr("lang", "phrase AS part", "count AS part_count")
    is_nested = 100 * _to_decimal(
        F.col("count")
    ) >= criteria.nested_percent * _to_decimal(F.col("part_count"))
    # Propagate part counts to phrases and nested flags to parts in a single shuffle.
    messages = join_skewed(parts, part_counts, ["lang", "part"], "left").withColumn(
        "to_part",
        F.explode(F.when(is_nested, F.lit([False, True])).otherwise(F.lit([False]))),
    )

    def when_phrase_row(value: Column) -> Column:
        return F.when(~F.col("to_part"), value)

    def score_split(index: Column) -> Column:
        left, right = (F.get("parts.part_count", 2 * index + side) for side in (0, 1))
        score = dice_coefficient(F.col("count"), left, right)
        return F.struct(
            score.alias("score"),
            index.alias("cut"),
            left.alias("left_count"),
            right.alias("right_count"),
        )

    upper_bound = dice_coefficient(
        F.col("count"), F.col("parts")[0].part_count, F.col("count")
    )
    on_frontier = ~F.col("expanded") & (_phrase_length("phrase") < criteria.max_words)
    return (
        messages.groupBy("lang", F.expr("IF(to_part, part, phrase)").alias("phrase"))
        .agg(
            *(
                F.max(when_phrase_row(F.col(name))).alias(name)
                for name in ("count", "expanded")
            ),
            F.max("to_part").alias("nested"),
            F.sort_array(
                F.collect_list(when_phrase_row(F.struct("place", "part_count")))
            ).alias("parts"),
        )
        .where("count IS NOT NULL")
        .withColumn(
            "weakest",
            F.array_min(
                F.transform(
                    F.sequence(F.lit(0), _phrase_length("phrase") - 2), score_split
                )
            ),
        )
        .select("*", "weakest.*")
        .withColumn(
            "promise",
            F.when(
                on_frontier, F.greatest(upper_bound, F.expr("IF(nested, NULL, score)"))
            ),
        )
        .drop("parts", "weakest", "cut")
    )


def _compute_score_thresholds(phrases: DataFrame, top: int, depth: int) -> DataFrame:
    """Compute per-language thresholds at ranks ``top`` and ``depth``, and whether the frontier can reach the former.

    Thresholds come from a score histogram to avoid sorting phrases. A threshold is 0 if no phrase has that rank.
    """
    score = F.expr("IF(nested, NULL, score)")
    histogram = phrases.groupBy(
        "lang", (score - score % _SCORE_BIN_WIDTH).alias("level")
    ).agg(F.count(score).alias("size"), F.max("promise").alias("promise"))
    cumulative = histogram.withColumn(
        "last_rank",
        F.sum("size").over(Window.partitionBy("lang").orderBy(F.desc("level"))),
    )
    top_cutoff, depth_cutoff = (
        F.expr(f"coalesce(max(IF(last_rank >= {rank}, level, NULL)), 0)")
        for rank in (top, depth)
    )
    unfinished = F.max("promise") >= top_cutoff
    return cumulative.groupBy("lang").agg(
        top_cutoff.alias("needed"),
        depth_cutoff.alias("tried"),
        unfinished.alias("unfinished"),
    )


def _select_phrases_to_expand(with_thresholds: DataFrame) -> DataFrame:
    """Select the unexpanded phrases that can reach the ``tried`` threshold in each unfinished language.

    A phrase's suffixes are expanded with it, because scoring its children requires their counts.
    """
    suffixes = "transform(sequence(2, size(split(phrase, ' '))), kept -> substring_index(phrase, ' ', -kept))"
    selected = with_thresholds.where("unfinished AND (expanded OR promise >= tried)")
    exploded = selected.selectExpr(
        "lang",
        "expanded",
        f"explode(IF(expanded, array(phrase), {suffixes})) AS phrase",
    )
    return (
        exploded.groupBy(*_PHRASE_KEY)
        .agg(F.max("expanded").alias("expanded"))
        .where("NOT expanded")
        .select(*_PHRASE_KEY)
    )
