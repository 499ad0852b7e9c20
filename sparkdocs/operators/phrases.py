"""Suggest the most likely spelling correction for a whole query, using a language model of the corpus.

This is a noisy channel model (Mays, Damerau and Mercer, 1991). A bigram model gives the probability
of a rewrite, each edit adds a penalty, and the Viterbi algorithm finds the best sequence of
candidates. Context therefore disambiguates similar words and can even correct real-word errors.

Up to a constant, a rewrite's score is the sum of its words' unigram scores (``alone``), plus a
``lift`` for each bigram observed in the corpus. A candidate in no observed bigram can never beat
the one with the best unigram score, so only such candidates are pruned.
"""

import math
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sparkdocs.functions.columns import content_key
from sparkdocs.functions.scoring import SCORE_DECIMALS
from sparkdocs.functions.text import terms
from sparkdocs.operators.vocabulary import find_similar_terms
from sparkdocs.plans.balance import join_skewed, ensure_parallelism
from sparkdocs.plans.membership import bloom_prefilter_compact
from sparkdocs.plans.scratch import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The probability of a single typo, and the interpolation weight of the bigram versus the unigram estimate.
EDIT_PROBABILITY = 0.01
BIGRAM_WEIGHT = 0.6

# Pseudocount for out-of-vocabulary words, low enough that a correction with two edits is more likely.
UNKNOWN_COUNT = EDIT_PROBABILITY**3

_PATH = pa.struct({"score": pa.float64(), "text": pa.string(), "edits": pa.int32()})


def suggest_rewrites(
    docs: DataFrame, requests: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return the analyzed ``original_q`` and ``suggested_q``, ``edits`` and a log ``score`` per search with terms.

    Each word is either kept or replaced by a vocabulary term within ``max_distance`` edits. Searches with
    the same terms are deduplicated, and almost all bigrams that no rewrite could use are pruned before counting.
    """
    tokenized_docs = ensure_parallelism(docs).select(terms("text").alias("words"))
    unigrams = materialize(
        tokenized_docs.select(F.explode("words").alias("term")).groupBy("term").count()
    )
    total = unigrams.agg(F.sum("count")).first()[0] or 1
    searches = requests.select("search_id", terms("q").alias("tokens")).withColumn(
        "phrase", content_key("tokens")
    )
    phrases = searches.select("phrase", "tokens").distinct()
    positions = phrases.select(
        "phrase", F.posexplode(_pair_with_previous("tokens")).alias("at", "pair")
    ).selectExpr(
        "phrase", "at", "pair.previous AS previous_token", "pair.word AS token"
    )
    candidates = _find_candidates(
        positions.select("token").distinct(), unigrams, total, max_distance
    )
    token_pairs = positions.select("previous_token", "token").dropna().distinct()
    transitions = _find_observed_bigrams(
        token_pairs, candidates, _count_bigrams(tokenized_docs, candidates), total
    )
    best_unigrams = candidates.groupBy("token").agg(F.max("candidate").alias("best"))
    lattice = F.sort_array(
        F.collect_list(
            F.struct("at", "best", F.coalesce("links", F.array()).alias("links"))
        )
    )
    rewrites = (
        join_skewed(
            join_skewed(positions, best_unigrams, ["token"]),
            transitions,
            token_pairs.columns,
            "left",
        )
        .groupBy("phrase")
        .agg(
            F.arrow_udf(_find_best_paths, from_arrow_type(_PATH))(lattice).alias("best")
        )
    )
    return join_skewed(searches.distinct(), rewrites, ["phrase"]).select(
        "search_id",
        F.array_join("tokens", " ").alias("original_q"),
        F.ltrim("best.text").alias("suggested_q"),
        "best.edits",
        "best.score",
    )


def _pair_with_previous(words_col: str) -> Column:
    return F.transform(
        words_col,
        lambda word, i: F.struct(
            F.get(words_col, i - 1).alias("previous"), word.alias("word")
        ),
    )


def _find_candidates(
    tokens: DataFrame, unigrams: DataFrame, total: int, max_distance: int
) -> DataFrame:
    """Return every candidate ``word`` for each ``token``, with its ``count`` and a scored ``candidate`` struct."""
    similar_terms = find_similar_terms(
        tokens, unigrams.withColumnRenamed("count", "doc_freq"), max_distance
    )
    unknown_tokens = tokens.join(unigrams, F.col("token") == F.col("term"), "left_anti")
    candidates = similar_terms.selectExpr(
        "token", "term AS word", "doc_freq AS count", "distance AS edits"
    )
    candidates = candidates.union(
        unknown_tokens.select("token", "token", F.lit(UNKNOWN_COUNT), F.lit(0))
    )
    unigram_score = F.log(F.col("count") / total) + F.col("edits") * math.log(
        EDIT_PROBABILITY
    )
    candidate = F.struct(unigram_score.alias("alone"), "word", "edits").alias(
        "candidate"
    )
    return materialize(candidates.select("token", "word", "count", candidate))


def _count_bigrams(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    bigrams = docs.select(F.inline(_pair_with_previous("words"))).dropna()
    words = candidates.select("word").distinct()
    for column in ("previous", "word"):
        bigrams = bloom_prefilter_compact(bigrams, words.toDF(column), [column])
    return materialize(
        bigrams.groupBy("previous", "word").agg(F.count("*").alias("together"))
    )


def _find_observed_bigrams(
    token_pairs: DataFrame, candidates: DataFrame, bigrams: DataFrame, total: int
) -> DataFrame:
    """Return each token pair's ``links``: the candidate bigrams that occur in the corpus.

    To limit fan-out, each candidate for the first token is joined to its successors in the corpus or to
    the candidates for the second token, whichever set is smaller.
    """
    left = candidates.toDF("previous_token", "previous", "previous_count", "first")
    left = join_skewed(token_pairs, left, ["previous_token"])
    left = join_skewed(
        left,
        bigrams.groupBy("previous").agg(F.count("*").alias("followers")),
        ["previous"],
    )
    left = join_skewed(
        left, candidates.groupBy("token").agg(F.count("*").alias("choices")), ["token"]
    )
    left = ensure_parallelism(materialize(left))
    low_fanout = left.where("followers < choices")
    by_successor = join_skewed(
        low_fanout,
        bloom_prefilter_compact(bigrams, low_fanout, ["previous"]),
        ["previous"],
    )
    by_candidate = join_skewed(
        left.where("followers >= choices"), candidates, ["token"]
    )
    observed = join_skewed(
        bloom_prefilter_compact(by_successor, candidates, ["token", "word"]),
        candidates,
        ["token", "word"],
    )
    observed = observed.unionByName(
        join_skewed(by_candidate, bigrams, ["previous", "word"])
    )
    odds = (
        BIGRAM_WEIGHT
        / (1 - BIGRAM_WEIGHT)
        * F.col("together")
        / F.col("previous_count")
        * total
        / F.col("count")
    )
    transition = F.struct(
        "first", F.col("candidate").alias("second"), F.log1p(odds).alias("lift")
    )
    return observed.groupBy(*token_pairs.columns).agg(
        F.collect_list(transition).alias("links")
    )


def _find_best_paths(lattices: pa.Array) -> pa.Array:
    return pa.array([_find_best_path(lattice.as_py()) for lattice in lattices], _PATH)


def _find_best_path(lattice: list[dict]) -> tuple[float, str, int]:
    """Run Viterbi decoding for one search, keeping the best path ending in each word at each position."""

    def sort_key(path: tuple) -> tuple:
        return round(path[0], SCORE_DECIMALS), path[1]

    paths = {None: ((len(lattice) - 1) * math.log(1 - BIGRAM_WEIGHT), "", 0)}
    for position, next_position in zip(lattice, [*lattice[1:], {"links": []}]):
        best_path = max(paths.values(), key=sort_key)
        transitions = [
            (paths[link["first"]["word"]], link["second"], link["lift"])
            for link in position["links"]
        ]
        transitions += [
            (best_path, candidate, 0.0)
            for candidate in [
                position["best"],
                *(link["first"] for link in next_position["links"]),
            ]
        ]
        paths = {}
        for (score, text, edits), candidate, lift in transitions:
            path = (
                score + candidate["alone"] + lift,
                f"{text} {candidate['word']}",
                edits + candidate["edits"],
            )
            paths[candidate["word"]] = max(
                path, paths.get(candidate["word"], path), key=sort_key
            )
    return max(paths.values(), key=sort_key)
