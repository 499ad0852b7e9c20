"""Autocomplete prefixes with the terms that have the highest document frequency in the requested indices.

A short prefix matches much of the vocabulary, and the ranking differs for every set of indices. The threshold
algorithm of Cao and Wang (2004) avoids aggregating every match for each set. The k-th highest frequency in any
one index is a lower bound for the set's top k. Across ``m`` indices, at least one must contribute ``1/m`` of that
bound, so only terms that reach this threshold in some index are fully aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdocs.functions.columns import ColumnOrName, content_key
from sparkdocs.functions.options import (
    explode_query_scopes,
    parse_name_list,
    explode_doc_scopes,
)
from sparkdocs.functions.text import distinct_terms, terms
from sparkdocs.plans.balance import join_skewed, ensure_parallelism
from sparkdocs.plans.membership import join_wanted
from sparkdocs.plans.ranking import top_rows
from sparkdocs.plans.scratch import materialize


def explode_search_prefixes(requests: DataFrame) -> DataFrame:
    """Return ``search_id``, ``indices`` and ``prefix`` for every prefix of each distinct search's last term."""
    last_term = F.try_element_at(terms("q"), F.lit(-1)).alias("word")
    searches = (
        requests.select(
            "search_id", parse_name_list("indices").alias("indices"), last_term
        )
        .dropna(subset="word")
        .distinct()
    )
    return _with_prefixes(searches, "word", F.length("word")).drop("word")


def suggest_completions(
    docs: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    field: str = "text",
    size: int = 5,
) -> DataFrame:
    """Return ``keys``, ``prefix``, ``completion_rank``, ``completion`` and ``doc_freq`` for the top ``size`` completions.

    ``requests`` must have ``keys``, a non-empty ``prefix``, and ``indices``, an array of distinct names (null for
    all indices). Ties are broken in code point order. A prefix with no matching term returns no rows.
    """
    keyed_requests = requests.withColumn("indices", F.sort_array("indices")).withColumn(
        "ask", content_key("indices", "prefix")
    )
    queries = materialize(
        keyed_requests.select("ask", "indices", "prefix")
        .distinct()
        .select("ask", "prefix", explode_query_scopes())
    )
    doc_terms = ensure_parallelism(docs).select(
        "index_name", F.explode(distinct_terms(field)).alias("completion")
    )
    index_counts = (
        doc_terms.groupBy("index_name", "completion")
        .count()
        .select("*", explode_doc_scopes())
    )
    dictionary = materialize(
        index_counts.groupBy("scope", "completion").agg(
            F.sum("count").alias("doc_freq")
        )
    )
    scoped_candidates = join_skewed(
        _find_candidate_completions(queries, dictionary, size),
        queries.drop("prefix"),
        ["ask"],
    )
    grouped = join_skewed(
        scoped_candidates, dictionary, ["scope", "completion"]
    ).groupBy("ask", "completion")
    top_completions = _select_top_completions(
        grouped.agg(F.sum("doc_freq").alias("doc_freq")), ["ask"], size
    )
    return join_skewed(keyed_requests, top_completions, ["ask"]).select(
        *keys, "prefix", "completion_rank", "completion", "doc_freq"
    )


def _find_candidate_completions(
    queries: DataFrame, dictionary: DataFrame, size: int
) -> DataFrame:
    """Return each query key (``ask``) with every ``completion`` that could rank in its top ``size``.

    Terms are bucketed by log2 of their frequency, so the join skips the long tail of rare terms.
    """
    join_keys = ["scope", "prefix"]
    max_length = queries.agg(F.max(F.length("prefix"))).first()[0] or 1
    term_prefixes = _with_prefixes(
        dictionary, "completion", F.least(F.length("completion"), F.lit(max_length))
    )
    matching_terms = materialize(
        join_wanted(term_prefixes, queries.select(*join_keys).distinct(), join_keys)
    )
    kth_freq = F.max(
        F.when(F.col("completion_rank") == size, F.col("doc_freq")).otherwise(1)
    )
    freq_bounds = (
        _select_top_completions(matching_terms, join_keys, size)
        .groupBy(*join_keys)
        .agg(F.max("doc_freq").alias("top"), kth_freq.alias("last"))
    )
    query_window = Window.partitionBy("ask")
    probes = (
        join_skewed(queries, freq_bounds, join_keys)
        .withColumn(
            "share",
            F.ceil(F.max("last").over(query_window) / F.count("*").over(query_window)),
        )
        .where("share <= top")
        .withColumn(
            "octave", F.explode(F.sequence(_log2_bucket("share"), _log2_bucket("top")))
        )
    )
    candidates = join_skewed(
        probes,
        matching_terms.withColumn("octave", _log2_bucket("doc_freq")),
        [*join_keys, "octave"],
    )
    return candidates.where("doc_freq >= share").select("ask", "completion").distinct()


def _with_prefixes(df: DataFrame, term_column: str, max_length: Column) -> DataFrame:
    with_lengths = df.withColumn("prefix", F.explode(F.sequence(F.lit(1), max_length)))
    return with_lengths.withColumn("prefix", F.left(term_column, "prefix"))


def _select_top_completions(counts: DataFrame, keys: list[str], size: int) -> DataFrame:
    return top_rows(
        counts, keys, [F.desc("doc_freq")], ["completion"], size, rank="completion_rank"
    )


def _log2_bucket(count: ColumnOrName) -> Column:
    return F.length(F.bin(count))
