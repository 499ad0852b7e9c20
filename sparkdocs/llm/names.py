"""Identify person names using corpus-wide capitalisation statistics.

A word is a *candidate* if any text uses it as a name. It is confirmed if it rarely appears in lower case in
the corpus, which distinguishes Okafor from Yesterday and Brown without a language-specific dictionary.
"""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.corpus import Columns, Corpus, block_column, store
from sparkdocs.llm.entities import (
    NAME_PREFILTER_PATTERN,
    NAME_TOKEN_REGEX,
    find_candidate_names,
)
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.membership import join_wanted

# Minimum ratio of capitalised to lowercase occurrences to confirm a name.
_CAPITALISED_RATIO = 4

# Leading and trailing punctuation to strip from tokens.
_PUNCTUATION = ".,;:!?()[]\"'«»“”„‘’¡¿"


def find_confirmed_names(corpus: Corpus) -> DataFrame:
    """Return ``(block, word, name)`` for each block that contains a confirmed name in title or upper case."""
    candidates_df = store(
        corpus.map(
            _extract_name_candidates, "name string, word string, case string"
        ).distinct()
    )
    if candidates_df.isEmpty():
        return candidates_df.selectExpr("0L AS block", "word", "name")
    counts_df = store(
        join_wanted(
            corpus.map(_count_words, "block long, word string, count long"),
            candidates_df,
            ["word"],
        )
    )
    title_count, lower_count = (
        F.sum(F.when(F.col("case") == case, F.col("count")))
        for case in ("title", "lower")
    )
    classified_df = counts_df.groupBy("name").agg(
        (title_count < _CAPITALISED_RATIO * lower_count).alias("is_common")
    )
    confirmed_df = join_skewed(
        counts_df.where(F.col("case") != "lower"),
        classified_df.where("is_common IS NOT TRUE"),
        ["name"],
    )
    return confirmed_df.select("block", "word", "name")


def _extract_name_candidates(block: pa.Table) -> Columns:
    texts = (
        block["text"]
        .filter(pc.match_substring_regex(block["text"], NAME_PREFILTER_PATTERN))
        .to_pylist()
    )
    names = sorted({name for text in texts for name in find_candidate_names(text)})
    return {
        "name": names * 3,
        "word": [*names, *map(str.upper, names), *map(str.lower, names)],
        "case": [case for case in ("title", "upper", "lower") for _ in names],
    }


def _count_words(block: pa.Table) -> Columns:
    """Count the occurrences of each name-like token and each standalone lowercase word in a block."""
    name_counter = Counter(
        word
        for text in block["text"].drop_null().to_pylist()
        for word in NAME_TOKEN_REGEX.findall(text)
    )
    token_counts = pc.value_counts(
        pc.list_flatten(pc.ascii_split_whitespace(block["text"]))
    )
    word_counts = pa.table(
        {
            "word": pc.utf8_trim(token_counts.field("values"), _PUNCTUATION),
            "count": token_counts.field("counts"),
        }
    )
    name_counts = pa.table(
        [list(name_counter), list(name_counter.values())], schema=word_counts.schema
    )
    counts = pa.concat_tables(
        [word_counts.filter(pc.utf8_is_lower(word_counts["word"])), name_counts]
    )
    return {
        "block": block_column(block, len(counts)),
        "word": counts["word"],
        "count": counts["count"],
    }
