"""Analyzers that tokenize text into an array of terms. Null text produces an empty array."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkdocs.functions.columns import ColumnOrName, as_column, evaluate_once

TERM_CHARACTER = r"[\p{L}\p{N}]"

Analyzer = Callable[[ColumnOrName], Column]


def terms(text: ColumnOrName) -> Column:
    """Apply the standard analyzer: lowercase the text and extract its alphanumeric tokens in order."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_CHARACTER + "+"), 0
    )


def whitespace_terms(text: ColumnOrName) -> Column:
    """Tokenize on ASCII whitespace, preserving case and punctuation."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)


def keyword_terms(text: ColumnOrName) -> Column:
    """Return the unmodified value as a single term, or no terms if it is empty."""
    return F.array_remove(F.array(F.coalesce(text, F.lit(""))), "")


ANALYZERS = {
    "standard": terms,
    "whitespace": whitespace_terms,
    "keyword": keyword_terms,
}


def distinct_terms(text: ColumnOrName) -> Column:
    """Return the distinct terms produced by the standard analyzer."""
    return F.array_distinct(terms(text))


def prefix_terms(tokens: Column, prefix: ColumnOrName) -> Column:
    """Format each term as ``prefix:term`` to avoid collisions across fields, indices or languages."""
    return F.transform(tokens, lambda term: F.concat(prefix, F.lit(":"), term))


def filter_terms(
    tokens: Column,
    stop_words: tuple[str, ...] = (),
    min_length: int = 1,
    max_length: int | None = None,
) -> Column:
    """Drop stop words, and terms whose length in code points is outside the inclusive limits."""

    def should_keep(term: Column) -> Column:
        has_valid_length = (
            F.length(term) >= min_length
            if max_length is None
            else F.length(term).between(min_length, max_length)
        )
        return has_valid_length & ~term.isin(*stop_words)

    return F.filter(tokens, should_keep)


def term_counts(tokens: ColumnOrName) -> Column:
    """Return one ``struct<term, tf, dl>`` per distinct term, with its term frequency and the document length.

    Sorting makes equal terms adjacent, so they can be counted within the row and
    building postings needs no shuffle.
    """

    def count_runs(sorted_terms: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                sorted_terms,
                lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i),
            )
        )
        return evaluate_once(
            run_ends,
            lambda ends: F.transform(
                ends,
                lambda end, run_index: F.struct(
                    F.get(sorted_terms, end).alias("term"),
                    (end - F.coalesce(F.get(ends, run_index - 1), F.lit(-1))).alias(
                        "tf"
                    ),
                    F.size(sorted_terms).alias("dl"),
                ),
            ),
        )

    return evaluate_once(F.sort_array(as_column(tokens)), count_runs)
