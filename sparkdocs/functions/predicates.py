"""Search predicates as boolean columns that can be combined with ``&``, ``|`` and ``~``.

Predicates never return null: a missing value does not match. Those that take ``tokens``
expect an array of terms, such as ``terms("title")``.
"""

import operator
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkdocs.functions.columns import null_as_false
from sparkdocs.functions.text import terms

COMPARISONS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def match(
    tokens: Column, text: str, require_all: bool = False, analyzer: Callable = terms
) -> Column:
    """Match any term of ``text``, or every term if ``require_all``. A query with no terms matches nothing."""
    query_terms = analyzer(F.lit(text))
    if require_all:
        return (F.size(query_terms) > 0) & (
            F.size(F.array_except(query_terms, tokens)) == 0
        )
    return null_as_false(F.arrays_overlap(tokens, query_terms))


def phrase(tokens: Column, text: str, open_ended: bool = False) -> Column:
    """Match the standard terms of ``text`` as an exact phrase. If ``open_ended``, the last term is a prefix."""
    query_terms = terms(F.lit(text))
    phrase_text = (
        F.rtrim(_join_and_pad_terms(query_terms))
        if open_ended
        else _join_and_pad_terms(query_terms)
    )
    return null_as_false(
        (F.size(query_terms) > 0) & _join_and_pad_terms(tokens).contains(phrase_text)
    )


def matches_prefix(value: Column, prefix: str) -> Column:
    """Check whether ``value`` starts with the literal ``prefix``."""
    return null_as_false(value.startswith(prefix))


def matches_wildcard(value: Column, pattern: str) -> Column:
    """Match the entire value against ``pattern``, where ``*`` matches any sequence and ``?`` one character."""
    first, *rest = [
        ".".join(map(re.escape, segment.split("?"))) for segment in pattern.split("*")
    ]
    # Atomic groups pin each middle segment to its earliest match, preventing catastrophic backtracking.
    middle = "".join(f"(?>.*?{segment})" for segment in rest[:-1] if segment)
    last = f".*{rest[-1]}" if rest else ""
    # Prefilter on the longest literal: a byte search rejects most values before they are decoded.
    longest_literal = max(re.split(r"[*?]", pattern), key=len)
    return null_as_false(
        value.contains(longest_literal) & value.rlike(rf"(?s)\A{first}{middle}{last}\z")
    )


def any_term_matches(
    tokens: Column, predicate: Callable[[Column, str], Column], pattern: str
) -> Column:
    """Check whether any term satisfies ``predicate``, such as :func:`matches_prefix` or :func:`matches_wildcard`."""
    return F.exists(tokens, lambda term: predicate(term, pattern))


def compare(value: Column, comparison: Column, bound: Column) -> Column:
    """Evaluate ``value <comparison> bound``, where the ``comparison`` column holds a key of :data:`COMPARISONS`."""
    return null_as_false(
        any_of(
            [
                (comparison == symbol) & op(value, bound)
                for symbol, op in COMPARISONS.items()
            ]
        )
    )


def matches_glob(name: Column, pattern: Column, any_one: str = "") -> Column:
    """Match ``name`` against a glob column, where ``*`` matches any sequence and ``any_one`` one character."""
    return null_as_false(F.regexp_like(name, glob_to_regex(pattern, any_one)))


def glob_to_regex(pattern: Column, any_one: str = "") -> Column:
    """Convert a glob to the regex used by :func:`matches_glob`. It does not backtrack over inner wildcards."""
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    if any_one:
        escaped = F.replace(escaped, F.lit("\\" + any_one), F.lit("."))
    with_atomic_groups = F.regexp_replace(escaped, r"\*([^*]*)(?=\*)", "(?>.{0,}?$1)")
    return F.concat(
        F.lit(r"(?s)\A"),
        F.replace(with_atomic_groups, F.lit("*"), F.lit(".*")),
        F.lit(r"\z"),
    )


def all_of(conditions: Sequence[Column]) -> Column:
    return _combine(conditions, operator.and_) if conditions else F.lit(True)


def any_of(conditions: Sequence[Column]) -> Column:
    return _combine(conditions, operator.or_) if conditions else F.lit(False)


def _combine(
    conditions: Sequence[Column], op: Callable[[Column, Column], Column]
) -> Column:
    """Combine conditions as a balanced tree, which keeps the expression shallow even for long lists."""
    mid = len(conditions) // 2
    return (
        op(_combine(conditions[:mid], op), _combine(conditions[mid:], op))
        if mid
        else conditions[0]
    )


def _join_and_pad_terms(tokens: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))
