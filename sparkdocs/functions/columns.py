"""Small general-purpose column helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often it is referenced.

    Spark does not eliminate common subexpressions across lambdas or conditional branches.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def null_as_false(condition: ColumnOrName) -> Column:
    """Return the condition with nulls coalesced to false."""
    return F.coalesce(as_column(condition), F.lit(False))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether a string is neither null nor empty."""
    return null_as_false(as_column(text) != "")


def fully_matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches a regex. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def content_hash(*columns: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of named columns. Null and empty hash differently, and array order matters."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def content_key(*columns: ColumnOrName) -> Column:
    """Return the first 128 bits of :func:`content_hash` as a compact join or grouping key."""
    return F.unhex(F.substring(content_hash(*columns), 1, 32))
