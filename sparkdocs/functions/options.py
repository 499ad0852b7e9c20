"""Parsers for loosely typed request options."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkdocs.functions.columns import ColumnOrName, as_column, null_as_false

ALL = "_all"
DEFAULT_PAGE_SIZE = 10

# Cap on offsets and page sizes, to prevent overflow. No result has this many rows, so larger values are equivalent.
_MAX_RANK = 2**50


def parse_comma_list(text: ColumnOrName) -> Column:
    """Split a comma-separated list, trimming the spaces around each entry."""
    return F.split(F.trim(text), " *, *")


def parse_name_list(text: ColumnOrName) -> Column:
    """Parse comma-separated names and deduplicate them. Null, ``''`` and ``'_all'`` return null, meaning all names."""
    return F.when(~F.trim(text).isin("", ALL), F.array_distinct(parse_comma_list(text)))


def explode_query_scopes() -> Column:
    """Explode ``indices`` into the ``scope`` join key: one row per index, or a single all-indices row if null."""
    return F.expr(
        "explode(coalesce(transform(indices, name -> '/' || name), array('')))"
    ).alias("scope")


def explode_doc_scopes() -> Column:
    """Emit one row for a document's ``index_name`` and one for all indices, to join with :func:`explode_query_scopes`."""
    return F.expr(
        "explode(IF(index_name IS NULL, array(''), array('/' || index_name, '')))"
    ).alias("scope")


def is_and_operator(operator: ColumnOrName) -> Column:
    """Check whether the operator is AND, ignoring case. Any other value means OR."""
    return null_as_false(F.upper(operator) == "AND")


def non_negative_or_default(
    number: ColumnOrName, default: float | None = None
) -> Column:
    """Return ``number``, or ``default`` if it is null, negative or NaN."""
    number = as_column(number)
    return F.when((number >= 0) & ~F.isnan(number), number).otherwise(default)


def page_bounds(offset: ColumnOrName, size: ColumnOrName) -> list[Column]:
    """Return the pagination columns ``skip`` and ``depth``. A page covers ``skip < rank <= depth``."""
    skip = F.least(non_negative_or_default(offset, 0), F.lit(_MAX_RANK))
    page_size = F.least(
        non_negative_or_default(size, DEFAULT_PAGE_SIZE), F.lit(_MAX_RANK)
    )
    return [skip.alias("skip"), (skip + page_size).alias("depth")]


def first_page_bounds(size: int = DEFAULT_PAGE_SIZE) -> list[Column]:
    """Return the page bounds for the top ``size`` hits."""
    return page_bounds(F.lit(0), F.lit(size))
