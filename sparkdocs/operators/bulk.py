"""Apply bulk requests and build their responses.

``parsed`` is the materialized output of :func:`~sparkdocs.sources.bulk_text.parse_bulk`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.operators.writes import index_and_delete
from sparkdocs.plans.balance import join_skewed, ensure_parallelism
from sparkdocs.plans.ordered import with_preceding_aggregates
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.bulk_text import parse_bulk
from sparkdocs.sources.schemas import ADDRESS_COLUMNS


def parse_calls(requests: DataFrame) -> DataFrame:
    """Deduplicate bulk requests by ``request_id``, parse them and materialize the result."""
    return materialize(
        parse_bulk(ensure_parallelism(requests.dropDuplicates(["request_id"])))
    )


def item_order() -> Column:
    return F.struct("request_id", "item_no")


def get_valid_items(parsed: DataFrame) -> DataFrame:
    """Return the valid items to apply to the document store."""
    return parsed.where("item_no IS NOT NULL AND reason IS NULL").drop(
        "status", "reason"
    )


def get_rejected_items(parsed: DataFrame) -> DataFrame:
    """Return invalid items and rejected requests (null ``item_no``), each with its ``reason``."""
    return parsed.where("reason IS NOT NULL").select("request_id", "item_no", "reason")


def summarise_calls(parsed: DataFrame) -> DataFrame:
    """Return each request's ``status`` and its counts of valid index, valid delete and invalid items."""
    return parsed.groupBy("request_id", "status").agg(
        F.expr("count_if(reason IS NULL AND op = 'index') AS index_items"),
        F.expr("count_if(reason IS NULL AND op = 'delete') AS delete_items"),
        F.expr("count_if(reason IS NOT NULL AND item_no IS NOT NULL) AS invalid_items"),
    )


def apply_items(docs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Apply all valid items in request order and return the updated document store."""
    return index_and_delete(docs, get_valid_items(parsed), item_order())


def get_item_results(docs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each item with its ``result``: created, replaced, deleted, not_found or invalid.

    Whether a document exists is determined by the previous item with the same key, falling back to the store.
    """
    item_columns = ["request_id", "item_no", "op", *ADDRESS_COLUMNS]
    previous_agg = (F.max, F.struct("request_id", "item_no", "op"))
    with_previous = with_preceding_aggregates(
        get_valid_items(parsed).select(*item_columns),
        ADDRESS_COLUMNS,
        ["request_id", "item_no"],
        previous=previous_agg,
    )
    result = F.expr(
        """CASE WHEN coalesce(previous.op = 'index', is_stored, false) THEN IF(op = 'index', 'replaced', 'deleted')
                ELSE IF(op = 'index', 'created', 'not_found') END"""
    )
    valid_items = join_skewed(
        with_previous,
        docs.select(*ADDRESS_COLUMNS, F.lit(True).alias("is_stored")),
        ADDRESS_COLUMNS,
        "left",
    )
    invalid_items = parsed.where("item_no IS NOT NULL AND reason IS NOT NULL").select(
        *item_columns, F.lit("invalid")
    )
    return valid_items.select(*item_columns, result.alias("result")).union(
        invalid_items
    )
