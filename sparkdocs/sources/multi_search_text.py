"""The multi-search format: pairs of JSON lines, each a header with the scope followed by a search definition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.json_values import (
    allow_duplicate_keys,
    as_integer,
    as_string,
    get_at_path,
    parse_json_lines,
)
from sparkdocs.functions.options import DEFAULT_PAGE_SIZE, non_negative_or_default


def parse_multi_search(requests: DataFrame) -> DataFrame:
    """Parse deduplicated ``multi_search_requests`` into one row per line pair, numbered by ``item_no``.

    Each row has the scope (``indices`` and ``doc_types``), ``size``, the ``definition`` as JSON, and the
    ``q`` and ``default_op`` of its query string. ``reason`` explains why a pair is not a valid query-string
    search, and is null otherwise. An invalid pair never affects the other pairs.
    """
    allow_duplicate_keys(requests.sparkSession)
    request_columns = ["request_id", "default_indices", "default_types"]
    pairs = F.transform(
        "lines",
        lambda line, i: F.when(
            i % 2 == 0,
            F.struct(line.alias("header"), F.get("lines", i + 1).alias("body")),
        ),
    )
    header = F.col("pair.header")
    body = F.col("pair.body")

    def get_query_string_field(field: str) -> Column:
        return as_string(get_at_path(body["query"], F.lit(["query_string", field])))

    reason = F.expr("""CASE WHEN pair.header IS NULL THEN 'header is not a JSON object'
                WHEN pair.body IS NULL THEN 'definition is missing or not a JSON object'
                WHEN q IS NULL THEN 'definition has no query string' END""")
    return (
        requests.select(*request_columns, parse_json_lines("body").alias("lines"))
        .select(
            *request_columns, F.posexplode(F.array_compact(pairs)).alias("at", "pair")
        )
        .withColumn("q", get_query_string_field("query"))
        .select(
            "request_id",
            (F.col("at") + 1).alias("item_no"),
            F.coalesce(as_string(header["index"]), "default_indices").alias("indices"),
            F.coalesce(as_string(header["type"]), "default_types").alias("doc_types"),
            non_negative_or_default(as_integer(body["size"]), DEFAULT_PAGE_SIZE).alias(
                "size"
            ),
            F.when(header.isNotNull(), F.to_json(body["query"])).alias("definition"),
            "q",
            get_query_string_field("default_operator").alias("default_op"),
            reason.alias("reason"),
        )
    )
