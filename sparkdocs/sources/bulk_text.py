"""The bulk format: JSON Lines, where ``{"index": {...}}`` is followed by a source line and
``{"delete": {...}}`` is not. Parsing and serialization run entirely in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkdocs.functions.columns import evaluate_once
from sparkdocs.functions.json_values import (
    allow_duplicate_keys,
    as_integer,
    as_object,
    as_string,
    parse_json_lines,
)
from sparkdocs.plans.ordered import add_row_numbers
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.schemas import ADDRESS_COLUMNS, PLACE_TYPE, SOURCE_FIELDS

# Maps each column name to its JSON field in an action line.
_ACTION_FIELDS = {
    "index_name": "_index",
    "doc_type": "_type",
    "doc_id": "_id",
    "parent_id": "_parent",
    "routing": "_routing",
    "doc_version": "_version",
    "ts": "_timestamp",
    "ttl_ms": "_ttl",
    "doc_no": "_number",
}

_INDEX_ACTION_PREFIX = '{"index":'

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def parse_bulk(requests: DataFrame) -> DataFrame:
    """Parse deduplicated ``bulk_requests`` into one row per item.

    A request without items yields one row with a null ``item_no``. ``status`` applies to the whole request:
    ``accepted``, ``empty``, or ``refused`` if a line that should be an action is not one. Items have
    ``item_no``, ``op``, their address and the document columns. ``reason`` explains a refused request or
    an invalid item, and is null otherwise.
    """
    allow_duplicate_keys(requests.sparkSession)
    items = _split_into_items(requests)
    columns = _parse_item_address() | _parse_item_document()
    reason = F.expr(
        """CASE WHEN status = 'refused' THEN 'no action in non-blank line ' || bad_line
                WHEN status = 'empty' THEN NULL
                WHEN index_name IS NULL OR doc_type IS NULL OR doc_id IS NULL THEN 'incomplete address'
                WHEN op = 'index' AND source IS NULL THEN 'source is not a JSON object' END"""
    )
    return items.withColumns(columns).select(
        "request_id", "status", "item_no", "op", *columns, reason.alias("reason")
    )


def format_bulk_lines(docs: DataFrame, delete: Column | None = None) -> DataFrame:
    """Serialize each document as an index action and source line, or as a delete action where ``delete`` is true.

    Both lines share a row, so they are always written to the same file. Null fields are omitted.
    ``attrs`` is written as a string, which preserves it exactly even if it is not valid JSON.
    """
    source = F.to_json(
        F.struct(*[name for name in SOURCE_FIELDS if name in docs.columns])
    )
    text = F.concat_ws("\n", _format_action_line("index", docs.columns), source)
    if delete is not None:
        text = F.when(delete, _format_action_line("delete", ADDRESS_COLUMNS)).otherwise(
            text
        )
    return docs.select(text.alias("value"))


def assign_address_positions(addresses: DataFrame) -> DataFrame:
    """Add ``place``, the row number in address order that :func:`pack_bulk_requests` batches by."""
    return add_row_numbers(addresses, [], ADDRESS_COLUMNS, "place")


def pack_bulk_requests(
    docs: DataFrame, docs_per_request: int, is_placed: bool = False
) -> DataFrame:
    """Batch documents into bulk index requests ``(request_id, doc_count, body)``.

    Documents must have unique addresses and a ``source`` column. Every request except the last is full.
    Documents are batched in address order, so reruns produce the same requests. Only the addresses are sorted.
    Set ``is_placed`` if the documents already have the column from :func:`assign_address_positions`, which
    avoids materializing them and shuffling them twice.
    """
    source = F.to_json("source", _JSON_OPTIONS | {"ignoreNullFields": "false"})
    item = F.concat(
        _format_action_line("index", ADDRESS_COLUMNS), F.lit("\n"), source, F.lit("\n")
    )
    if is_placed:
        numbered_items = docs.select("place", item.alias("item"))
    else:
        items = materialize(docs.select(*ADDRESS_COLUMNS, item.alias("item")))
        numbered_items = items.join(
            assign_address_positions(items.select(*ADDRESS_COLUMNS)),
            list(ADDRESS_COLUMNS),
        )
    body = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "item")))["item"], ""
    )
    by_request = numbered_items.groupBy(
        F.expr(f"(place - 1) DIV {docs_per_request} + 1").alias("request_id")
    )
    return by_request.agg(F.count("*").alias("doc_count"), body.alias("body"))


def unpack_bulk_requests(requests: DataFrame, source_type: StructType) -> DataFrame:
    """Parse :func:`pack_bulk_requests` output into ``request_id``, address and ``source``. Fails on malformed JSON."""
    options = _JSON_OPTIONS | {"mode": "FAILFAST"}
    action_type = ",".join(f"{_ACTION_FIELDS[name]} string" for name in ADDRESS_COLUMNS)
    item = F.explode(F.regexp_extract_all("body", F.lit(r"[^\n]+\n[^\n]*"), 0))
    parsed = requests.withColumn("item", item).select(
        "request_id",
        F.from_json(
            F.substring_index("item", "\n", 1), f"index struct<{action_type}>", options
        ).alias("action"),
        F.from_json(F.substring_index("item", "\n", -1), source_type, options).alias(
            "source"
        ),
    )
    address_columns = [
        F.col(f"action.index.{_ACTION_FIELDS[name]}").alias(name)
        for name in ADDRESS_COLUMNS
    ]
    return parsed.select("request_id", *address_columns, "source")


def read_dump(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read documents with the given ``schema`` from files of index actions produced by :func:`format_bulk_lines`.

    The action line prefix is used as the record separator, so large files remain splittable and an action
    is never separated from its source line. A malformed record fails the read.
    """
    dtypes = dict(spark.createDataFrame([], schema).dtypes)
    action_fields = {
        name: field for name, field in _ACTION_FIELDS.items() if name in dtypes
    }
    action_type = ",".join(
        f"{field} {dtypes[name]}" for name, field in action_fields.items()
    )
    source_type = ",".join(
        f"{name} {dtype}" for name, dtype in dtypes.items() if name not in action_fields
    )
    options = _JSON_OPTIONS | {"mode": "FAILFAST"}
    # The reader strips the separator, so only the first record of each file still has the action prefix.
    record = F.when(F.col("value").startswith(_INDEX_ACTION_PREFIX), F.col("value"))
    lines = F.split(
        record.otherwise(F.concat(F.lit(_INDEX_ACTION_PREFIX), "value")), "\n"
    )
    is_complete = F.expr("size(array_remove(lines, '')) = 2")
    source = F.when(is_complete, F.get("lines", 1)).otherwise(
        F.raise_error("an action does not have one source line")
    )
    parsed = (
        spark.read.text(path, lineSep="\n" + _INDEX_ACTION_PREFIX)
        .select(lines.alias("lines"))
        .select(
            F.from_json(F.get("lines", 0), f"index struct<{action_type}>", options)[
                "index"
            ].alias("action"),
            F.from_json(source, source_type, options).alias("source"),
        )
    )
    return parsed.select(
        *[
            F.col(
                f"action.{action_fields[c]}" if c in action_fields else f"source.{c}"
            ).alias(c)
            for c in dtypes
        ]
    )


def _format_action_line(op: str, columns: Sequence[str]) -> Column:
    fields = [
        F.col(name).alias(field)
        for name, field in _ACTION_FIELDS.items()
        if name in columns
    ]
    return F.to_json(F.struct(F.struct(*fields).alias(op)), _JSON_OPTIONS)


def _split_into_items(requests: DataFrame) -> DataFrame:
    """Explode requests into items with ``op``, ``action`` and ``source``. A request without items keeps one row.

    A line's role depends on the preceding lines, so each request is encoded as one character per line: I or D
    if it looks like an index or delete action, and X otherwise. The line after an index action is always its
    source, which one left-to-right regex replacement marks as s. Any remaining X is where an action was expected.
    """
    roles = F.regexp_replace(
        F.array_join(F.transform("lines", _classify_line), ""), "I.", "Is"
    )
    status = F.expr(
        "CASE WHEN roles = '' THEN 'empty' WHEN contains(roles, 'X') THEN 'refused' ELSE 'accepted' END"
    )
    parsed = (
        requests.withColumn("lines", parse_json_lines("body"))
        .withColumn("roles", roles)
        .withColumns({"status": status, "bad_line": F.instr("roles", "X")})
    )
    line_pairs = F.transform(
        "lines", lambda line, i: F.array(line, F.get("lines", i + 1))
    )
    role_codes = F.regexp_extract_all("roles", F.lit("."), 0)
    items = F.array_compact(
        F.zip_with(role_codes, line_pairs, lambda role, pair: F.when(role != "s", pair))
    )
    rows = parsed.select(
        "*",
        F.posexplode_outer(F.when(F.col("status") == "accepted", items)).alias(
            "place", "pair"
        ),
    )
    action_line = F.col("pair")[0]
    next_line = F.col("pair")[1]
    return rows.withColumns(
        {
            "item_no": F.col("place") + 1,
            "op": F.map_keys(action_line)[0],
            "action": as_object(F.map_values(action_line)[0]),
            "source": F.when(F.map_contains_key(action_line, "index"), next_line),
        }
    )


def _classify_line(line: Column) -> Column:
    def is_action(op: str) -> Column:
        return (F.size(line) == 1) & as_object(line[op]).isNotNull()

    return F.when(is_action("index"), "I").when(is_action("delete"), "D").otherwise("X")


def _get_action_field(column: str) -> Column:
    return F.col("action")[_ACTION_FIELDS[column]]


def _parse_item_address() -> dict[str, Column]:
    defaults = {
        "index_name": F.col("default_index"),
        "doc_type": F.col("default_type"),
        "doc_id": F.expr(
            "IF(op = 'index', 'auto-' || request_id || '-' || item_no, NULL)"
        ),
    }
    return {
        name: F.coalesce(as_string(_get_action_field(name)), default)
        for name, default in defaults.items()
    }


def _parse_item_document() -> dict[str, Column]:
    """Extract declared fields as typed columns, and serialize all other source fields as JSON in ``attrs``."""
    source = F.col("source")
    declared_fields = [name for name in SOURCE_FIELDS if name != "attrs"]

    def serialize_attrs(extra_fields: Column) -> Column:
        raw_attrs = F.when(F.size(extra_fields) == 1, as_string(extra_fields["attrs"]))
        return F.coalesce(
            raw_attrs, F.when(F.size(extra_fields) > 0, F.to_json(extra_fields))
        )

    return {
        "parent_id": as_string(_get_action_field("parent_id")),
        "routing": as_string(_get_action_field("routing")),
        "ts": F.coalesce(
            as_string(_get_action_field("ts")).try_cast("timestamp_ntz"), "sent_at"
        ),
        "ttl_ms": as_integer(_get_action_field("ttl_ms")),
        **{name: as_string(source[name]) for name in ("author", "title", "text")},
        "tags": source["tags"].try_cast("array<string>"),
        "view_count": as_integer(source["view_count"]),
        "place": source["place"].try_cast(PLACE_TYPE),
        "attrs": evaluate_once(
            F.map_filter(source, lambda key, _: ~key.isin(declared_fields)),
            serialize_attrs,
        ),
    }
