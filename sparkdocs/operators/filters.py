"""Match a table of nested JSON query definitions in a single scan of the store.

Executors compile each definition into *steps*: a predicate plus the step to jump to if it is true or false.
Definitions are indexed by *anchors*, the join keys of a few predicates chosen so that every match satisfies
at least one. A document's join keys are its terms, its exact field values and the log-scale bucket of its view
count. An equi-join pairs each document with only its candidate definitions, whose steps are then evaluated.
"""

import itertools
import json
import math
import sys
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sparkdocs.functions.columns import content_key
from sparkdocs.functions.text import distinct_terms, prefix_terms
from sparkdocs.operators.postings import MATCH_ALL_TERM
from sparkdocs.plans.balance import join_skewed, ensure_parallelism
from sparkdocs.plans.membership import join_wanted, filter_after_join
from sparkdocs.plans.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXT_FIELDS = ("author", "title", "text")
DEFINITION_FIELDS = (*TEXT_FIELDS, "index_name", "doc_type")

_LONG_RANGE = (-(2**63), 2**63 - 1)

# Terminal states of step evaluation: match and no match.
_HOLDS, _FAILS = -1, -2

# Estimated fraction of documents matching a predicate on a low-cardinality field. Only used to choose anchors.
_FIELD_SELECTIVITY = {"index_name": 0.1, "view_count": 0.2, "doc_type": 0.3}

_COMPILED_DEFINITION_SCHEMA = """reason string, is_anchored boolean, steps array<struct<
    number: int, if_true: int, if_false: int, kind: string, field: string, value: string,
    lowest: long, highest: long, is_anchor: boolean>>"""


class QueryParseError(ValueError):
    """Raised when a saved search has invalid syntax for its query type."""


class FilterResult(NamedTuple):
    """``matches`` has ``saved_id`` and ``doc_no``; ``unreadable`` has ``saved_id`` and the parse error ``reason``."""

    matches: DataFrame
    unreadable: DataFrame


def match_definitions(docs: DataFrame, saved_searches: DataFrame) -> FilterResult:
    """Match JSON definitions made of ``match_all``, ``term``, ``match``, ``range`` and nested ``bool`` clauses.

    Predicates on a null field are false. Duplicate definitions are evaluated once, and only referenced text
    fields are read. A definition that can match when all of its predicates are false has no anchors and is
    evaluated against every document.
    """
    requests = saved_searches.select(
        "saved_id", "q", content_key("q").alias("definition")
    )
    compiled = (
        requests.select("definition", "q")
        .distinct()
        .withColumn("flat", _compile_definitions(F.col("q")))
    )
    definitions = materialize(compiled.select("definition", "flat.*"))
    predicates = definitions.select(F.inline("steps")).where("kind IS NOT NULL")
    predicate_fields = predicates.agg(F.collect_set(F.struct("kind", "field"))).first()[
        0
    ]
    candidates = join_wanted(
        _extract_document_keys(docs, predicate_fields),
        materialize(_index_definitions_by_anchor(definitions)),
        ["anchor"],
    )
    matches = filter_after_join(
        candidates, _evaluate_steps() == _HOLDS, ["definition", "doc_no"]
    ).distinct()
    parse_errors = definitions.where("reason IS NOT NULL").select(
        "definition", "reason"
    )
    request_keys = requests.drop("q")
    return FilterResult(
        join_skewed(matches, request_keys, ["definition"]).select("saved_id", "doc_no"),
        join_skewed(request_keys, parse_errors, ["definition"]).select(
            "saved_id", "reason"
        ),
    )


def _build_join_keys(
    kind: Column, field: Column, value: Column, lowest: Column, highest: Column
) -> Column:
    """Build the join keys of a predicate or document. A document shares a key with every predicate it satisfies."""

    def to_log_bucket(number: Column) -> Column:
        return (
            F.signum(number) * F.floor(F.log2(F.abs(number.cast("double")) + 1))
        ).cast("int")

    range_buckets = F.sequence(to_log_bucket(lowest), to_log_bucket(highest)).cast(
        "array<string>"
    )
    keys = (
        F.when(kind == "term", F.array(F.concat(F.lit("="), F.sha2(value, 256))))
        .when(kind == "match", distinct_terms(value))
        .when(kind == "range", range_buckets)
    )
    return prefix_terms(F.coalesce(F.array_compact(keys), F.array()), field)


def _index_definitions_by_anchor(definitions: DataFrame) -> DataFrame:
    """Return one row per valid definition and ``anchor``, with the values in ``steps`` replaced by join ``keys``."""

    def with_join_keys(step: Column) -> Column:
        keys = _build_join_keys(
            step.kind, step.field, step.value, step.lowest, step.highest
        )
        return step.withField("keys", keys).dropFields("kind", "field", "value")

    keyed_definitions = definitions.where("reason IS NULL").withColumn(
        "steps", F.transform("steps", with_join_keys)
    )
    anchor_keys = F.array_distinct(
        F.flatten(F.filter("steps", lambda step: step.is_anchor)["keys"])
    )
    anchors = F.when(F.col("is_anchored"), anchor_keys).otherwise(
        F.lit([MATCH_ALL_TERM])
    )
    return keyed_definitions.select(
        "definition", "steps", F.explode(anchors).alias("anchor")
    )


def _extract_document_keys(
    docs: DataFrame, predicate_fields: list[tuple[str, str]]
) -> DataFrame:
    """Return ``doc_no``, ``view_count`` and the join keys per (kind, field) as ``offered``, exploded to ``anchor``."""
    view_count = F.col("view_count")
    keys = [
        _build_join_keys(
            F.lit(kind),
            F.lit(field),
            F.col(field).cast("string"),
            view_count,
            view_count,
        )
        for kind, field in predicate_fields
    ]
    doc_keys = ensure_parallelism(docs).select(
        "doc_no", view_count, F.concat(F.lit([MATCH_ALL_TERM]), *keys).alias("offered")
    )
    return doc_keys.withColumn("anchor", F.explode_outer("offered"))


def _evaluate_steps() -> Column:
    def apply_step(state: Column, step: Column) -> Column:
        in_range = F.col("view_count").between(step.lowest, step.highest)
        is_satisfied = F.when(
            step.lowest.isNull(), F.arrays_overlap(step["keys"], "offered")
        ).otherwise(in_range)
        return (
            F.when(step.number != state, state)
            .when(is_satisfied, step.if_true)
            .otherwise(step.if_false)
        )

    return F.aggregate("steps", F.lit(0), apply_step)


def _compile_definitions(query_json: Column) -> Column:
    """Compile each definition into ``steps`` and an ``is_anchored`` flag, or the ``reason`` it failed to parse."""
    schema = StructType.fromDDL(_COMPILED_DEFINITION_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def try_compile(text: str | None) -> dict:
        try:
            return _with_anchors(_compile_steps(text))
        except QueryParseError as error:
            return {"reason": str(error)}

    @F.arrow_udf(schema)
    def compile_batch(batch: pa.Array) -> pa.Array:
        return pa.array([try_compile(text) for text in batch.to_pylist()], arrow_type)

    return compile_batch(query_json)


def _compile_steps(text: str | None) -> list[dict]:
    """Compile a definition of any depth into steps that only jump forward. A step without a predicate is false."""
    try:
        stack = [(json.loads(text or "", parse_float=Decimal), 0, _HOLDS, _FAILS)]
    except (ValueError, ArithmeticError, RecursionError) as error:
        raise QueryParseError(f"broken JSON: {error}") from error
    step_ids, steps = itertools.count(1), []
    while stack:
        clause, step_id, if_true, if_false = stack.pop()
        kind, body = _get_single_entry(clause)
        step = {"number": step_id, "if_true": _FAILS, "if_false": if_false}
        if kind == "bool" and _has_allowed_keys_and_types(
            body, ("must", "must_not", "should"), (list,)
        ):
            step["if_false"], children = _link_bool_clauses(
                body, step_ids, if_true, if_false
            )
            stack += children
        elif kind == "match_all" and body == {}:
            step["if_false"] = if_true
        elif predicate := _parse_predicate(kind, body):
            step |= {"if_true": if_true, **predicate}
        steps.append(step)
    return steps


def _link_bool_clauses(
    body: dict, step_ids: Iterator[int], if_true: int, if_false: int
) -> tuple[int, list[tuple]]:
    """Number and link a ``bool`` clause's children in reverse evaluation order. Return the entry step and children."""
    children, next_step = [], if_false
    for clause, step_id in zip(body.get("should", []), step_ids):
        children.append((clause, step_id, if_true, next_step))
        next_step = step_id
    if body.get("must") or not body.get("should"):
        next_step = if_true
    for occurrence in ("must_not", "must"):
        for clause, step_id in zip(body.get(occurrence, []), step_ids):
            children.append(
                (
                    clause,
                    step_id,
                    *(
                        (next_step, if_false)
                        if occurrence == "must"
                        else (if_false, next_step)
                    ),
                )
            )
            next_step = step_id
    return next_step, children


def _parse_predicate(kind: str, body) -> dict | None:
    """Parse a leaf clause into a field predicate, or return None if it is unsatisfiable."""
    if kind in ("term", "match", "range"):
        field, value = _get_single_entry(body)
        if (
            kind == "range"
            and field == "view_count"
            and _has_allowed_keys_and_types(
                value, ("gt", "gte", "lt", "lte"), (int, Decimal)
            )
        ):
            lowest, highest = _to_integer_bounds(value)
            return (
                {"kind": kind, "field": field, "lowest": lowest, "highest": highest}
                if lowest <= highest
                else None
            )
        if kind != "range" and field in DEFINITION_FIELDS and isinstance(value, str):
            return {
                "kind": kind,
                "field": field,
                "value": value.encode(errors="replace").decode(),
            }
    raise QueryParseError(f"unknown or malformed clause {kind!a}")


def _with_anchors(steps: list[dict]) -> dict:
    """Mark selective predicates as anchors so that every path to a match satisfies at least one.

    A backward pass estimates each step's cost: the fraction of documents selected by anchoring all paths from it.
    A forward pass makes a predicate an anchor if that is cheaper than anchoring its true branch.
    """
    costs = {_HOLDS: math.inf, _FAILS: 0.0}
    for step in reversed(steps):
        costs[step["number"]] = costs[step["if_false"]] + min(
            costs[step["if_true"]], _estimate_selectivity(step)
        )
    unanchored = {0}
    for step in steps:
        if step["number"] in unanchored:
            step["is_anchor"] = _estimate_selectivity(step) < costs[step["if_true"]]
            unanchored |= {
                step["if_false"],
                _FAILS if step["is_anchor"] else step["if_true"],
            }
    return {"steps": steps, "is_anchored": _HOLDS not in unanchored}


def _estimate_selectivity(step: dict) -> float:
    """Estimate selectivity, assuming exact values are rarest and longer words are rarer than shorter ones."""
    if step.get("field") in _FIELD_SELECTIVITY:
        return _FIELD_SELECTIVITY[step["field"]]
    return (
        sum(len(word) ** -2 for word in step["value"].split())
        if step.get("kind") == "match"
        else 1e-3
    )


def _get_single_entry(value) -> tuple:
    if not isinstance(value, dict) or len(value) != 1:
        raise QueryParseError("expected an object with exactly one member")
    return next(iter(value.items()))


def _has_allowed_keys_and_types(
    value, keys: tuple[str, ...], types: tuple[type, ...]
) -> bool:
    return isinstance(value, dict) and all(
        key in keys and type(member) in types for key, member in value.items()
    )


def _to_integer_bounds(bounds: dict) -> tuple[int, int]:
    """Convert range bounds to inclusive integer bounds. Large counts would lose precision in floating point."""
    lowest, highest = _LONG_RANGE
    for op, bound in bounds.items():
        bound = min(max(bound, _LONG_RANGE[0] - 1), _LONG_RANGE[1] + 1)
        if op.startswith("g"):
            lowest = max(
                lowest, math.ceil(bound) if op == "gte" else math.floor(bound) + 1
            )
        else:
            highest = min(
                highest, math.floor(bound) if op == "lte" else math.ceil(bound) - 1
            )
    return lowest, highest
