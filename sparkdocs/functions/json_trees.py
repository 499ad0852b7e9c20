"""Flatten an arbitrarily nested JSON object into nodes, and rebuild the object from them.

Spark's JSON functions cannot recurse and do not preserve number formatting (``1`` versus
``1.0``), so these two row-level operations run in Python on Arrow batches.
"""

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOO_DEEP = "too deep"

_NODES_TYPE = pa.list_(
    pa.struct(
        [("path", pa.list_(pa.string())), ("kind", pa.string()), ("text", pa.string())]
    )
)


class _RawJson(str):
    """A JSON fragment that is serialized verbatim."""


class _RawLong(_RawJson):
    """The source text of a number with no fraction or exponent."""


class _RawDouble(_RawJson):
    """The source text of a number with a fraction or exponent."""


_KIND_BY_TYPE = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    _RawLong: "long",
    _RawDouble: "double",
}


def flatten_json(text: Column) -> Column:
    """Flatten a JSON object into ``array<struct<path, kind, text>>``, with one node per member at any depth.

    ``path`` is the array of keys. ``kind`` is object, array, string, boolean, long, double or null.
    ``text`` holds strings unescaped and other values as JSON; it is null for objects, whose
    members get their own nodes. Arrays are not flattened, and duplicate keys keep the last value.
    Returns null unless the input is exactly one JSON object. Input that exceeds the recursion limit
    of Python's decoder returns a single node of kind :data:`TOO_DEEP`.
    """
    return F.arrow_udf(
        _flatten_batch, "array<struct<path:array<string>,kind:string,text:string>>"
    )(text)


def unflatten_json(nodes: Column) -> Column:
    """Rebuild a JSON object from its nodes, with sorted keys. This is the inverse of :func:`flatten_json`."""
    return F.arrow_udf(_unflatten_batch, "string")(F.sort_array(nodes))


def _flatten_batch(texts: pa.Array) -> pa.Array:
    decoder = json.JSONDecoder(
        parse_int=_RawLong, parse_float=_RawDouble, parse_constant=_reject_constant
    )
    return pa.array(
        [_flatten(decoder, text) for text in texts.to_pylist()], _NODES_TYPE
    )


def _flatten(decoder: json.JSONDecoder, text: str | None) -> list[tuple] | None:
    try:
        root = decoder.decode(text or "null")
    except ValueError:
        return None
    except RecursionError:
        return [([], TOO_DEEP, None)]
    return list(_iter_nodes(root)) if isinstance(root, dict) else None


def _iter_nodes(root: dict):
    stack = [([], root)]
    while stack:
        parent_path, members = stack.pop()
        for key, value in members.items():
            path = [*parent_path, _replace_lone_surrogates(key)]
            kind = _KIND_BY_TYPE.get(type(value), "null")
            if kind == "object":
                stack.append((path, value))
                yield path, kind, None
            else:
                yield path, kind, _replace_lone_surrogates(
                    value if kind == "string" else _serialize_json(value)
                )


def _unflatten_batch(node_lists: pa.Array) -> pa.Array:
    return pa.array(
        [_unflatten(nodes or []) for nodes in node_lists.to_pylist()], pa.string()
    )


def _unflatten(nodes: list[dict]) -> str:
    """Serialize nodes as a JSON object. They must be sorted by path so that parents precede their children."""
    parts, depth = ["{"], 1
    for node in nodes:
        levels_to_close = depth - len(node["path"])
        if levels_to_close or parts[-1] != "{":
            parts.append("}" * levels_to_close + ",")
        value = {"object": "{", "string": _serialize_json(node["text"])}.get(
            node["kind"], node["text"]
        )
        parts += [_serialize_json(node["path"][-1]), ":", value]
        depth = len(node["path"]) + (node["kind"] == "object")
    return "".join(parts) + "}" * depth


def _serialize_json(value) -> str:
    """Serialize like ``json.dumps``, but with no depth limit and with number formatting preserved."""
    parts, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, list):
            items = [item for member in value for item in (_RawJson(","), member)]
            stack += reversed([_RawJson("["), *items[1:], _RawJson("]")])
        elif isinstance(value, dict):
            items = [
                item
                for key, member in value.items()
                for item in (_RawJson(","), key, _RawJson(":"), member)
            ]
            stack += reversed([_RawJson("{"), *items[1:], _RawJson("}")])
        else:
            parts.append(
                value
                if isinstance(value, _RawJson)
                else json.dumps(value, ensure_ascii=False)
            )
    return "".join(parts)


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``, as Spark does. JSON can escape them, but UTF-8 cannot encode them."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")
