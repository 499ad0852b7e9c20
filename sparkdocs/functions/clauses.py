"""Flatten a query string or JSON search definition into rows of leaf clauses that Spark can join.

Only request text is processed here. Each leaf carries its ``path``, the chain of groups from the root
down to the leaf itself, which is enough to combine hits with an aggregation.
"""

import json
import math
import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_FIELDS = ("author", "title", "text")
# Keyword fields are not tokenized: the whole lowercased value is a single term.
KEYWORD_FIELDS = ("index_name", "doc_type", "doc_id")
STRING_FIELDS = (*DEFAULT_FIELDS, *KEYWORD_FIELDS)
NUMBER_FIELDS = ("view_count", "doc_version", "ttl_ms")

DEFAULT_FUZZINESS = 2

_TOKEN_PATTERN = re.compile(
    r"""\s*(?:(?P<joint>(?:AND|OR|NOT)(?=[\s(])|&&|\|\||!(?=[\w("]))
        |(?:(?P<close>\))
           |(?P<sign>[+-])?(?:(?P<field>\w+):)?
            (?:(?P<open>\()|"(?P<phrase>[^"]*)"|\[(?P<low>\S+)\ TO\ (?P<high>[^\s\]]+)]
              |(?P<word>(?:(?!&&|\|\|)[^\s()"\[\]^~:])+)))
         (?:~(?P<slack>[0-9.]*))?(?:\^(?P<boost>[0-9]+(?:\.[0-9]+)?))?
        |(?P<stray>\S))""",
    re.VERBOSE,
)
_OPERATOR_ALIASES = {"&&": "AND", "||": "OR", "!": "NOT"}

_PATH_STEP_TYPE = pa.struct(
    {
        "node": pa.int32(),
        "role": pa.string(),
        "boost": pa.float64(),
        "musts": pa.int32(),
    }
)
_LEAF_TYPE = pa.struct(
    {
        "path": pa.list_(_PATH_STEP_TYPE),
        "kind": pa.string(),
        "field": pa.string(),
        "text": pa.string(),
        "slack": pa.int32(),
    }
    | {"low": pa.float64(), "high": pa.float64()}
)
_PARSE_RESULT_TYPE = pa.struct({"leaves": pa.list_(_LEAF_TYPE), "reason": pa.string()})


class QueryParseError(ValueError):
    """Raised for an invalid query, with a human-readable message."""


class Clause(NamedTuple):
    """A query tree node. ``kind`` is group, any, all, phrase, exact, prefix, pattern, fuzzy, range or everything."""

    kind: str
    field: str = "text"
    text: str = ""
    slack: int = 0
    low: float = -math.inf
    high: float = math.inf
    role: str = "should"
    boost: float = 1.0
    children: tuple = ()


def parse_clauses(definition: Column) -> Column:
    """Parse a JSON definition into ``struct<leaves, reason>``, holding its leaf clauses or the parse error."""
    return F.arrow_udf(_parse_batch, from_arrow_type(_PARSE_RESULT_TYPE))(definition)


def parse_query_string(
    text: str, field: str = "_all", require_all: bool = False
) -> Clause:
    """Parse a query such as ``+a -b title:c "d e"~2 f~1 g*h? (i OR j)^2 k AND NOT l view_count:[1 TO *]``."""
    clause, closing_token = _parse_group(
        _TOKEN_PATTERN.finditer(text), field, require_all
    )
    if closing_token:
        raise QueryParseError("a closing bracket has no opening one")
    return clause


def parse_query_definition(definition: dict) -> Clause:
    """Parse a bool, query_string, match_all, match, match_phrase, term, prefix, wildcard, fuzzy or range query."""
    ((kind, body),) = definition.items()
    if kind == "bool":
        roles = {
            role: subquery if isinstance(subquery, list) else [subquery]
            for role, subquery in body.items()
            if role != "boost"
        }
        if not (roles.get("must") or roles.get("should")):
            roles["must"] = [{"match_all": {}}]
        children = [
            _build_group([parse_query_definition(subquery)])._replace(role=role)
            for role in roles
            for subquery in roles[role]
        ]
        return _apply_boost(_build_group(children), body.get("boost"))
    if kind == "query_string":
        require_all = str(body.get("default_operator")).upper() == "AND"
        clause = parse_query_string(
            body["query"], body.get("default_field", "text"), require_all
        )
        return _apply_boost(clause, body.get("boost"))
    if kind == "match_all":
        return _apply_boost(Clause("everything"), body.get("boost"))
    ((field, options),) = body.items()
    options = options if isinstance(options, dict) else {"value": options}
    return _apply_boost(
        _parse_leaf_definition(kind, field, options), options.get("boost")
    )


def _parse_leaf_definition(kind: str, field: str, options: dict) -> Clause:
    if kind == "range":
        low = max(
            float(options.get("gte", -math.inf)),
            math.nextafter(options.get("gt", -math.inf), math.inf),
        )
        high = min(
            float(options.get("lte", math.inf)),
            math.nextafter(options.get("lt", math.inf), -math.inf),
        )
        return _build_leaf("range", field, low=low, high=high)
    text = options["query"] if "query" in options else options["value"]
    kind, text, slack = {
        "match": (
            "all" if str(options.get("operator")).upper() == "AND" else "any",
            text,
            0,
        ),
        "match_phrase": ("phrase", text, options.get("slop", 0)),
        "term": ("exact", text, 0),
        "prefix": ("prefix", text, 0),
        "wildcard": ("pattern", text, 0),
        "fuzzy": ("fuzzy", text, options.get("fuzziness", DEFAULT_FUZZINESS)),
    }[kind]
    return _build_leaf(kind, field, text=text, slack=slack)


def _parse_group(
    tokens: Iterator[re.Match], field: str, require_all: bool
) -> tuple[Clause, re.Match | None]:
    """Parse a group and return it with its closing parenthesis token, if any. Precedence is NOT > AND > OR."""
    or_branches = [[]]
    pending_ops = set()
    closing_token = None
    for token in tokens:
        if token["close"]:
            closing_token = token
            break
        siblings, op = or_branches[-1], _OPERATOR_ALIASES.get(
            token["joint"], token["joint"]
        )
        if op == "OR":
            or_branches.append([])
        elif op:
            pending_ops = pending_ops ^ {op} if op == "NOT" else pending_ops | {op}
        elif clause := _parse_clause(
            token, tokens, token["field"] or field, require_all
        ):
            if "AND" in pending_ops and siblings and siblings[-1].role == "should":
                siblings[-1] = siblings[-1]._replace(role="must")
            required = token["sign"] == "+" or "AND" in pending_ops or require_all
            negated = token["sign"] == "-" or "NOT" in pending_ops
            siblings.append(
                clause._replace(
                    role="must_not" if negated else "must" if required else "should"
                )
            )
            pending_ops = set()
    return (
        _build_group(
            [_build_group(_deduplicate_clauses(siblings)) for siblings in or_branches]
        ),
        closing_token,
    )


def _deduplicate_clauses(siblings: list[Clause]) -> list[Clause]:
    """Deduplicate clauses case-insensitively, as a plain search does with repeated terms."""
    return list({repr(clause).lower(): clause for clause in siblings}.values())


def _parse_clause(
    token: re.Match, tokens: Iterator[re.Match], field: str, require_all: bool
) -> Clause | None:
    if token["stray"]:
        raise QueryParseError(f"unexpected {token['stray']}")
    word, slack = token["word"], token["slack"]
    if token["open"]:
        clause, token = _parse_group(tokens, field, require_all)
        if not token:
            raise QueryParseError("an opening bracket is not closed")
    elif token["low"]:
        low, high = (
            float(token[bound].replace("*", unbounded))
            for bound, unbounded in (("low", "-inf"), ("high", "inf"))
        )
        clause = _build_leaf("range", field, low=low, high=high)
    elif word is None:
        clause = _build_leaf("phrase", field, text=token["phrase"], slack=slack or 0)
    elif slack is not None:
        clause = _build_leaf(
            "fuzzy", field, text=word, slack=slack or DEFAULT_FUZZINESS
        )
    elif "*" in word or "?" in word:
        clause = _build_leaf("pattern", field, text=word)
    elif any(map(str.isalnum, word)):
        clause = _build_leaf("all" if require_all else "any", field, text=word)
    else:
        return None
    return _apply_boost(clause, token["boost"])


def _build_leaf(
    kind: str, field: str, text: str = "", slack: int | str = 0, **bounds: float
) -> Clause:
    if field == "_all" and kind != "range":
        return _build_group(
            [_build_leaf(kind, name, text, slack) for name in DEFAULT_FIELDS]
        )
    if field not in (NUMBER_FIELDS if kind == "range" else STRING_FIELDS):
        raise QueryParseError(f"no such field: {field}")
    if not str(slack).isdigit():
        raise QueryParseError(f"a distance must be a whole number, not {slack}")
    # Cap the distance at the int32 maximum. No text is longer, so larger values are equivalent.
    return Clause(
        kind, field, text.encode().decode(), min(int(slack), 2**31 - 1), **bounds
    )


def _build_group(children: list[Clause]) -> Clause:
    if len(children) == 1 and children[0].role in ("must", "should"):
        return children[0]._replace(role="should")
    if children and all(child.role == "must_not" for child in children):
        children = [*children, Clause("everything", role="must")]
    return Clause("group", children=tuple(children))


def _apply_boost(clause: Clause, boost) -> Clause:
    return (
        clause if boost is None else clause._replace(boost=clause.boost * float(boost))
    )


def _iter_leaves(
    clause: Clause, node_index: int, parent_path: list[tuple]
) -> Iterator[tuple]:
    if (
        clause.role not in ("must", "should", "must_not")
        or not 0 <= clause.boost < math.inf
    ):
        raise QueryParseError("unknown role or unusable boost")
    path = [
        *parent_path,
        (
            node_index,
            clause.role,
            clause.boost,
            sum(child.role == "must" for child in clause.children),
        ),
    ]
    if clause.kind != "group":
        yield path, clause.kind, clause.field, clause.text, clause.slack, clause.low, clause.high
    for child_index, child in enumerate(clause.children):
        yield from _iter_leaves(child, child_index, path)


def _parse_batch(definitions: pa.Array) -> pa.Array:
    return pa.array(
        map(_try_parse_definition, definitions.to_pylist()), _PARSE_RESULT_TYPE
    )


def _try_parse_definition(definition: str | None) -> tuple:
    try:
        return (
            list(
                _iter_leaves(
                    parse_query_definition(json.loads(definition or "")), 0, []
                )
            ),
            None,
        )
    except QueryParseError as error:
        return None, str(error).encode(errors="replace").decode()
    except json.JSONDecodeError:
        return None, "the definition is missing or is not JSON"
    except RecursionError:
        return None, "the groups nest too deeply to be read"
    except (ValueError, TypeError, KeyError, AttributeError, OverflowError):
        return None, "a clause is of an unknown kind or lacks the form of its kind"
