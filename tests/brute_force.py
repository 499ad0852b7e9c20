"""Pure Python reference implementations of the jobs that are hard to express in SQL. Each loads its tables in full."""

import itertools
import json
import math
import operator
from collections import Counter, defaultdict
from datetime import date

import regex

from sparkdocs.jobs.discovery_sql import SIMILAR_PAIRS
from tests.support import Tables

DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
TEXT_FIELDS = ("author", "title", "text")


def terms(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def address(row: dict) -> tuple:
    return row["index_name"], row["doc_type"], row["doc_id"]


def split_comma_list(comma_list: str) -> list[str]:
    return [entry.strip(" ") for entry in comma_list.split(",")]


def is_selected(name: str, comma_list: str | None) -> bool:
    return comma_list in (None, "", "_all") or name in split_comma_list(comma_list)


def matches_wildcard(name: str | None, pattern: str) -> bool:
    return name is not None and bool(
        regex.fullmatch(".*".join(map(regex.escape, pattern.split("*"))), name)
    )


def is_and_operator(operator_name: str | None) -> bool:
    return (operator_name or "").upper() == "AND"


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_json_value(value, *keys: str, kinds: tuple = ()):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if not kinds or type(value) in kinds else None


def string(value, *keys: str, default: str | None = None) -> str | None:
    result = get_json_value(value, *keys, kinds=(str,))
    return default if result is None else result


def edit_distance(word: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char != other_char)
                )
            )
    return row[-1]


class FieldIndex:
    """Term statistics for one analysed field across all documents."""

    def __init__(self, docs: list[dict], field: str = "text", analyzer=terms):
        self.docs = docs
        self.counts = {doc["doc_no"]: Counter(analyzer(doc[field])) for doc in docs}
        self.doc_freq = Counter(
            term for counts in self.counts.values() for term in counts
        )
        lengths = [counts.total() for counts in self.counts.values() if counts]
        self.size = len(lengths)
        self.mean_length = sum(lengths) / max(len(lengths), 1)

    def weight(self, doc: dict, term: str) -> float:
        counts = self.counts[doc["doc_no"]]
        doc_freq = self.doc_freq[term]
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / self.mean_length)
        return (
            math.log(1 + (self.size - doc_freq + 0.5) / (doc_freq + 0.5))
            * 2.2
            * counts[term]
            / (counts[term] + length_norm)
        )

    def scores(self, search: dict) -> dict[int, float]:
        query_terms = set(terms(search["q"]))
        quantifier = all if is_and_operator(search["default_op"]) else any
        return {
            doc["doc_no"]: sum(self.weight(doc, term) for term in query_terms)
            for doc in self.docs
            if query_terms
            and quantifier(term in self.counts[doc["doc_no"]] for term in query_terms)
            and is_selected(doc["index_name"], search["indices"])
            and is_selected(doc["doc_type"], search["doc_types"])
        }

    def near(self, token: str, max_edits: int) -> list[tuple]:
        """Return (term, distance, doc_freq) for the other terms within ``max_edits`` of the token, best first."""
        chars = set(token)
        candidates = [
            term
            for term in self.doc_freq
            if abs(len(term) - len(token)) <= max_edits >= len(chars - set(term))
        ]
        scored = [
            (term, edit_distance(token, term), self.doc_freq[term])
            for term in candidates
        ]
        return sorted(
            (row for row in scored if 0 < row[1] <= max_edits),
            key=lambda row: (row[1], -row[2], row[0]),
        )


def rank_top_hits(scores: dict[int, float], size: int) -> list[tuple]:
    top_docs = sorted(scores, key=lambda doc_no: (-round(scores[doc_no], 6), doc_no))[
        :size
    ]
    return [(rank, doc_no, scores[doc_no]) for rank, doc_no in enumerate(top_docs, 1)]


def parse_json_lines(body: str | None) -> list[dict | None]:
    return [
        parse_json_object(line)
        for line in (body or "").split("\n")
        if line.strip(" \t\r\f\v")
    ]


def parse_bulk_items(request: dict) -> list[tuple] | None:
    """Return (op, address, source, is_valid) for each item, or None if the request is refused."""
    items = []
    lines = iter(parse_json_lines(request["body"]))
    for action in lines:
        if action is None or list(action) not in (["index"], ["delete"]):
            return None
        ((op, metadata),) = action.items()
        if not isinstance(metadata, dict):
            return None
        generated_id = (
            f"auto-{request['request_id']}-{len(items) + 1}" if op == "index" else None
        )
        defaults = {
            "_index": request["default_index"],
            "_type": request["default_type"],
            "_id": generated_id,
        }
        doc_key = tuple(
            string(metadata, name, default=default)
            for name, default in defaults.items()
        )
        source = next(lines, None) if op == "index" else {}
        items.append((op, doc_key, source, None not in doc_key and source is not None))
    return items


def run_bulk(tables: Tables) -> tuple[dict, list[tuple]]:
    store = {address(doc): doc for doc in tables.rows("stored_docs")}
    replies = []
    for request in tables.log("bulk_requests"):
        for item_no, (op, doc_key, source, is_valid) in enumerate(
            parse_bulk_items(request) or [], 1
        ):
            if not is_valid:
                result = "invalid"
            elif op == "delete":
                result = "deleted" if store.pop(doc_key, None) else "not_found"
            else:
                result = "replaced" if doc_key in store else "created"
                version = store.get(doc_key, {"doc_version": 0})["doc_version"] + 1
                fields = {name: string(source, name) for name in TEXT_FIELDS}
                store[doc_key] = {
                    **fields,
                    "doc_version": version,
                    "request_id": request["request_id"],
                }
            replies.append((request["request_id"], item_no, op, *doc_key, result))
    return store, replies


def store_to_rows(store: dict, *fields: str) -> list[tuple]:
    return [(*doc_key, *map(doc.get, fields)) for doc_key, doc in store.items()]


def bulk_validate(tables: Tables):
    for request in tables.log("bulk_requests"):
        items = parse_bulk_items(request)
        counts = Counter(
            op if is_valid else "invalid" for op, _, _, is_valid in items or []
        )
        status = "refused" if items is None else "accepted" if items else "empty"
        yield request["request_id"], status, counts["index"], counts["delete"], counts[
            "invalid"
        ]


def bulk_load(tables: Tables):
    return store_to_rows(run_bulk(tables)[0], "doc_version", *TEXT_FIELDS)


def bulk_load_stream(tables: Tables):
    return store_to_rows(run_bulk(tables)[0], "title", "text", "request_id")


def bulk_item_replies(tables: Tables):
    return run_bulk(tables)[1]


def overflows(count: int | None, delta: str) -> bool:
    return not -(2**63) <= (count or 0) + int(delta) < 2**63


def replay_write_log(tables: Tables) -> tuple[dict, list[tuple]]:
    store = {address(doc): doc for doc in tables.rows("stored_docs")}
    replies = []
    for change in tables.log("doc_changes"):
        doc_key = (
            change["index_name"],
            change["doc_type"],
            change["doc_id"] or f"auto-{change['seq']}",
        )
        op, requested_version, doc, payload = (
            change["op"],
            change["doc_version"],
            store.get(doc_key),
            change["doc"] or {},
        )
        script = regex.fullmatch(
            "view_count *([+-]?)= *([0-9]{1,9})", change["script"] or ""
        )
        current_version = doc["doc_version"] if doc else 0
        is_external = (
            change["version_type"] == "external" and requested_version is not None
        )
        has_invalid_script = (
            op == "update" and change["script"] is not None and not script
        )
        if has_invalid_script or op not in ("index", "create", "update", "delete"):
            result = "invalid"
        elif op == "create" and doc:
            result = "exists"
        elif op in ("update", "delete") and not doc:
            result = "missing"
        elif (
            requested_version <= current_version
            if is_external
            else requested_version not in (None, current_version)
        ):
            result = "conflict"
        elif (
            op == "update"
            and script
            and script[1]
            and overflows(doc.get("view_count"), script[1] + script[2])
        ):
            result = "invalid"
        elif op == "delete":
            result = "deleted"
            del store[doc_key]
        else:
            result = "updated" if doc else "created"
            if op == "update" and script:
                base_count = (doc.get("view_count") or 0) if script[1] else 0
                payload = {**doc, "view_count": base_count + int(script[1] + script[2])}
            elif op == "update":
                payload = {
                    **doc,
                    **{name: payload.get(name) for name in change["set_fields"] or []},
                }
            store[doc_key] = {
                **payload,
                "doc_version": (
                    requested_version if is_external else current_version + 1
                ),
            }
        replies.append((change, result, store.get(doc_key, {})))
    return store, replies


def write_log_replay(tables: Tables):
    return store_to_rows(
        replay_write_log(tables)[0], "doc_version", *TEXT_FIELDS, "view_count", "attrs"
    )


def write_log_stream(tables: Tables):
    return store_to_rows(
        replay_write_log(tables)[0], "doc_version", "title", "text", "view_count"
    )


def write_log_replies(tables: Tables):
    return [
        (change["seq"], result, doc.get("doc_version"))
        for change, result, doc in replay_write_log(tables)[1]
    ]


def percolate_on_update(tables: Tables):
    queries = tables.rows("registered_queries")
    for change, result, doc in replay_write_log(tables)[1]:
        selector = change["percolate"]
        doc_terms = set(terms(doc.get("text")))
        for query in (
            queries
            if (change["op"], result) == ("update", "updated") and selector is not None
            else []
        ):
            selected = (
                query["tag"] == selector[4:]
                if selector.startswith("tag:")
                else matches_wildcard(query["query_name"], selector)
            )
            query_terms = set(terms(query["q"]))
            matches = query_terms & doc_terms and (
                query_terms <= doc_terms or not is_and_operator(query["default_op"])
            )
            if query["index_name"] == change["index_name"] and selected and matches:
                yield change["seq"], query["query_id"], query["query_name"]


def version_match(tables: Tables):
    versions = {address(doc): doc["doc_version"] for doc in tables.rows("stored_docs")}
    for change in tables.log("doc_changes"):
        requested_version = change["doc_version"]
        if (
            change["op"] == "index"
            and change["doc_id"]
            and requested_version is not None
            and change["version_type"] != "external"
        ):
            if accepted := versions.get(address(change)) == requested_version:
                versions[address(change)] += 1
            yield change["seq"], accepted, versions.get(address(change))


def parse_multi_search_items(tables: Tables):
    """Yield (request_id, item_no, search or None if invalid, size) for each pair of header and body lines."""
    for request in tables.log("multi_search_requests"):
        lines = parse_json_lines(request["body"])
        for item_no, (header, body) in enumerate(
            itertools.zip_longest(lines[::2], lines[1::2]), 1
        ):
            search = {
                "q": string(body, "query", "query_string", "query"),
                "default_op": string(body, "query", "query_string", "default_operator"),
                "indices": string(header, "index", default=request["default_indices"]),
                "doc_types": string(header, "type", default=request["default_types"]),
            }
            size = get_json_value(body, "size", kinds=(int,))
            is_valid = header is not None and search["q"] is not None
            yield request["request_id"], item_no, search if is_valid else None, (
                10 if size is None or size < 0 else size
            )


def multi_search(tables: Tables):
    text_index = FieldIndex(tables.rows("stored_docs"))
    for *item_key, search, size in parse_multi_search_items(tables):
        yield from (
            (*item_key, *hit)
            for hit in (
                rank_top_hits(text_index.scores(search), size) if search else []
            )
        )


def multi_search_counts(tables: Tables):
    text_index = FieldIndex(tables.rows("stored_docs"))
    for *item_key, search, _ in parse_multi_search_items(tables):
        yield (
            (*item_key, "ok", len(text_index.scores(search)))
            if search
            else (*item_key, "invalid", None)
        )


def suggest_missing(tables: Tables):
    text_index = FieldIndex(tables.rows("stored_docs"))
    for search in tables.log("search_requests"):
        for token in set(terms(search["q"])).difference(text_index.doc_freq):
            for rank, suggestion in enumerate(text_index.near(token, 2)[:5], 1):
                yield search["search_id"], token, rank, *suggestion


def suggest_always(tables: Tables):
    title_index = FieldIndex(tables.rows("stored_docs"), "title")
    for search in tables.log("search_requests"):
        for token in set(terms(search["q"])):
            for rank, (term, _, doc_freq) in enumerate(
                title_index.near(token, 1)[:3], 1
            ):
                yield search[
                    "search_id"
                ], token, rank, token in title_index.doc_freq, term, doc_freq


def did_you_mean(tables: Tables):
    text_index = FieldIndex(tables.rows("stored_docs"))
    for search in tables.log("search_requests"):
        tokens = terms(search["q"])
        corrected_tokens = [
            (
                token
                if token in text_index.doc_freq
                else [*text_index.near(token, 1), [token]][0][0]
            )
            for token in tokens
        ]
        if corrected_tokens != tokens:
            corrected = {**search, "q": " ".join(corrected_tokens)}
            yield search["search_id"], corrected["q"], len(
                text_index.scores(search)
            ), len(text_index.scores(corrected))


def similar_doc_groups(tables: Tables):
    groups = {doc["doc_no"]: {doc["doc_no"]} for doc in tables.rows("stored_docs")}
    for left, right in tables.sql(SIMILAR_PAIRS):
        if right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [(doc_no, min(group), len(group)) for doc_no, group in groups.items()]


def get_ancestor_chains(tables: Tables):
    """Yield each document's ancestor chain, starting with the document itself, and whether it has a cycle."""
    docs = tables.log("stored_docs")
    docs_by_id = {(doc["index_name"], doc["doc_id"]): doc for doc in reversed(docs)}
    for doc in docs:
        chain = {}
        while doc and doc["doc_no"] not in chain:
            chain[doc["doc_no"]] = doc
            doc = docs_by_id.get((doc["index_name"], doc["parent_id"]))
        yield list(chain.values()), doc is not None


def thread_roots(tables: Tables):
    for chain, has_cycle in get_ancestor_chains(tables):
        root_info = (
            "rooted" if chain[-1]["parent_id"] is None else "orphan",
            chain[-1]["doc_no"],
            len(chain) - 1,
        )
        yield chain[0]["doc_no"], *(("loop", None, None) if has_cycle else root_info)


def cascade_delete(tables: Tables):
    deleted_keys = {
        address(change)
        for change in tables.rows("doc_changes")
        if change["op"] == "delete"
    }
    for chain, _ in get_ancestor_chains(tables):
        if causes := [
            (doc["doc_no"], depth)
            for depth, doc in enumerate(chain)
            if address(doc) in deleted_keys
        ]:
            yield chain[0]["doc_no"], *causes[0]


def scan_indices(tables: Tables):
    catalog = tables.rows("index_catalog")
    docs = tables.rows("stored_docs")
    for request in tables.saved("scan"):
        selected, failed = set(), False
        for entry in (
            ["*"]
            if request["indices"] in (None, "", "_all")
            else split_comma_list(request["indices"])
        ):
            closed_by_index = {
                index["index_name"]: index["index_state"] == "closed"
                for index in catalog
                if any(
                    matches_wildcard(name, entry)
                    for name in [index["index_name"], *(index["aliases"] or [])]
                )
            }
            expand_mode = request["expand_wildcards"] if "*" in entry else "open"
            allowed_states = {"closed": [True], "all": [True, False], "none": []}.get(
                expand_mode, [False]
            )
            resolved_indices = {
                name
                for name in closed_by_index
                if closed_by_index[name] in allowed_states
            }
            selected |= resolved_indices
            if "*" in entry:
                failed |= not resolved_indices and request["allow_no_indices"] is False
            else:
                failed |= (
                    not closed_by_index or any(closed_by_index.values())
                ) and not request["ignore_unavailable"]
        for doc in [] if failed else docs:
            if doc["index_name"] in selected and is_selected(
                doc["doc_type"], request["doc_types"]
            ):
                yield request["saved_id"], doc["doc_no"], *address(doc)


def sort_page(tables: Tables):
    stored_docs = tables.log("stored_docs")
    for request in tables.saved("sort"):
        docs = [
            doc
            for doc in stored_docs
            if is_selected(doc["index_name"], request["indices"])
        ]
        for entry in reversed(split_comma_list(request["sort_spec"] or "")):
            field, _, direction = entry.partition(":")
            if field in ("ts", "view_count", "author", "title"):
                non_null_docs = [doc for doc in docs if doc[field] is not None]
                non_null_docs.sort(
                    key=operator.itemgetter(field), reverse=direction == "desc"
                )
                docs = non_null_docs + [doc for doc in docs if doc[field] is None]
        offset = max(request["from_hit"] or 0, 0)
        size = request["page_size"]
        page = list(enumerate(docs, 1))[offset:][
            : 10 if size is None or size < 0 else size
        ]
        yield from ((request["saved_id"], rank, doc["doc_no"]) for rank, doc in page)


def flatten_json(value, path: tuple = ()):
    if isinstance(value, dict):
        for key, child in value.items():
            yield from flatten_json(child, (*path, key))
    elif path:
        yield ".".join(path), value


def infer_leaf_types(attrs: str | None) -> list[tuple]:
    type_names = {
        str: "string",
        bool: "boolean",
        list: "array",
        int: "long",
        float: "double",
    }
    return [
        (path, type_names[type(value)])
        for path, value in flatten_json(parse_json_object(attrs))
        if value is not None
    ]


def mapping_infer(tables: Tables):
    types_by_field = defaultdict(list)
    for doc in tables.log("stored_docs"):
        for path, field_type in infer_leaf_types(doc["attrs"]):
            types_by_field[doc["index_name"], doc["doc_type"], path].append(field_type)
    return [
        (*field, types[0], len(types), len(types) - types.count(types[0]))
        for field, types in types_by_field.items()
    ]


def mapping_drift(tables: Tables):
    known_leaves = {
        (doc["index_name"], *leaf)
        for doc in tables.rows("stored_docs")
        for leaf in infer_leaf_types(doc["attrs"])
    }
    seqs_by_leaf = defaultdict(set)
    for change in tables.log("doc_changes"):
        for leaf in (
            infer_leaf_types(get_json_value(change, "doc", "attrs"))
            if change["op"] in ("index", "create")
            else []
        ):
            seqs_by_leaf[change["index_name"], *leaf].add(change["seq"])
    known_fields = {leaf[:2] for leaf in known_leaves}
    for leaf in seqs_by_leaf.keys() - known_leaves:
        yield *leaf, "new_type" if leaf[:2] in known_fields else "new_field", len(
            seqs_by_leaf[leaf]
        ), min(seqs_by_leaf[leaf])


def scalars(value, path: str = "", positions: tuple = ()):
    if isinstance(value, dict):
        for key, child in value.items():
            yield from scalars(child, f"{path}.{key}", positions)
    elif isinstance(value, list):
        for position, child in enumerate(value):
            yield from scalars(child, f"{path}[]", (*positions, str(position)))
    elif value is not None:
        overflows_long = isinstance(value, int) and not -(2**63) <= value < 2**63
        yield path[1:], ",".join(positions), float(value) if overflows_long else value


def shred_json_columns(tables: Tables):
    type_names = {str: "string", bool: "boolean", int: "long", float: "double"}
    for source, key, column in [
        ("events", "event_id", "props"),
        ("stored_docs", "doc_no", "attrs"),
    ]:
        scalar_rows = [
            (row[key], *scalar)
            for row in tables.rows(source)
            for scalar in scalars(parse_json_object(row[column]))
        ]
        types_by_path = defaultdict(set)
        for _, path, _, value in scalar_rows:
            types_by_path[path].add(type(value))
        for row_id, path, positions, value in scalar_rows:
            value = float(value) if types_by_path[path] == {int, float} else value
            field_type = (
                type_names[type(value)]
                if len(types_by_path[path]) == 1 or types_by_path[path] == {int, float}
                else "mixed"
            )
            yield source, row_id, path, positions, field_type, *(
                value if type(value) is column_type else None
                for column_type in type_names
            )


def merge_attrs(tables: Tables) -> dict[int, dict]:
    def deep_merge(old, new):
        if isinstance(old, dict) and isinstance(new, dict):
            return {
                **old,
                **{key: deep_merge(old.get(key), value) for key, value in new.items()},
            }
        return new

    store = {address(doc): doc for doc in tables.rows("stored_docs")}
    merged = {}
    for change in tables.log("doc_changes"):
        doc, patch = store.get(address(change)), parse_json_object(
            get_json_value(change, "doc", "attrs")
        )
        sets_attrs = (
            change["op"] == "update"
            and change["script"] is None
            and "attrs" in (change["set_fields"] or [])
        )
        if sets_attrs and doc and patch is not None:
            merged[doc["doc_no"]] = deep_merge(
                merged.get(doc["doc_no"], parse_json_object(doc["attrs"])), patch
            )
    return merged


def update_json_merge(tables: Tables):
    type_names = {
        str: "string",
        bool: "boolean",
        list: "array",
        int: "number",
        float: "number",
        type(None): "null",
    }
    for doc_no, attrs in merge_attrs(tables).items():
        for path, value in flatten_json(attrs):
            json_type = type_names[type(value)]
            text = {"string": value, "boolean": json.dumps(value)}.get(json_type)
            yield doc_no, path, json_type, text, (
                float(value) if json_type == "number" else None
            )


def parse_number(value) -> float | None:
    is_numeric = (
        type(value) in (int, float)
        or isinstance(value, str)
        and regex.fullmatch(DECIMAL_PATTERN, value)
    )
    return float(value) if is_numeric else None


def json_fields_lenient(tables: Tables):
    def parse_int(value) -> int | None:
        return (
            int(value)
            if type(value) in (int, str)
            and regex.fullmatch("-?[0-9]{1,18}", str(value))
            else None
        )

    def parse_date(text: str) -> date | None:
        try:
            return (
                date.fromisoformat(text)
                if regex.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
                else None
            )
        except ValueError:
            return None

    for doc in tables.rows("stored_docs"):
        attrs = parse_json_object(doc["attrs"])
        active = {"true": True, "false": False}.get(
            string(attrs, "active"), get_json_value(attrs, "active", kinds=(bool,))
        )
        int_values = parse_int(get_json_value(attrs, "stock")), parse_int(
            get_json_value(attrs, "client", "build")
        )
        price = parse_number(get_json_value(attrs, "price"))
        published = parse_date(string(attrs, "published") or "")
        yield doc[
            "doc_no"
        ], attrs is not None, price, *int_values, active, published, string(
            attrs, "lang"
        )


def lenient_compare(tables: Tables):
    comparators = {
        "=": operator.eq,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
    }
    parsed_attrs = [
        parse_json_object(doc["attrs"]) for doc in tables.rows("stored_docs")
    ]
    for request in tables.saved("compare"):
        if request["field_name"] is None or request["compare_op"] not in comparators:
            yield request["saved_id"], "invalid", None, None
            continue
        values = [
            get_json_value(attrs, *request["field_name"].split("."))
            for attrs in parsed_attrs
        ]
        numbers, bound = [
            parse_number(value) for value in values if value is not None
        ], parse_number(request["q"])
        total = sum(
            None not in (number, bound)
            and comparators[request["compare_op"]](number, bound)
            for number in numbers
        )
        failed = not request["lenient"] and None in (bound, *numbers)
        yield request["saved_id"], "failed" if failed else "ok", (
            None if failed else total
        ), numbers.count(None)


def query_string_search(tables: Tables):
    clause_pattern = r'([+-]?)(?:(author|title|text):)?([\p{L}\p{N}]+\*?|"[^"]*")'

    def matches_clause(doc: dict, field: str, body: str) -> bool:
        phrase = " " + " ".join(terms(body)) + ("" if body.endswith("*") else " ")
        padded_texts = [
            f" {' '.join(terms(doc[name]))} "
            for name in ([field] if field else TEXT_FIELDS)
        ]
        return bool(terms(body)) and any(phrase in text for text in padded_texts)

    docs = tables.rows("stored_docs")
    for request in tables.saved("syntax"):
        for doc in (
            docs
            if regex.fullmatch(
                f"{clause_pattern}(?: +{clause_pattern})*", request["q"] or ""
            )
            else []
        ):
            matches = defaultdict(list)
            for sign, field, body in regex.findall(clause_pattern, request["q"]):
                matches[sign or "+" * is_and_operator(request["default_op"])].append(
                    matches_clause(doc, field, body)
                )
            if (
                all(matches["+"])
                and not any(matches["-"])
                and any(matches["+"] + matches[""])
            ):
                yield request["saved_id"], doc["doc_no"]


def json_query_search(tables: Tables):
    comparators = {
        "gt": operator.gt,
        "gte": operator.ge,
        "lt": operator.lt,
        "lte": operator.le,
    }

    def matches_clause(clause, doc: dict) -> bool:
        match list(clause.items()) if isinstance(clause, dict) else None:
            case [("match_all", body)] if body == {}:
                return True
            case [("bool", dict(body))] if all(
                key in ("must", "must_not", "should") and type(body[key]) is list
                for key in body
            ):
                matches = defaultdict(
                    list,
                    {
                        key: [matches_clause(subclause, doc) for subclause in body[key]]
                        for key in body
                    },
                )
                should_is_optional = bool(matches["must"]) or not matches["should"]
                return (
                    all(matches["must"])
                    and not any(matches["must_not"])
                    and (should_is_optional or any(matches["should"]))
                )
            case [("range", {"view_count": dict(bounds), **rest})] if not rest and all(
                key in comparators and type(bound) in (int, float)
                for key, bound in bounds.items()
            ):
                view_count = doc["view_count"]
                return view_count is not None and all(
                    comparators[key](view_count, bounds[key]) for key in bounds
                )
            case [("term" | "match" as kind, dict(body))] if len(body) == 1:
                ((field, text),) = body.items()
                if field in (*TEXT_FIELDS, "index_name", "doc_type") and isinstance(
                    text, str
                ):
                    return (
                        doc[field] == text
                        if kind == "term"
                        else bool(set(terms(text)) & set(terms(doc[field])))
                    )
        raise ValueError(clause)

    docs = tables.rows("stored_docs")
    for request in tables.saved("json"):
        try:
            yield from [
                (request["saved_id"], doc["doc_no"])
                for doc in docs
                if matches_clause(parse_json_object(request["q"]), doc)
            ]
        except ValueError:
            continue


def free_script_update(tables: Tables):
    literal_pattern = r'"(?:[^"\\]|\\.)*"'
    statement_pattern = regex.compile(
        rf"\s*(?|(view_count|ttl_ms)\s*([+-]?=)\s*(-?[0-9]+|null)|(author|title|text)\s*(\+?=)\s*({literal_pattern}|null)"
        rf"|(tags)\.(add|remove|clear)\(({literal_pattern})?\)|(delete))\s*(?:;|$)"
    )
    store = {address(doc): doc for doc in tables.rows("stored_docs")}
    for change in tables.log("doc_changes"):
        doc, script = store.get(address(change)), change["script"]
        if (
            change["op"] != "update"
            or not doc
            or not script
            or statement_pattern.sub("", script)
        ):
            continue
        doc["doc_version"] += 1
        for field, action, operand in statement_pattern.findall(script):
            value, old_value = (
                int(operand) if operand.isdigit() else json.loads(operand or "null")
            ), doc.get(field)
            if field == "delete":
                del store[address(change)]
            elif action in ("=", "clear"):
                doc[field] = value if action == "=" else []
            elif action == "add":
                doc[field] = (
                    old_value
                    if value in (old_value or [])
                    else [*(old_value or []), value]
                )
            elif action == "remove":
                doc[field] = old_value and [tag for tag in old_value if tag != value]
            else:
                doc[field] = (old_value or type(value)()) + (
                    value if action == "+=" else -value
                )
    fields = ("doc_version", *TEXT_FIELDS, "tags", "view_count", "attrs")
    return [
        (doc["doc_no"], *doc_key, *map(doc.get, fields))
        for doc_key, doc in store.items()
    ]
