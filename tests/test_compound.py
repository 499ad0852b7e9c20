"""Tests for the full query language: parsing, and hits compared with a per-document reference implementation."""

import json
import math
from fnmatch import fnmatchcase

import pytest

from sparkdocs.functions.clauses import (
    KEYWORD_FIELDS,
    STRING_FIELDS,
    Clause,
    parse_query_definition,
    parse_query_string,
)
from sparkdocs.jobs.search import full_query_language_search
from sparkdocs.operators.compound import search_definitions
from sparkdocs.sources.tables import read_table
from tests import brute_force
from tests.brute_force import FieldIndex, edit_distance, is_selected, terms
from tests.support import Tables, assert_same_rows, collect_tuples

QUERY_STRINGS = [
    "spark lake^2.5",
    "+the +sparke -title:of",
    "+zzzzzz the",
    "-the",
    "sprak~ title:lakes~1 中~1",
    '"of the" "the with"~2^3',
    "spar* -*ed l?ke",
    "+text:* +author:ann",
    "(spark OR lake)^2 AND NOT (rest AND the)",
    "title:(+the +(spark lakes)^0.5) OR doc_type:reply AND x1",
    "+the +view_count:[1 TO 40]",
    "view_count:[* TO -1] spark-lake",
    '+the +"!"',
    "title:lcnesd~3 author:a~3",
]

DEFINITIONS = [
    {"match_all": {"boost": 2}},
    {"match": {"text": {"query": "the spark the", "operator": "and", "boost": 2}}},
    {"match_phrase": {"text": {"query": "the the of", "slop": 1}}},
    {"bool": {"must_not": {"term": {"author": "Ann Lee"}}}},
    {
        "bool": {
            "should": [
                {"term": {"author": ""}},
                {"prefix": {"title": "LAK"}},
                {"fuzzy": {"text": "rst"}},
            ]
        }
    },
    {
        "bool": {
            "must": [
                {"range": {"view_count": {"gt": 0, "lt": 40}}},
                {"wildcard": {"doc_id": "c?"}},
            ],
            "boost": 3,
        }
    },
]

INVALID_QUERIES = ['"open', "(open", "shut)", "colour:red", "a~0.5", "text:[1 TO 2]"]


def spelled(clause: Clause) -> str:
    sign = {"must": "+", "must_not": "-", "should": ""}[clause.role]
    body = (
        f"({' '.join(map(spelled, clause.children))})"
        if clause.kind == "group"
        else f"{clause.kind}:{clause.text}"
    )
    return (
        sign
        + body
        + (f"~{clause.slack}" if clause.slack else "")
        + (f"^{clause.boost:g}" * (clause.boost != 1))
    )


@pytest.mark.parametrize(
    "text, require_all, tree",
    [
        ("a +b -c", False, "(any:a +any:b -any:c)"),
        ("A b a", False, "(any:a any:b)"),
        ("a b-c ...", True, "(+all:a +all:b-c)"),
        ("a OR b AND NOT c", False, "(any:a (+any:b -any:c))"),
        ("a b OR c", True, "((+all:a +all:b) all:c)"),
        (
            '+(a "b c"~2)^3 d~ e~1^2',
            False,
            "(+(any:a phrase:b c~2)^3 fuzzy:d~2 fuzzy:e~1^2)",
        ),
        (
            "a*b c?d why? ORDER",
            False,
            "(pattern:a*b pattern:c?d pattern:why? any:ORDER)",
        ),
    ],
)
def test_parses_query_strings_with_standard_precedence(text, require_all, tree):
    assert spelled(parse_query_string(text, "text", require_all)) == tree


def get_analyzer(field: str):
    return (
        (lambda value: [value.lower()] if value else [])
        if field in KEYWORD_FIELDS
        else terms
    )


def score(
    clause: Clause, doc: dict, field_indexes: dict[str, FieldIndex]
) -> float | None:
    """Return the clause's score for one document, or None if the document does not match."""
    field = clause.field
    doc_terms, query_terms = map(
        get_analyzer(field),
        (doc[field] if field in field_indexes else None, clause.text),
    )
    if clause.kind == "group":
        scores = [
            (child.role, score(child, doc, field_indexes)) for child in clause.children
        ]
        is_excluded = any(
            (role == "must") == (value is None)
            for role, value in scores
            if role != "should"
        )
        subscores = (
            [] if is_excluded else [value for _, value in scores if value is not None]
        )
    elif clause.kind == "range":
        subscores = [1] * (
            doc[field] is not None and clause.low <= doc[field] <= clause.high
        )
    elif clause.kind in ("everything", "exact"):
        subscores = [1] * (clause.kind == "everything" or doc[field] == clause.text)
    elif clause.kind == "prefix":
        subscores = [
            field_indexes[field].weight(doc, term)
            for term in set(doc_terms)
            if term.startswith(clause.text.lower())
        ]
    elif clause.kind == "pattern":
        subscores = [
            field_indexes[field].weight(doc, term)
            for term in set(doc_terms)
            if fnmatchcase(term, clause.text.lower())
        ]
    elif clause.kind == "fuzzy":
        distances = {
            term: edit_distance(term, clause.text.lower()) for term in doc_terms
        }
        subscores = [
            field_indexes[field].weight(doc, term) / (1 + distance)
            for term, distance in distances.items()
            if distance <= clause.slack
        ]
    else:
        windows = [
            iter(doc_terms[start : start + len(query_terms) + clause.slack])
            for start in range(len(doc_terms))
        ]
        in_order = any(
            all(term in window for term in query_terms) for window in windows
        )
        is_match = {
            "any": True,
            "all": set(query_terms) <= set(doc_terms),
            "phrase": in_order,
        }[clause.kind]
        subscores = [
            field_indexes[field].weight(doc, term)
            for term in set(query_terms) & set(doc_terms)
            if is_match
        ]
    return sum(subscores) * clause.boost if subscores else None


def test_hits_and_scores_match_brute_force(spark, awkward, as_if_huge):
    def make_definition(text: str, operator: str = "OR") -> dict:
        return {
            "query_string": {
                "query": text,
                "default_field": "_all",
                "default_operator": operator,
            }
        }

    definitions = [
        make_definition(text, operator)
        for text in QUERY_STRINGS
        for operator in ("OR", "AND")
    ] + DEFINITIONS
    valid_requests = [
        (definition, *scope)
        for definition in definitions
        for scope in [(None, None, 999), ("main,x", "note", 4)]
    ]
    invalid_requests = [
        (definition, None, None, 10)
        for definition in [*map(make_definition, INVALID_QUERIES), [], {"nearby": {}}]
    ]
    requests = spark.createDataFrame(
        [
            (request_no, json.dumps(definition), *rest)
            for request_no, (definition, *rest) in enumerate(
                valid_requests + invalid_requests
            )
        ],
        "number int, definition string, indices string, doc_types string, size int",
    )
    hits, parse_errors = search_definitions(
        read_table(spark, awkward.folder, "stored_docs"), requests, ["number"]
    )

    docs, expected = awkward.rows("stored_docs"), []
    field_indexes = {
        name: FieldIndex(docs, name, get_analyzer(name)) for name in STRING_FIELDS
    }
    for request_no, (definition, indices, doc_types, size) in enumerate(valid_requests):
        in_scope = [
            doc
            for doc in docs
            if is_selected(doc["index_name"], indices)
            and is_selected(doc["doc_type"], doc_types)
        ]
        scores = {
            doc["doc_no"]: score(parse_query_definition(definition), doc, field_indexes)
            for doc in in_scope
        }
        match_scores = {
            doc_no: value for doc_no, value in scores.items() if value is not None
        }
        expected += [
            (request_no, *hit) for hit in brute_force.rank_top_hits(match_scores, size)
        ]
    assert_same_rows(hits, expected)
    assert sorted(request_no for request_no, _ in collect_tuples(parse_errors)) == list(
        range(len(valid_requests), len(valid_requests + invalid_requests))
    )


def test_edge_case_queries_return_expected_hits_and_errors(spark, tmp_path):
    texts = ["red fox", "red hen", "grey owl", "0 8"]
    expected_by_query = {
        "red AND (NOT fox)": ["red hen"],
        "owl OR NOT fox": ["red hen", "grey owl", "0 8"],
        "red AND !fox": ["red hen"],
        "red AND NOT NOT fox": ["red fox"],
        "red && fox": ["red fox"],
        "owl||fox": ["red fox", "grey owl"],
        "fo?": ["red fox"],
        '"red fox"~10000': ["red fox"],
        '"red fox"~99999999999999999999': ["red fox"],
        "greyish~3": ["grey owl"],
        "(" * 25 + "owl" + " bat)" * 25: ["grey owl"],
        "fax~0.8": ["a distance must be a whole number, not 0.8"],
    }
    cases = [
        ({"query_string": {"query": text}}, expected)
        for text, expected in expected_by_query.items()
    ]
    cases += [({"prefix": {"text": "f?"}}, []), ({"prefix": {"doc_id": "d-"}}, texts)]
    cases += [
        ({"bool": 1}, ["a clause is of an unknown kind or lacks the form of its kind"])
    ]
    docs = [
        {"doc_no": doc_no, "doc_id": f"d-{doc_no}", "text": text}
        for doc_no, text in enumerate(texts)
    ]
    requests = spark.createDataFrame(
        [
            (request_no, json.dumps(definition), None, None, 10)
            for request_no, (definition, _) in enumerate(cases)
        ],
        "number int, definition string, indices string, doc_types string, size int",
    )
    stored_docs = read_table(
        spark, Tables.write(tmp_path, stored_docs=docs).folder, "stored_docs"
    )
    hits, parse_errors = search_definitions(stored_docs, requests, ["number"])
    actual = [
        (request_no, texts[doc_no]) for request_no, _, doc_no, _ in collect_tuples(hits)
    ] + collect_tuples(parse_errors)
    assert_same_rows(
        actual,
        [
            (request_no, text)
            for request_no, (_, expected) in enumerate(cases)
            for text in expected
        ],
    )


def test_simple_term_queries_match_multi_search_ranking(spark, sample):
    actual = {
        row[:4]: row[4:]
        for row in collect_tuples(full_query_language_search(spark, sample.folder))
    }
    items = brute_force.parse_multi_search_items(sample)
    simple_query_keys = {
        (request_id, item_no)
        for request_id, item_no, search, _ in items
        if search and search["q"].replace(" ", "").isalnum()
    }
    expected = [
        row for row in brute_force.multi_search(sample) if row[:2] in simple_query_keys
    ]
    assert len(expected) > 100
    for *hit_key, doc_no, expected_score in expected:
        actual_doc_no, actual_score = actual[("multi_search", *hit_key)]
        assert actual_doc_no == doc_no and math.isclose(actual_score, expected_score)
    # A purely negative query matches all non-excluded documents here, but none in the simple syntax.
    negative_query_ids = {
        row["saved_id"]
        for row in sample.saved("syntax")
        if all(token[0] == "-" for token in row["q"].split())
    }
    saved_hits = {
        (key[1], hit[0])
        for key, hit in actual.items()
        if key[0] == "saved" and key[1] not in negative_query_ids
    }
    matches = {
        *brute_force.query_string_search(sample),
        *brute_force.json_query_search(sample),
    }
    assert saved_hits and saved_hits <= matches
