"""Tests for tables of nested JSON query definitions against a pure Python reference. All test data is synthetic."""

import json
import random
import re

import pytest

from sparkdocs.jobs import matching
from sparkdocs.operators import filters
from sparkdocs.sources.tables import read_table
from tests import brute_force
from tests.support import Tables, assert_same_rows, get_query_plan

WORDS = ["a", "fox", "Fox", "zebra", "école", "中文", "7", "!"]
COUNTS = [-(2**63), -9, -1, 0, 1, 2, 3, 7, 8, 1_000, 2**53, 2**53 + 1, 2**63 - 1]


def write_tables(folder, docs: list[dict], definitions: list) -> Tables:
    default_key = {"index_name": "main", "doc_type": "note", "doc_id": ""}
    queries = [
        json.dumps(definition) if isinstance(definition, dict) else definition
        for definition in definitions
    ]
    return Tables.write(
        folder,
        stored_docs=[
            {"doc_no": doc_no, **default_key, **doc} for doc_no, doc in enumerate(docs)
        ],
        saved_searches=[
            {"saved_id": saved_id, "kind": "json", "q": q}
            for saved_id, q in enumerate(queries)
        ],
    )


def random_text(rng: random.Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(0, 2)))


def random_clause(rng: random.Random, depth: int) -> dict:
    kind = rng.choice(
        ["match_all", "term", "match", "match", "range", "range", *["bool"] * 4 * depth]
    )
    if kind == "bool":
        roles = rng.sample(["must", "must_not", "should"], rng.randint(0, 3))
        return {
            kind: {
                role: [random_clause(rng, depth - 1) for _ in range(rng.randint(0, 3))]
                for role in roles
            }
        }
    if kind == "range":
        operators = rng.sample(["gt", "gte", "lt", "lte"], rng.randint(0, 2))
        return {
            kind: {
                "view_count": {
                    operator: rng.choice([*COUNTS, 2.5, 10**30])
                    for operator in operators
                }
            }
        }
    return {
        kind: (
            {}
            if kind == "match_all"
            else {rng.choice(filters.DEFINITION_FIELDS): random_text(rng)}
        )
    }


@pytest.mark.parametrize("huge", [False, True])
def test_random_definitions_match_brute_force(spark, tmp_path, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(huge)
    docs = [
        {
            **{
                field: rng.choice([None, random_text(rng), random_text(rng)])
                for field in filters.TEXT_FIELDS
            },
            "doc_type": rng.choice(WORDS),
            "view_count": rng.choice([None, *COUNTS]),
        }
        for _ in range(60)
    ]
    definitions = [random_clause(rng, 3) for _ in range(600)]
    tables = write_tables(
        tmp_path,
        docs,
        [*definitions, *definitions[:20], None, "", "[]", '{"bool": {"must": [1]}}'],
    )
    assert_same_rows(
        matching.json_query_search(spark, tables.folder),
        list(brute_force.json_query_search(tables)),
    )


def test_ten_thousand_definitions_use_one_scan_and_a_selective_join(
    spark, tmp_path, monkeypatch
):
    def spy_join(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    common_clauses = [
        {"term": {"index_name": "main"}},
        {"match": {"text": "the"}},
        {"range": {"view_count": {"gte": 100}}},
    ]
    docs = [{"text": f"the word{i}", "view_count": i} for i in range(500)]
    definitions = [
        {"bool": {"must": [*common_clauses, {"match": {"text": f"word{i}"}}]}}
        for i in range(10_000)
    ]
    original_join = filters.join_wanted
    join_results = []
    monkeypatch.setattr(filters, "join_wanted", spy_join)
    matches = matching.json_query_search(
        spark, write_tables(tmp_path, docs, definitions).folder
    )
    (scan,) = re.findall(r"FileScan parquet \[doc_no#[^]]*", get_query_plan(matches))
    assert "title" not in scan and "author" not in scan
    assert not re.search("Join.*lambdafunction", get_query_plan(matches))
    assert join_results[0].count() == len(docs)
    assert_same_rows(matches, [(i, i) for i in range(100, 500)])


def test_all_malformed_definitions_return_errors_and_no_matches(spark, tmp_path):
    decimal_overflow_query = (
        '{"range": {"view_count": {"gt": 1e9999999999999999999999}}}'
    )
    folder = write_tables(
        tmp_path, [{"text": "fox"}], [None, None, "[" * 100_000, decimal_overflow_query]
    ).folder
    docs, saved_searches = (
        read_table(spark, folder, name) for name in ("stored_docs", "saved_searches")
    )
    matches, parse_errors = filters.match_definitions(docs, saved_searches)
    assert matches.isEmpty()
    assert_same_rows(
        parse_errors.selectExpr("saved_id", "left(reason, 11)"),
        [(n, "broken JSON") for n in range(4)],
    )
