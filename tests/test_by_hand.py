"""Small cases with hand-computed results that cross-check the reference SQL used by other tests."""

import math
from datetime import datetime

import pytest

from sparkdocs.jobs import discovery, search, writing
from tests.support import Tables, assert_same_rows


def make_doc(
    doc_no: int, index_name: str, title: str | None, text: str, view_count: int | None
) -> dict:
    doc_key = {"index_name": index_name, "doc_type": "note", "doc_id": str(doc_no)}
    return {
        **doc_key,
        "doc_no": doc_no,
        "doc_version": 5,
        "title": title,
        "text": text,
        "view_count": view_count,
    }


def at(hour: int) -> dict:
    return {"sent_at": datetime(2025, 1, 1, hour)}


@pytest.fixture(scope="module")
def small(tmp_path_factory) -> Tables:
    docs = [
        make_doc(1, "main", "owl", "red fox", None),
        make_doc(2, "main", None, "red hen", 20),
        make_doc(3, "main", None, "red cat", 20),
        make_doc(4, "old", None, "red fox", 3),
    ]
    requests = [
        {
            "kind": "sorted",
            "q": "red",
            "sort_spec": "colour, view_count:desc",
            "from_hit": 1,
        },
        {
            "kind": "fields",
            "q": "owl fox",
            "default_op": "and",
            "search_fields": "title,text",
            "hit_fields": "title",
        },
        {"kind": "alias", "q": "fox", "indices": "live, *"},
        {"kind": "purge", "q": "red", "indices": "live", **at(5)},
        {"kind": "purge", "q": "red", **at(6)},
    ]
    writes = [(docs[0], 5, "grey fox"), (docs[1], 9, "red hen")]
    return Tables.write(
        tmp_path_factory.mktemp("small"),
        stored_docs=docs,
        index_catalog=[
            {"index_name": "main", "index_state": "open", "aliases": ["live"]},
            {"index_name": "old", "index_state": "closed"},
        ],
        query_requests=[
            {"request_id": request_id, **request}
            for request_id, request in enumerate(requests)
        ],
        search_requests=[{"search_id": 1, "q": "hen owl"}, {"search_id": 2, "q": None}],
        like_requests=[{**docs[0], "like_id": 1, "search_size": 1}],
        doc_changes=[
            {**target, **at(hour), "seq": hour, "op": "index", "doc": {"text": text}}
            for target, hour, text in writes
        ],
    )


def test_sorted_search_breaks_ties_by_doc_no_and_sorts_nulls_last(spark, small):
    assert_same_rows(
        search.sorted_search(spark, small.folder).select("hit_rank", "doc_no"),
        [(2, 3), (3, 4), (4, 1)],
    )


def test_and_query_matches_terms_across_fields(spark, small):
    hit = (1, 1, 1, math.log(4 / 3) + math.log(2), None, "owl", None, None, None)
    assert_same_rows(search.multi_field_search(spark, small.folder), [hit])


def test_indices_are_deduplicated_and_wildcard_skips_closed_indices(spark, small):
    assert_same_rows(
        search.alias_search(spark, small.folder),
        [(2, 1, 1, "main", "note", "1", math.log(2), 1)],
    )


def test_hit_explanation_lists_only_matching_terms(spark, small):
    idf = math.log(10 / 3)
    assert_same_rows(
        search.explain_hits(spark, small.folder),
        [(1, 1, "hen", 2, idf, 1, 1, 2, idf, idf)],
    )


def test_similar_documents_are_paginated_by_requested_size(spark, small):
    assert_same_rows(
        discovery.scroll_similar_docs(spark, small.folder),
        [(1, 1, 1, 2, 0.0), (1, 2, 2, 3, 0.0)],
    )


def test_purge_sees_writes_up_to_its_timestamp_and_resets_version(
    spark, small, tmp_path
):
    outcomes = writing.purge_log_replay(spark, small.folder, tmp_path).drop(
        "index_name", "doc_type"
    )
    live_docs = [
        ("1", True, "grey fox", None),
        ("2", True, "red hen", None),
        ("4", True, "red fox", None),
    ]
    assert_same_rows(outcomes, [*live_docs, ("3", False, None, 3)])
    assert_same_rows(
        Tables(tmp_path).sql("SELECT doc_no, doc_version FROM stored_docs"),
        [(1, 6), (2, 1), (4, 5)],
    )
