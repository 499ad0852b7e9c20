"""Tests for operator options that the jobs leave at their defaults."""

import pytest
from pyspark.sql import functions as F

from sparkdocs import settings
from sparkdocs.functions import predicates
from sparkdocs.functions.text import terms, whitespace_terms
from sparkdocs.jobs.retrieval import multi_get, scan_collections
from sparkdocs.jobs.search import (
    count_matches,
    explain_hits,
    explain_scores,
    search_batch,
)
from sparkdocs.operators.like import more_like
from sparkdocs.operators.postings import build_postings
from sparkdocs.operators.suggest import suggest_terms_per_request
from sparkdocs.sources.tables import read_table
from tests.brute_force import rank_top_hits
from tests.support import Tables, assert_same_rows, collect_tuples

UNREACHABLE_THRESHOLD = 10**15


def test_jobs_reuse_saved_postings_only_for_the_same_snapshot(spark, tmp_path):
    docs = [{"doc_no": 1, "text": "red fox"}, {"doc_no": 2, "text": "red hen"}]
    tables = Tables.write(
        tmp_path / "in",
        stored_docs=docs,
        search_requests=[{"search_id": 1, "q": "fox"}],
    )
    postings_dir = str(tmp_path / "postings")
    assert collect_tuples(
        search_batch(spark, tables.folder, postings_dir=postings_dir).select("doc_no")
    ) == [(1,)]
    Tables.write(tables.path, search_requests=[{"search_id": 2, "q": "red"}])
    assert collect_tuples(
        count_matches(spark, tables.folder, postings_dir=postings_dir)
    ) == [(2, 2, 2)]
    Tables.write(tables.path, stored_docs=docs[:1])
    with pytest.raises(FileExistsError):
        count_matches(spark, tables.folder, postings_dir=postings_dir)


def test_more_like_filters_candidates_by_predicate(spark, tmp_path):
    base_key = {"index_name": "main", "doc_type": "note"}
    docs = [
        {
            **base_key,
            "doc_no": doc_no,
            "doc_id": str(doc_no),
            "text": text,
            "view_count": doc_no,
        }
        for doc_no, text in enumerate(["red fox", "red fox", "red hen", "grey owl"])
    ]
    tables = Tables.write(
        tmp_path,
        stored_docs=docs,
        like_requests=[{**base_key, "like_id": 7, "doc_id": "0"}],
    )
    stored_docs, requests = (
        read_table(spark, tables.folder, name)
        for name in ("stored_docs", "like_requests")
    )
    hits, missing = more_like(stored_docs, requests, among=F.col("view_count") > 1)
    assert collect_tuples(hits.drop("score")) == [(7, 1, 2)] and missing.isEmpty()


def test_scan_collections_filters_by_name_pattern_and_type(spark, awkward):
    scanned = scan_collections(
        spark, awkward.folder, names=("conv*", "pa*s", "none*"), doc_types=("user",)
    )
    assert (
        collect_tuples(scanned.select("index_name", "parent_id"))
        == [("conversations", "1")] * 2
    )


def test_multi_get_resolves_single_index_aliases(spark, tmp_path):
    aliases_by_index = {
        "old": ["both", "new"],
        "new": ["both", "live", "live", None],
        "bare": None,
    }
    requested_names = ["live", "both", "new", "bare", "gone"]
    tables = Tables.write(
        tmp_path,
        index_catalog=[
            {"index_name": name, "aliases": aliases}
            for name, aliases in aliases_by_index.items()
        ],
        stored_docs=[
            {"doc_no": n, "index_name": name, "doc_type": "t", "doc_id": "a"}
            for n, name in enumerate(aliases_by_index)
        ],
        get_requests=[
            {"item_id": n, "index_name": name, "doc_id": "a"}
            for n, name in enumerate(requested_names)
        ],
    )
    actual = multi_get(spark, tables.folder, resolve_aliases=True).select(
        "item_id", "doc_no"
    )
    assert_same_rows(actual, list(enumerate([1, None, 1, 2, None])))


@pytest.mark.parametrize("job", [explain_scores, explain_hits])
def test_explanations_use_specified_field_and_analyzer(spark, tmp_path, job):
    tables = Tables.write(
        tmp_path,
        stored_docs=[
            {"doc_no": 1, "title": "C++ or C++", "text": "c"},
            {"doc_no": 2, "title": "c", "text": "C++"},
        ],
        search_requests=[{"search_id": 1, "q": "C++"}],
        hit_ratings=[{"search_id": 1, "doc_no": 1}],
    )
    explanations = job(spark, tables.folder, field="title", analyzer="whitespace")
    assert collect_tuples(explanations.select("doc_no", "term", "tf", "df", "dl")) == [
        (1, "C++", 2, 1, 3)
    ]


def test_suggestions_use_per_request_field_mode_and_size(spark):
    docs = spark.createDataFrame(
        [("cat bat", "hat"), ("bat mat", None)], "text string, title string"
    )
    request_params = [
        ("rat", None, None, 2),
        ("cat", None, None, None),
        ("cat", "text", "always", 1),
        ("cat", "title", "", -1),
    ]
    requests = spark.createDataFrame(
        [
            (search_id, *params)
            for search_id, params in enumerate(
                [*request_params, ("cat", "colour", None, None)]
            )
        ],
        "search_id long, q string, suggest_field string, suggest_mode string, suggest_size int",
    )
    suggestions = suggest_terms_per_request(docs, requests, max_distance=1).select(
        "search_id", "suggestion"
    )
    assert_same_rows(suggestions, [(0, "bat"), (0, "cat"), (2, "bat"), (3, "hat")])


def test_predicates_are_never_null_and_wildcards_avoid_catastrophic_backtracking(spark):
    text = F.col("text")
    conditions = [
        predicates.match(terms(text), "B a", require_all=True),
        predicates.match(terms(text), "!", require_all=True),
        predicates.match(whitespace_terms(text), "b,", analyzer=whitespace_terms),
        predicates.phrase(terms(text), "b a"),
        predicates.matches_prefix(text, "a"),
        predicates.matches_wildcard(text, "*a" * 30 + "*b?"),
    ]
    texts = spark.createDataFrame([(None,), ("b, A",), ("a" * 100_000,)], "text string")
    assert collect_tuples(texts.select(F.array(*conditions))) == [
        ([False] * 6,),
        ([True, False, True, True, False, False],),
        ([False, False, False, False, True, False],),
    ]
