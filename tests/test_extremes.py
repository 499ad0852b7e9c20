"""Tests for deeply nested, very large and other edge-case requests, with hand-computed expected results."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from sparkdocs import settings
from sparkdocs.jobs import discovery, matching, search, writing
from sparkdocs.operators import deletes, postings
from sparkdocs.session import configured
from sparkdocs.sources.tables import read_table
from tests.support import Tables, assert_same_rows, get_query_plan, collect_tuples

BASE_ADDRESS = {"index_name": "main", "doc_type": "note"}
MAX_LONG = 2**63 - 1


def store(field: str, *values) -> list[dict]:
    return [
        {
            **BASE_ADDRESS,
            "doc_no": doc_no,
            "doc_id": str(doc_no),
            "doc_version": 1,
            field: value,
        }
        for doc_no, value in enumerate(values)
    ]


def make_updates(*changes: tuple[int, dict]) -> list[dict]:
    return [
        {**BASE_ADDRESS, "seq": seq, "op": "update", "doc_id": str(doc_no), **fields}
        for seq, (doc_no, fields) in enumerate(changes)
    ]


def make_nested_json(depth: int) -> str:
    return '{"z":' * depth + "1" + "}" * depth


def test_context_selects_rarer_word_over_five_more_frequent_candidates(spark, tmp_path):
    texts = ["black cat"] * 20 + ["bat", "fat", "hat", "mat", "rat"] * 21
    requests = [{"search_id": 1, "q": "black xat"}]
    tables = Tables.write(
        tmp_path, stored_docs=store("text", *texts), search_requests=requests
    )
    assert collect_tuples(
        discovery.suggest_phrases(spark, tables.folder).select("suggested_q")
    ) == [("black cat",)]


@pytest.mark.parametrize("prune_above", [0, 10**15])
def test_very_large_size_returns_all_hits(spark, tmp_path, prune_above):
    queries = [
        {"query": {"query_string": {"query": "red fox"}}, "size": size}
        for size in (MAX_LONG, 10**19, 10**50)
    ]
    requests = [
        {
            "request_id": 1,
            "body": "".join(f"{{}}\n{json.dumps(query)}\n" for query in queries),
        }
    ]
    tables = Tables.write(
        tmp_path,
        stored_docs=store("text", "fox", *["red"] * 29),
        multi_search_requests=requests,
    )
    with configured(spark, {settings.PRUNE_ABOVE_POSTINGS.key: prune_above}):
        hits = search.multi_search(spark, tables.folder)
    assert_same_rows(hits.groupBy("item_no").count(), [(1, 30), (2, 30), (3, 30)])


def test_supports_deep_nesting_and_analyzes_queries_like_documents(spark, tmp_path):
    def make_nested_negation(depth: int) -> str:
        return (
            '{"bool":{"must_not":[' * depth + '{"match":{"text":"fox"}}' + "]}}" * depth
        )

    queries = [
        ("json", make_nested_negation(1_000)),
        ("json", make_nested_negation(3)),
        ("syntax", "İstanbul"),
        ("syntax", "İst*"),
    ]
    saved_searches = [
        {"saved_id": saved_id, "kind": kind, "q": q}
        for saved_id, (kind, q) in enumerate(queries)
    ]
    tables = Tables.write(
        tmp_path,
        stored_docs=store("text", "fox", "İstanbul"),
        saved_searches=saved_searches,
    )
    assert_same_rows(matching.json_query_search(spark, tables.folder), [(0, 0), (1, 1)])
    assert_same_rows(
        matching.query_string_search(spark, tables.folder), [(2, 1), (3, 1)]
    )


def test_rejects_only_increments_that_overflow_the_running_total(spark, tmp_path):
    scripts = [
        (0, "+= 1"),
        (0, "+= 100"),
        (0, "-= 100"),
        (0, "+= 108"),
        (0, "+= 1"),
        (1, "-= 1"),
        (1, "= 5"),
    ]
    changes = make_updates(
        *((doc_no, {"script": f"view_count {script}"}) for doc_no, script in scripts)
    )
    docs = store("view_count", MAX_LONG - 9, -MAX_LONG - 1)
    tables = Tables.write(tmp_path / "in", stored_docs=docs, doc_changes=changes * 2)
    assert_same_rows(
        writing.update_script(spark, tables.folder, tmp_path / "out"),
        [(0, 3, 4, MAX_LONG), (1, 1, 2, 5)],
    )
    assert_same_rows(
        Tables(tmp_path / "out").sql("SELECT seq FROM refused"), [(1,), (4,), (5,)]
    )


def test_rejects_division_only_when_divisor_is_zero(spark, tmp_path):
    changes = make_updates(
        *((0, {"script": f"view_count /= {divisor}"}) for divisor in (2, 0, 3))
    )
    tables = Tables.write(
        tmp_path / "in", stored_docs=store("view_count", 12), doc_changes=changes
    )
    output = Tables(tmp_path / "out")
    writing.free_script_update(spark, tables.folder, output.folder)
    assert output.sql("SELECT doc_version, view_count FROM stored_docs") == [(3, 2)]
    assert output.sql("SELECT seq, reason FROM refused") == [(1, "invalid")]


def test_scripts_support_fields_and_conditions_but_reject_unsafe_or_invalid_expressions(
    spark, tmp_path
):
    valid_scripts = [
        "view_count *= 2",
        "author = 'a;1'; title = upper(author) || view_count",
        "view_count += 0.5 * 4",
    ]
    valid_scripts += [
        "text = IF(view_count > 7, 'popular', text)",
        "delete where view_count > 100",
        "ttl_ms = 1 / 0",
    ]
    invalid_scripts = [
        "title = reflect('java.lang.System', 'getenv', 'HOME')",
        "title = (SELECT 'x')",
        "title = 'x' -- y",
    ]
    invalid_scripts += [
        "view_count = 'many'",
        "view_count = 1) + (2",
        "delete where",
        "view_count = tags",
    ]
    scripts = [
        *((0, script) for script in invalid_scripts + valid_scripts),
        (1, "delete where view_count > 100"),
    ]
    changes = make_updates(
        *((doc_no, {"script": script}) for doc_no, script in scripts)
    )
    tables = Tables.write(
        tmp_path / "in", stored_docs=store("view_count", 3, 101), doc_changes=changes
    )
    output = Tables(tmp_path / "out")
    with configured(spark, {settings.PREDICATES_PER_SCAN.key: 9}):
        writing.free_script_update(spark, tables.folder, output.folder)
    assert output.sql(
        "SELECT doc_version, title, text, view_count FROM stored_docs"
    ) == [(7, "A;16", "popular", 8)]
    assert_same_rows(
        output.sql("SELECT seq, reason FROM refused"),
        [(seq, "invalid") for seq in range(len(invalid_scripts))],
    )


def test_long_or_deeply_nested_scripts_do_not_fail_the_job(spark, tmp_path):
    long_script = "view_count += 1;" * 60
    nested_script = "view_count = " + "(" * 5_000 + "1" + ")" * 5_000
    changes = make_updates((0, {"script": long_script}), (1, {"script": nested_script}))
    tables = Tables.write(
        tmp_path, stored_docs=store("view_count", 3, 3), doc_changes=changes
    )
    assert_same_rows(
        writing.free_script_update(spark, tables.folder).select("doc_no", "view_count"),
        [(0, 63), (1, 3)],
    )


def test_long_queries_are_ranked_without_python_udfs(spark, awkward, as_if_huge):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_query_plan(search.search_long_queries(spark, awkward.folder)),
    )


def test_more_like_this_materializes_only_postings_of_selected_terms(
    spark, tmp_path, monkeypatch
):
    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    docs = store("text", "the owl", "the owl", "the fox")
    tables = Tables.write(
        tmp_path,
        stored_docs=docs,
        like_requests=[{**docs[0], "like_id": 1, "max_query_terms": 1}],
    )
    original_materialize = postings.materialize
    materialized_dfs = []
    monkeypatch.setattr(postings, "materialize", spy_materialize)
    assert collect_tuples(
        discovery.more_like_this(spark, tables.folder).select("doc_no")
    ) == [(1,)]
    assert [collect_tuples(df.select("term")) for df in materialized_dfs] == [
        [("owl",), ("owl",)]
    ]


def test_purge_uses_a_filter_below_predicate_limit_and_returns_same_rows_above_it(
    spark, awkward
):
    docs = read_table(spark, awkward.folder, "stored_docs")
    purges = read_table(spark, awkward.folder, "saved_searches").where(
        F.col("kind") == "purge"
    )
    filtered, _ = deletes.purge(docs, purges)
    assert not re.search("Exchange|Join", get_query_plan(filtered))
    with configured(spark, {settings.PREDICATES_PER_SCAN.key: 1}):
        assert_same_rows(
            deletes.purge(docs, purges)[0].select("doc_no"),
            collect_tuples(filtered.select("doc_no")),
        )
