"""Write operator behavior beyond the returned rows: version chains, scripts, IDs and full snapshots."""

import itertools
import json
from datetime import datetime
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkdocs.jobs import loading, writing
from sparkdocs.jobs.shared_sql import STORE_AFTER_WRITES
from sparkdocs.jobs.writing_sql import FIRST_POSTS
from sparkdocs.operators.deletes import delete_where
from sparkdocs.operators.updates import update_where
from sparkdocs.operators.version_checks import (
    ACCEPTED_RESULTS,
    MAX_VERSION,
    VersionTransition,
    apply_write,
    resolve_writes,
)
from sparkdocs.session import configured
from sparkdocs.sources.bulk_text import read_dump
from sparkdocs.sources.schemas import SCHEMAS
from tests import brute_force
from tests.support import Tables, assert_same_rows, collect_tuples

WRITES = st.tuples(
    st.sampled_from(["index", "create", "update", "delete", "invalid"]),
    st.none() | st.integers(-2, 12),
    st.booleans(),
)


@settings(max_examples=1_000, database=None, deadline=None)
@given(st.lists(WRITES, max_size=25))
def test_version_transition_matches_sequential_replay(writes):
    transition = VersionTransition()
    for write in reversed(writes):
        transition.prepend(*write)
    for start in [None, *range(-4, 16)]:
        version = start
        for write in writes:
            version = apply_write(version, *write)[1]
        assert transition(start) == version


@settings(deadline=None)
@given(st.lists(WRITES, max_size=12))
def test_version_transition_respects_max_version(writes):
    assert apply_write(MAX_VERSION, "update", None, False) == ("overflow", MAX_VERSION)
    writes = [
        (op, version and MAX_VERSION - version % 3, is_external)
        for op, version, is_external in writes
    ]
    transition = VersionTransition()
    for write in reversed(writes):
        transition.prepend(*write)
    for start in range(MAX_VERSION - 4, MAX_VERSION + 1):
        assert transition(start) == reduce(
            lambda version, write: apply_write(version, *write)[1], writes, start
        )


def test_version_transition_stays_compact_for_long_chain_of_conditional_writes():
    transition = VersionTransition()
    for version in reversed(range(10_000)):
        transition.prepend("index", version, False)
    assert len(transition.starts) == 3 and transition(17) == 10_000


def test_version_checks_propagate_across_blocks(spark, as_if_huge):
    key_exprs = ["'main' AS index_name", "'note' AS doc_type", "'hot' AS doc_id"]
    stored_docs = spark.range(1).selectExpr(*key_exprs, "7L AS doc_version")
    # Each version from 7 onward is expected by two writes, and only the first can succeed.
    writes = spark.range(4_000).selectExpr(
        "id AS seq",
        *key_exprs,
        "'index' AS op",
        "7 + id DIV 2 AS doc_version",
        "'internal' AS version_type",
    )
    expected = [
        (seq, "conflict" if seq % 2 else "updated", 8 + seq // 2)
        for seq in range(4_000)
    ]
    assert_same_rows(resolve_writes(stored_docs, writes), expected)


def test_single_write_per_key_matches_apply_write(spark):
    versions = [None, -1, 0, 1, 2, MAX_VERSION]
    ops = ["index", "create", "update", "delete", "invalid"]
    cases = list(enumerate(itertools.product(versions, ops, versions, [False, True])))
    schema = "seq bigint, start bigint, op string, doc_version bigint, external boolean"
    key_exprs = ["'main' AS index_name", "'note' AS doc_type", "string(seq) AS doc_id"]
    writes = spark.createDataFrame(
        [(seq, *case) for seq, case in cases], schema
    ).selectExpr("*", *key_exprs, "IF(external, 'external', NULL) AS version_type")
    stored_docs = writes.where("start IS NOT NULL").withColumn(
        "doc_version", F.col("start")
    )
    assert_same_rows(
        resolve_writes(stored_docs, writes),
        [(seq, *apply_write(*case)) for seq, case in cases],
    )


def test_script_updates_match_sequential_execution(spark, tables):
    def normalize_tags(row: tuple, tags: list | None) -> tuple:
        return *row[:8], sorted(set(tags or []), key=str), *row[9:]

    actual = collect_tuples(writing.free_script_update(spark, tables.folder))
    assert_same_rows(
        [normalize_tags(row, json.loads(row[8] or "null")) for row in actual],
        [normalize_tags(row, row[8]) for row in brute_force.free_script_update(tables)],
    )


def test_scripts_update_nested_fields_and_fail_atomically(spark, tmp_path):
    scripts = [
        (
            "a",
            'place.geo.lat = -1.5; ts = "2025-01-31 12:00:00"; ttl_ms += 5; tags.add("z"); tags.add("b")',
        ),
        ("a", 'ttl_ms = 0; ts = "2025-02-31"'),
        ("b", 'routing = "r"; tags.remove("x")'),
        ("c", "delete"),
        ("c", "view_count = 1"),
    ]
    key_fields = {"index_name": "main", "doc_type": "note"}
    tables = Tables.write(
        tmp_path / "in",
        stored_docs=[
            {**key_fields, "doc_id": doc_id, "doc_version": 1, "tags": ["x", None]}
            for doc_id in "abc"
        ],
        doc_changes=[
            {
                **key_fields,
                "seq": seq,
                "op": "update",
                "doc_id": doc_id,
                "script": script,
            }
            for seq, (doc_id, script) in enumerate(scripts)
        ],
    )
    output = Tables(tmp_path / "out")
    writing.free_script_update(spark, tables.folder, output.folder)
    expected_place = {"city": None, "geo": {"lat": -1.5, "lon": None}}
    assert output.sql(
        "SELECT doc_id, doc_version, routing, ts, ttl_ms, tags, place FROM stored_docs ORDER BY 1"
    ) == [
        (
            "a",
            2,
            None,
            datetime(2025, 1, 31, 12),
            5,
            ["x", None, "z", "b"],
            expected_place,
        ),
        ("b", 2, "r", None, None, [None], None),
    ]
    assert_same_rows(
        output.sql("SELECT seq, reason FROM refused"), [(1, "invalid"), (4, "missing")]
    )


def test_assigned_ids_map_one_to_one_to_content(spark, tables, tmp_path):
    ids = collect_tuples(writing.assign_ids(spark, tables.folder, tmp_path))
    assert_same_rows(
        [(seq, first_seq) for seq, _, first_seq in ids], tables.sql(FIRST_POSTS)
    )
    id_seq_pairs = {(doc_id, first_seq) for _, doc_id, first_seq in ids}
    assert (
        len(id_seq_pairs)
        == len(dict(id_seq_pairs))
        == len({first_seq for _, first_seq in id_seq_pairs})
    )
    assert_same_rows(
        Tables(tmp_path).sql("SELECT doc_id, first_seq FROM new_docs"),
        list(id_seq_pairs),
    )


def test_null_condition_neither_deletes_nor_updates(spark):
    docs = spark.createDataFrame(
        [(1, None), (1, 0), (1, 9)], "doc_version int, view_count int"
    )
    is_popular = F.col("view_count") > 5
    assert_same_rows(delete_where(docs, is_popular), [(1, None), (1, 0)])
    assert_same_rows(
        update_where(docs, is_popular, {"view_count": F.lit(3)}),
        [(1, None), (1, 0), (2, 3)],
    )


def test_rejected_writes_are_reported_with_reason(spark, awkward, tmp_path):
    writing.write_log_replay(spark, awkward.folder, tmp_path)
    rejected = [
        (seq, result)
        for seq, result, _ in brute_force.write_log_replies(awkward)
        if result not in ACCEPTED_RESULTS
    ]
    assert_same_rows(Tables(tmp_path).sql("SELECT seq, reason FROM refused"), rejected)


def test_rejected_requests_and_invalid_items_are_quarantined(spark, awkward, tmp_path):
    loading.bulk_validate(spark, awkward.folder, tmp_path)
    rejected_requests = [
        (request_id, None)
        for request_id, status, *_ in brute_force.bulk_validate(awkward)
        if status == "refused"
    ]
    invalid_items = [
        response[:2]
        for response in brute_force.bulk_item_replies(awkward)
        if response[-1] == "invalid"
    ]
    assert rejected_requests and invalid_items
    quarantined = Tables(tmp_path).sql(
        "SELECT request_id, item_no FROM quarantine WHERE reason <> ''"
    )
    assert_same_rows(quarantined, rejected_requests + invalid_items)


def test_merged_attrs_are_stored_as_json(spark, awkward, tmp_path):
    writing.update_json_merge(spark, awkward.folder, tmp_path)
    attrs = dict(Tables(tmp_path).sql("SELECT doc_no, attrs FROM stored_docs"))
    expected = brute_force.merge_attrs(awkward)
    assert (
        expected
        and {doc_no: json.loads(attrs[doc_no]) for doc_no in expected} == expected
    )


def test_dump_restores_all_columns_regardless_of_file_splits(spark, awkward, tmp_path):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 997}):
        loading.dump_and_restore(spark, awkward.folder, tmp_path)
    assert_same_rows(
        Tables(tmp_path).sql("FROM stored_docs"), awkward.sql("FROM stored_docs")
    )


def test_truncated_dump_raises(spark, tmp_path):
    # Synthetic dump, deliberately truncated before the second source line.
    (tmp_path / "dump.txt").write_text(
        '{"index":{"_id":"a"}}\n{"title":"x"}\n{"index":{"_id":"b"}}\n'
    )
    with pytest.raises(Exception, match="source line"):
        read_dump(spark, str(tmp_path), SCHEMAS["stored_docs"]).collect()


def test_loading_snapshot_diff_syncs_replica(spark, awkward, tmp_path):
    loading.snapshot_diff(spark, awkward.folder, tmp_path / "diff")
    bodies = [
        path.read_text(encoding="utf-8")
        for path in (tmp_path / "diff" / "actions").glob("part-*")
    ]
    requests = [{"request_id": i, "body": body} for i, body in enumerate(bodies)]
    replica = Tables.write(
        tmp_path / "copy",
        stored_docs=awkward.rows("stored_docs"),
        bulk_requests=requests,
    )
    loading.bulk_load(spark, replica.folder, tmp_path / "loaded")
    sources_sql = "SELECT index_name, doc_type, doc_id, author, title, text, tags, view_count, attrs FROM stored_docs"
    assert_same_rows(
        Tables(tmp_path / "loaded").sql(sources_sql),
        awkward.sql(f"FROM {STORE_AFTER_WRITES}"),
    )
