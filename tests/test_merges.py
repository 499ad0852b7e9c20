"""Tests that merging a large change set shuffles only the affected documents."""

from sparkdocs.operators import snapshots, writes
from sparkdocs.sources.tables import read_table
from tests.support import get_query_plan, get_downstream_operators


def test_merge_does_not_shuffle_unchanged_documents(spark, awkward, as_if_huge):
    stored_docs, changes = (
        read_table(spark, awkward.folder, name)
        for name in ("stored_docs", "doc_changes")
    )
    merged = writes.index_and_delete(
        stored_docs, snapshots.select_full_writes(changes, "index", "delete"), "seq"
    )
    assert "Exchange" not in get_downstream_operators(
        get_query_plan(merged), "BroadcastHashJoin.*LeftAnti"
    )
