"""Tests for the shuffle behavior of point-in-time match counts."""

from sparkdocs.operators import counts, snapshots
from sparkdocs.sources.tables import read_table
from tests.support import get_query_plan, get_downstream_operators


def test_version_history_does_not_shuffle_unchanged_documents(
    spark, awkward, as_if_huge
):
    stored_docs, changes = (
        read_table(spark, awkward.folder, name)
        for name in ("stored_docs", "doc_changes")
    )
    versions = counts._build_version_history(
        stored_docs, snapshots.select_index_or_delete(changes)
    )
    assert "Exchange" not in get_downstream_operators(
        get_query_plan(versions), "BroadcastHashJoin.*LeftAnti"
    )
