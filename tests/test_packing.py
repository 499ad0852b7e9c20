"""Tests for the write and shuffle behavior of converting tables into bulk requests."""

import re

from pyspark.sql import DataFrameWriter

from sparkdocs.jobs.loading import index_joined_tables
from tests.support import get_query_plan, get_downstream_operators


def test_writes_documents_once_and_prefilters_line_items_for_orphans(
    spark, awkward, as_if_huge, monkeypatch
):
    def spy_init(writer, df) -> None:
        plans_by_column.update(dict.fromkeys(df.columns, get_query_plan(df)))
        original_init(writer, df)

    plans_by_column = {}
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    index_joined_tables(spark, awkward.folder)
    assert "body" in plans_by_column and "item" not in plans_by_column
    operators = get_downstream_operators(
        plans_by_column["l_quantity"], "FileScan.*l_quantity"
    )
    assert re.findall("BroadcastHashJoin|Exchange", operators)[0] == "BroadcastHashJoin"
