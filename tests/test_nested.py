"""Tests for the tables produced by shredding JSON and denormalizing relational rows."""

import json
import re

from sparkdocs.jobs import loading
from sparkdocs.operators.shredding import Shredded
from tests.brute_force import parse_json_object
from tests.support import Tables, assert_same_rows, get_query_plan, collect_tuples

# The last two values are intentionally not valid JSON objects.
PROPS = [
    '{"n": 1, "N": true, "items": [{"price": 2, "tags": ["a"]}, {"price": 2.5}], "any": "7"}',
    '{"n": 2, "items": [], "any": 7, "row_id": "own"}',
    None,
    "[1]",
    '{"n": ',
]


def test_shredding_preserves_paths_beyond_column_limit_without_python_udfs(
    spark, awkward
):
    shredded = Shredded.of(
        spark.read.parquet(f"{awkward.folder}/events.parquet"), "event_id", "props"
    )
    narrow_df = shredded.table(max_columns=1)
    assert narrow_df.columns == ["row_id", "price", "_source"]
    expected = [
        obj
        for row in awkward.rows("events")
        if (obj := parse_json_object(row["props"])) is not None
    ]
    actual = [
        json.loads(text)
        for (text,) in collect_tuples(narrow_df.selectExpr("to_json(_source)"))
    ]
    assert len(actual) == len(expected) and all(obj in actual for obj in expected)
    assert not re.search(
        "Python|Arrow|Pandas",
        get_query_plan(narrow_df) + get_query_plan(shredded.values()),
    )


def test_batched_orders_are_valid_bulk_requests_and_orphans_are_quarantined(
    spark, awkward, tmp_path
):
    loading.index_joined_tables(spark, awkward.folder, tmp_path)
    assert_same_rows(
        loading.bulk_validate(spark, tmp_path),
        [
            (1, "accepted", 500, 0, 0),
            (2, "accepted", 500, 0, 0),
            (3, "accepted", 102, 0, 0),
        ],
    )
    orphans = awkward.sql(
        "FROM lineitem WHERE l_orderkey NOT IN (SELECT o_orderkey FROM orders)"
    )
    assert sorted(map(repr, Tables(tmp_path).sql("FROM quarantine"))) == sorted(
        map(repr, orphans)
    )
