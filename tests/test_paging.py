"""Sorted pagination across many different sort orders."""

import itertools

from sparkdocs.operators import paging
from sparkdocs.plans.ranking import top_rows
from tests.support import assert_same_rows, collect_tuples

FIELDS = ("stars", "price", "age")


def test_sorted_pages_rank_only_candidate_documents(spark, monkeypatch):
    field_exprs = [
        "id % 400 AS stars",
        "pmod(hash(id), 500) AS price",
        "id DIV 7 AS age",
    ]
    docs = spark.range(3_000).selectExpr(
        "id AS doc_no", "'main' AS index_name", *field_exprs
    )
    orders = list(itertools.permutations(itertools.product(FIELDS, ("asc", "desc")), 2))
    specs = [
        (saved_id, ",".join(map(":".join, order)))
        for saved_id, order in enumerate(orders)
    ]
    saved_searches = spark.createDataFrame(
        specs, "saved_id bigint, sort_spec string"
    ).selectExpr("*", "'_all' AS indices", "2 AS from_hit", "8 AS page_size")
    rank_inputs = []
    monkeypatch.setattr(
        paging,
        "top_rows",
        lambda df, *args: rank_inputs.append(df) or top_rows(df, *args),
    )

    rows, expected = docs.collect(), []
    for saved_id, order in enumerate(orders):
        keys = sorted(
            (
                [
                    row[field] if direction == "asc" else -row[field]
                    for field, direction in order
                ],
                row.doc_no,
            )
            for row in rows
        )
        expected += [
            (saved_id, rank, doc_no) for rank, (_, doc_no) in enumerate(keys[2:10], 3)
        ]
    assert_same_rows(paging.get_sorted_pages(docs, saved_searches, FIELDS), expected)
    first_field_input, listing_input = rank_inputs
    assert first_field_input.count() == 2 * len(FIELDS) * len(rows)
    assert (
        max(
            size for _, size in collect_tuples(listing_input.groupBy("listing").count())
        )
        < 30
    )


def test_common_term_searches_prune_hits_before_sorting(spark, monkeypatch):
    field_exprs = [
        "nullif(id % 4, 0) AS stars",
        "IF(id % 500 = 0, id, NULL) AS price",
        "id DIV 7 AS age",
    ]
    text_expr = "IF(id % 2 = 0, 'the ', 'of ') || 'rare' || id % 1000 AS text"
    docs = spark.range(6_000).selectExpr("id AS doc_no", text_expr, *field_exprs)
    orders = list(itertools.permutations(itertools.product(FIELDS, ("asc", "desc")), 2))
    specs = [
        (i, f"the of rare{i}", ",".join(map(":".join, order)))
        for i, order in enumerate(orders)
    ]
    requests = spark.createDataFrame(
        specs, "request_id bigint, q string, sort_spec string"
    ).selectExpr(
        "*",
        "'OR' AS default_op",
        "'' AS indices",
        "'' AS doc_types",
        "2 AS from_hit",
        "8 AS page_size",
    )
    rank_inputs = []
    monkeypatch.setattr(
        paging,
        "top_rows",
        lambda *args, **kwargs: rank_inputs.append(args[0])
        or top_rows(*args, **kwargs),
    )

    rows = docs.collect()
    signs = {"asc": 1, "desc": -1}
    expected = []
    for request_id, order in enumerate(orders):
        keys = [
            (
                [
                    (row[field] is None, signs[direction] * (row[field] or 0))
                    for field, direction in order
                ],
                row.doc_no,
            )
            for row in rows
        ]
        expected += [
            (request_id, rank, doc_no)
            for rank, (_, doc_no) in enumerate(sorted(keys)[2:10], 3)
        ]
    assert_same_rows(paging.get_sorted_hits(docs, requests, FIELDS), expected)
    assert sum(df.count() for df in rank_inputs) < len(orders) * len(rows) / 4
