"""Test source mixing targets against reference SQL, and check the properties of pivotal rounding."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparkdocs.llm import jobs, jobs_sql
from sparkdocs.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_edge_case_corpus,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def assert_near_targets(plan: list) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        assert row.taken == row.copies * row.size <= 3 * row.size
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        max_size = max(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target) <= max_size / 2 + 1e-6
        )


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {"B": 1, "a": 11, "z": 0, "é": 48, None: 40}
    docs = table(
        spark, [(size, "w " * size, None, source) for source, size in sizes.items()]
    )
    targets = plan_mix(docs, MixConfig(round_robin_weights(1, 2, 3))).select(
        "source", "target"
    )
    assert_same_rows(
        targets, [("B", 3.0), ("a", 33.0), ("z", 0.0), ("é", 64 / 3), (None, 128 / 3)]
    )


def test_mix_is_independent_of_row_order_on_edge_cases(spark, tiny_pieces):
    rng = random.Random(3)
    rows = [
        (doc_id, text, None, rng.choice(["hot", "hot", "b", "c", None]))
        for doc_id, text in make_edge_case_corpus()
    ]
    rows += [(7, "the same row", None, "hot")] * 9
    config = MixConfig(round_robin_weights(1, 2, 3), fan_in=4)
    plan = plan_mix(with_clashing_columns(table(spark, rows)), config).collect()
    assert len(plan) == len(rows)
    assert_near_targets(plan)
    mixed = mix_sources(
        with_clashing_columns(table(spark, rows[::-1])), config
    ).collect()
    assert {row[4:] for row in mixed} == {tuple(CLASHING_COLUMNS)}
    planned_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in mixed) == planned_counts


def test_distributes_copies_across_duplicate_rows_to_meet_target(spark, tiny_pieces):
    rows = [(1, "w " * 10, None, "a")] * 900 + [
        (doc_id, "w " * 10, None, "b") for doc_id in range(2, 402)
    ]
    plan = plan_mix(table(spark, rows), jobs.DEFAULT_MIX_CONFIG).collect()
    assert_near_targets(plan)
    assert Counter(row.copies for row in plan if row.source == "a") == {1: 433, 0: 467}
    assert (
        mix_sources(table(spark, rows), jobs.DEFAULT_MIX_CONFIG)
        .where("source = 'a'")
        .count()
        == 433
    )


def test_single_tree_node_matches_sequential_pivotal_method(spark):
    docs = table(spark, [(i, "w", None, "web") for i in range(50)])
    hashed_df = docs.select(
        F.xxhash64(F.lit(0), "doc_id", "text").alias("lot"), "doc_id"
    )
    first, *rest = sorted(
        hashed_df.selectExpr(
            "*", "shiftrightunsigned(xxhash64(lot, 0), 11) / pow(2, 53)"
        ).collect()
    )
    # With equal sizes, inclusion probabilities a and b become 0 and a + b, or 1 and a + b - 1.
    fraction = 0.3141
    pending_id = first.doc_id
    a = fraction
    selected_ids = set()
    for _, doc_id, draw in rest:
        if a + fraction < 1:
            pending_id = pending_id if draw < a / (a + fraction) else doc_id
            a = a + fraction
        else:
            selected_id, pending_id = (
                (pending_id, doc_id)
                if draw < (1 - fraction) / (2 - a - fraction)
                else (doc_id, pending_id)
            )
            selected_ids = selected_ids | {selected_id}
            a = a + fraction - 1
    mixed = mix_sources(docs, MixConfig(weights_by_name({"web": 1}), share=fraction))
    assert {row.doc_id for row in mixed.collect()} == selected_ids | (
        {pending_id} if a >= 0.5 else set()
    )


def test_inclusion_probability_is_independent_of_document_length(spark):
    docs = table(
        spark,
        [
            (n, "w " * (1, 30)[n % 2], None, "web" if n % 100 else "other")
            for n in range(6_000)
        ],
    )
    plan = plan_mix(
        docs, MixConfig(weights_by_name({"web": 1}), share=0.3, fan_in=32)
    ).collect()
    assert_near_targets(plan)
    for size in (1, 30):
        copies = [
            row.copies for row in plan if row.size == size and row.source == "web"
        ]
        assert sum(copies) / len(copies) == pytest.approx(0.3, abs=0.03)


def test_source_mix_job_matches_sql_targets(spark, sample):
    plan = jobs.source_mix(spark, sample.folder).collect()
    assert_same_rows([row[:4] for row in plan], sample.sql(jobs_sql.SOURCE_TARGETS))
    assert_near_targets(plan)


def test_empty_table(spark):
    assert plan_mix(table(spark, []), jobs.DEFAULT_MIX_CONFIG).collect() == []
