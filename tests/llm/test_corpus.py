"""Test how a corpus is partitioned into blocks and block groups (the ``shelf`` column)."""

import math
from collections import Counter

import pytest

from sparkdocs.llm.corpus import Corpus
from sparkdocs.llm.limits import SHELF_BLOCKS, SHELF_GROWTH
from sparkdocs.session import configured
from tests.support import assert_same_rows, get_query_plan, collect_tuples

ROWS_PER_PARTITION = 100


@pytest.fixture
def docs(spark):
    df = spark.range(3 * ROWS_PER_PARTITION, numPartitions=3)
    return df.selectExpr("id AS doc_id", "repeat('word ', 100) AS text")


@pytest.mark.parametrize(
    "growth, widths", [(1, [4, 4, 4]), (2, [2, 4, 4]), (4_096, [1, 1, 1])]
)
def test_block_group_size_grows_with_partition_index(
    spark, tiny_pieces, docs, growth, widths
):
    with configured(spark, {SHELF_BLOCKS.key: 4, SHELF_GROWTH.key: growth}):
        df = Corpus.of(docs).rows
    blocks = collect_tuples(
        df.selectExpr(f"doc_id DIV {ROWS_PER_PARTITION}", "block").distinct()
    )
    n_blocks = Counter(partition for partition, _ in blocks)
    assert min(n_blocks.values()) > 4
    n_block_groups = sum(
        math.ceil(n / widths[partition]) for partition, n in n_blocks.items()
    )
    assert (
        len(df.inputFiles()) <= df.select("shelf").distinct().count() == n_block_groups
    )


def test_map_with_cogroups_annotations_by_block_without_shuffling_text(
    tiny_pieces, docs
):
    corpus = Corpus.of(docs)
    annotations = corpus.rows.where("doc_id % 30 = 0").select("block", "doc_id")

    def collect_doc_ids(block, block_annotations):
        return {
            "noted": [sorted(block_annotations["doc_id"].to_pylist())],
            "held": [block["doc_id"].to_pylist()],
        }

    result_df = corpus.map_with(
        annotations, collect_doc_ids, "noted array<long>, held array<long>"
    )
    assert get_query_plan(result_df).count("Exchange") == 1
    actual = collect_tuples(result_df)
    assert len(actual) == corpus.rows.select("block").distinct().count()
    assert all(
        annotated_ids == [doc_id for doc_id in doc_ids if doc_id % 30 == 0]
        for annotated_ids, doc_ids in actual
    )
    assert_same_rows(
        docs.select("doc_id"),
        [(doc_id,) for _, doc_ids in actual for doc_id in doc_ids],
    )
