"""Query plan helpers match their naive equivalents and split hot keys."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkdocs.jobs.retrieval import source_filter
from sparkdocs.plans import graphs, scratch
from sparkdocs.plans.balance import join_salted, join_skewed
from sparkdocs.plans.ordered import (
    BLOCK_COLUMN,
    assign_blocks,
    add_row_numbers,
    split_by_group_size,
    with_preceding_aggregates,
)
from sparkdocs.plans.ranking import top_rows
from sparkdocs.session import configured
from sparkdocs.settings import MAP_SIDE_RANK_LIMIT, MAX_GROUP_ROWS
from sparkdocs.sources import files
from tests.support import assert_same_rows, get_query_plan, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has a third of the rows and every other key has at most five."""
    return spark.range(6_000).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id DIV 5 + 1) AS key",
        "IF(id % 7 = 0, NULL, pmod(hash(id), 50)) AS value",
    )


@pytest.mark.parametrize(
    "keys, largest", [(["key"], 10**6), (["key"], 100), (["key"], 1), ([], 100)]
)
def test_preceding_aggregates_match_window_function(spark, skewed, keys, largest):
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*", F.sum("value").over(window), F.min("value").over(window)
    )
    with configured(spark, {MAX_GROUP_ROWS.key: largest}):
        value = F.col("value")
        actual = with_preceding_aggregates(
            skewed, keys, [F.desc("id")], total=(F.sum, value), lowest=(F.min, value)
        )
        assert_same_rows(actual, collect_tuples(expected))


def test_only_hot_group_is_split_into_balanced_blocks(spark, skewed):
    with configured(spark, {MAX_GROUP_ROWS.key: 100}):
        small_df, large_df = split_by_group_size(skewed, ["key"])
    sizes = [
        size
        for _, size in collect_tuples(
            assign_blocks(large_df, ["key"], ["id"]).groupBy(BLOCK_COLUMN).count()
        )
    ]
    assert small_df.count() == 4_000 and sum(sizes) == 2_000 and max(sizes) < 400


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbers_match_window_function(skewed, as_if_huge, keys):
    order = [F.desc("value"), "id"]
    expected = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    assert_same_rows(
        add_row_numbers(skewed, keys, order, "place"), collect_tuples(expected)
    )


@pytest.mark.parametrize(
    "limit, sign", [(30, "Partial"), (1_500, "xxhash64"), (50_000, BLOCK_COLUMN)]
)
def test_top_rows_match_window_function_for_every_strategy(spark, skewed, limit, sign):
    group_limit = F.expr("IF(key = 0, 1800, 2)")
    ranked = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    with configured(spark, {MAP_SIDE_RANK_LIMIT.key: 1_000}):
        actual = top_rows(skewed, ["key"], ["value"], ["id"], limit, group_limit)
        assert sign in get_query_plan(actual)
        assert_same_rows(
            actual,
            collect_tuples(
                ranked.where(F.col("rank") <= F.least(group_limit, F.lit(limit)))
            ),
        )


def test_skew_join_splits_hot_key_between_two_aggregations(spark, skewed):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
    }
    min_ids = skewed.groupBy("key").agg(F.min("id").alias("lowest"))

    def uses_skew_join(joined) -> bool:
        totals = joined.groupBy("key").agg(F.sum(F.col("id") - F.col("lowest")))
        totals.collect()
        return "skew=true" in get_query_plan(totals)

    with configured(spark, skew_conf):
        assert not uses_skew_join(skewed.join(min_ids, "key"))
        assert uses_skew_join(join_skewed(skewed, min_ids, ["key"]))
        assert uses_skew_join(join_skewed(skewed, min_ids, ["key"], "left"))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_huge):
    right_df = spark.range(30).selectExpr("id AS other_id", "id % 3 AS key")
    salted = join_salted(skewed, right_df, ["key"], F.col("key") == 0, ["id"])
    assert_same_rows(salted, collect_tuples(skewed.join(right_df, "key")))
    sizes = [
        size
        for _, size in collect_tuples(salted.groupBy(F.spark_partition_id()).count())
    ]
    assert len(sizes) > 1 and max(sizes) < 0.7 * sum(sizes)


def count_passes(monkeypatch) -> list:
    passes = []
    monkeypatch.setattr(
        graphs, "materialize", lambda df: passes.append(1) or scratch.materialize(df)
    )
    return passes


def test_deep_chain_resolves_in_few_passes(spark, monkeypatch):
    passes = count_passes(monkeypatch)
    edges = [(node, node - 1) for node in range(1, 3_000)] + [
        (-1, -2),
        (-2, -1),
        (-3, -1),
        (-4, -9),
    ]
    chain_ends = graphs.resolve_chain_ends(
        spark.createDataFrame(edges, "node bigint, next bigint")
    )
    cyclic_rows = [(node, None, None) for node in (-1, -2, -3)]
    assert_same_rows(
        chain_ends,
        [(node, 0, node) for node in range(1, 3_000)] + cyclic_rows + [(-4, -9, 1)],
    )
    assert len(passes) <= 8


def test_connected_components_converge_in_few_passes_on_path_and_star_graphs(
    spark, monkeypatch
):
    passes = count_passes(monkeypatch)
    path = random.Random(1).sample(range(500), 500)
    edges = [
        *zip(path, path[1:]),
        *[(2_000, leaf) for leaf in range(1_000, 2_000)],
        (5_000, 5_000),
    ]
    components = graphs.connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert_same_rows(
        components,
        [(node, 0) for node in range(1, 500)]
        + [(node, 1_000) for node in range(1_001, 2_001)],
    )
    assert len(passes) <= 14


def test_excluded_columns_are_pruned_from_scan(spark, awkward):
    assert (
        "text"
        not in get_query_plan(source_filter(spark, awkward.folder)).split("ReadSchema")[
            1
        ]
    )


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_tables(
    spark, tmp_path, monkeypatch
):
    original_get = spark.conf.get
    overrides = {scratch.CHECKPOINT_SETTING: str(tmp_path)}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, default=None: overrides.get(key) or original_get(key, default),
    )
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(spark.range(3)).inputFiles()[0]
    assert str(tmp_path) in scoped_file and not files.exists(spark, scoped_file)
    assert unscoped_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))
