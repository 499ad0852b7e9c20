"""Tests that clustering, partitioning, bucketing and Bloom filters reduce bytes read, files opened and rows shuffled."""

import re

import pytest
from pyspark.sql import functions as F

from sparkdocs import settings
from sparkdocs.jobs import retrieval
from sparkdocs.operators import lookup, writes
from sparkdocs.plans.membership import bloom_prefilter
from sparkdocs.session import configured
from sparkdocs.sources.keyed import Lookup
from sparkdocs.sources.layout import BUCKETED_JOIN_SETTINGS, Layout
from sparkdocs.sources.tables import read_table, stream_table
from sparkdocs.streaming.stores import stream_write_log
from tests.logs import append_log_file, make_change
from tests.support import (
    Tables,
    assert_same_rows,
    get_query_plan,
    get_downstream_operators,
    collect_tuples,
    unreadable,
)

LOGS = ("doc_changes", "bulk_requests")


def make_numbered_docs(spark, *range_args: int):
    return spark.range(*range_args).selectExpr(
        "id AS doc_no",
        "'i' || id % 3 AS index_name",
        "'note' AS doc_type",
        "string(id) AS doc_id",
        "'' AS parent_id",
    )


def measure_bytes_read(spark, action) -> int:
    def get_total_bytes_read() -> int:
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    # Vectored reads would bypass the file system's counters, and regular reads would read ahead by 64 KB.
    read_conf = {
        "parquet.hadoop.vectored.io.enabled": False,
        "io.file.buffer.size": 512,
    }
    with configured(spark, {**read_conf, "fs.file.impl.disable.cache": True}):
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before


def test_batch_of_a_thousand_writes_reads_a_small_fraction_of_the_store(
    spark, tmp_path
):
    def make_view_count_update(doc_no: int) -> dict:
        return make_change(
            doc_no,
            "update",
            str(doc_no),
            0,
            index_name=f"i{doc_no % 3}",
            script="view_count += 2",
        )

    input_tables = Tables(tmp_path / "in")
    docs = make_numbered_docs(spark, 600_000).withColumn(
        "text", F.concat(F.sha2("doc_id", 512), F.sha2("doc_id", 384))
    )
    docs.withColumn("doc_version", F.lit(1).cast("long")).write.parquet(
        f"{input_tables.folder}/stored_docs.parquet"
    )
    append_log_file(
        input_tables,
        "doc_changes",
        1,
        list(map(make_view_count_update, range(7, 660_000, 660))),
    )
    stored_docs = read_table(spark, input_tables.folder, "stored_docs")
    with configured(spark, {settings.LOOKUP_FILE_ROWS.key: 100_000}):
        stream = stream_write_log(
            stream_table(spark, input_tables.folder, "doc_changes", 1),
            stored_docs,
            str(tmp_path / "out"),
        )
    full_scan_bytes = measure_bytes_read(
        spark, stored_docs.select(F.max(F.xxhash64("*"))).collect
    )
    assert 0 < measure_bytes_read(spark, stream.catch_up) < full_scan_bytes / 4
    updated = (
        stream.current()
        .where("view_count = 2 AND doc_version = 2")
        .select("doc_id", "text")
    )
    assert_same_rows(
        updated, collect_tuples(docs.where("doc_no % 660 = 7").select("doc_id", "text"))
    )


@pytest.mark.parametrize("most_keys", [0, 1_000])
def test_hot_key_spans_files_and_rare_key_lookup_skips_other_files(
    spark, tmp_path, most_keys
):
    skewed_df = spark.range(3_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    with configured(
        spark, {settings.LOOKUP_FILE_ROWS.key: 250, settings.LOOKUP_KEYS.key: most_keys}
    ):
        table = Lookup.of(skewed_df, ["key"], str(tmp_path / "rows.parquet"))
        file_stats_sql = f"SELECT filename, count(*), bool_or(key = 7) FROM '{table.folder}/*.parquet' GROUP BY 1"
        file_stats = Tables(tmp_path).sql(file_stats_sql)
        assert max(row_count for _, row_count, _ in file_stats) < 500
        assert_same_rows(
            table.at(spark.range(-1, 2).toDF("key")),
            collect_tuples(skewed_df.where("key < 2")),
        )
        with unreadable(*(path for path, _, has_key in file_stats if not has_key)):
            assert collect_tuples(table.at(spark.range(7, 8).toDF("key"))) == [(7, 7)]
            assert table.at(spark.range(0).toDF("key")).isEmpty()


@pytest.fixture(scope="module")
def laid_out(spark, awkward, tmp_path_factory) -> Tables:
    tables = Tables.write(
        tmp_path_factory.mktemp("laid-out"),
        **{name: awkward.rows(name) for name in LOGS},
    )
    Layout(2).write(
        read_table(spark, awkward.folder, "stored_docs"),
        f"{tables.folder}/stored_docs.parquet",
    )
    return tables


def test_upsert_too_large_to_broadcast_does_not_shuffle_bucketed_store(
    spark, awkward, laid_out, as_if_huge
):
    def shuffles_documents(tables: Tables) -> bool:
        merged = writes.upsert(
            *(
                read_table(spark, tables.folder, name)
                for name in ("stored_docs", "doc_changes")
            )
        )
        with configured(spark, BUCKETED_JOIN_SETTINGS):
            return "Exchange" in get_downstream_operators(
                get_query_plan(merged), r"FileScan.*doc_no#.*title#"
            )

    assert shuffles_documents(awkward) and not shuffles_documents(laid_out)


@pytest.mark.parametrize(
    "saved, folders, pruned_by",
    [
        ([{"indices": "*-v3"}], "articles-v3/.*", "dynamicpruning"),
        (
            [{"indices": "*-v3"}, {"indices": "live", "doc_types": "Reply, x"}],
            "articles-v3/.*|main/Reply",
            "concat_ws",
        ),
    ],
)
def test_scan_prunes_partitions_by_index_and_type(
    spark, awkward, laid_out, saved, folders, pruned_by
):
    def is_in_selected_partition(path) -> bool:
        return bool(
            re.fullmatch(
                folders, "/".join(name.partition("=")[2] for name in path.parts[-3:-1])
            )
        )

    requests = [
        {**row, "saved_id": saved_id, "kind": "scan"}
        for saved_id, row in enumerate(saved)
    ]
    Tables.write(
        laid_out.path,
        index_catalog=awkward.rows("index_catalog"),
        saved_searches=requests,
    )
    pruned_files = [
        path
        for path in laid_out.path.glob("stored_docs.parquet/*/*/part-*")
        if not is_in_selected_partition(path)
    ]
    expected = awkward.sql(
        f"SELECT doc_no FROM stored_docs WHERE index_name || '/' || doc_type SIMILAR TO '{folders}'"
    )
    with unreadable(*pruned_files):
        scanned = retrieval.scan_indices(spark, laid_out.folder)
        assert_same_rows(scanned.select("doc_no"), expected)
    assert len(pruned_files) > 15 and re.search(
        f"PartitionFilters: .*{pruned_by}", get_query_plan(scanned)
    )


def test_bloom_filter_limits_shuffle_when_key_set_is_too_large_to_broadcast(
    spark, as_if_huge
):
    docs = make_numbered_docs(spark, 200_000)
    keys = make_numbered_docs(spark, 0, 400_000, 40)
    candidates = bloom_prefilter(docs, keys, ["index_name", "doc_id"])
    hit_count, candidate_count = candidates.agg(
        F.count_if(F.col("doc_no") % 40 == 0), F.count("*")
    ).first()
    assert hit_count == 5_000 and candidate_count < hit_count + 0.02 * 200_000
    results = lookup.exists(docs, keys.withColumnRenamed("doc_no", "item_id"))
    assert (
        re.findall(
            "BroadcastHashJoin|Exchange",
            get_downstream_operators(get_query_plan(results), "0, 200000"),
        )[0]
        != "Exchange"
    )
    assert_same_rows(
        results, [(item_id, item_id < 200_000) for item_id in range(0, 400_000, 40)]
    )


def test_saturated_bloom_filter_has_no_false_negatives(spark):
    with configured(spark, {settings.BLOOM_FILTER_BYTES.key: 0}):
        assert (
            bloom_prefilter(spark.range(9_000), spark.range(5_000), ["id"])
            .where("id < 5000")
            .count()
            == 5_000
        )
