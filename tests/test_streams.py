"""Streams produce the same result regardless of micro-batch boundaries or worst-case interruptions."""

from datetime import timedelta

import pytest

from sparkdocs.jobs import streams
from sparkdocs.jobs.search import search_batch
from sparkdocs.session import configured
from sparkdocs.settings import LOOKUP_FILE_ROWS
from sparkdocs.sources.tables import stream_table
from sparkdocs.streaming import stores
from sparkdocs.streaming.lifetimes import stream_deduplicated_creates
from sparkdocs.streaming.live_table import LiveTable, sum_by_key
from tests.logs import append_log_file, make_change
from tests.support import Tables, assert_same_rows, collect_tuples

LOGS = {"bulk_load_stream": "bulk_requests", "search_stats_stream": "search_requests"}
BATCH_EQUIVALENTS = {
    "bulk_load_stream": "bulk_load",
    "write_log_stream": "write_log_replay",
}

# These streams write through Spark's built-in file sink.
APPEND_MODE_STREAMS = ("version_stream", "expire_stream", "percolate_stream")


@pytest.fixture(autouse=True)
def small_lookup_files(spark):
    with configured(spark, {LOOKUP_FILE_ROWS.key: 100}):
        yield


def test_documents_expire_as_event_time_advances_and_can_be_renewed(spark, tmp_path):
    source = Tables(tmp_path / "in")
    hour_ms = 3_600_000

    def process_write(file_no: int, write: dict) -> dict:
        append_log_file(source, "doc_changes", file_no, [write])
        return dict(
            collect_tuples(
                streams.expire_stream(spark, source.folder, tmp_path / "out").select(
                    "doc_id", "expired"
                )
            )
        )

    assert process_write(1, make_change(1, "index", "a", 0, ttl_ms=hour_ms)) == {
        "a": False
    }
    assert process_write(2, make_change(2, "delete", "b", 5)) == {"a": False}
    assert process_write(3, make_change(3, "index", "b", 1)) == {"a": True, "b": False}
    assert process_write(4, make_change(4, "index", "a", 2, ttl_ms=hour_ms)) == {
        "a": False,
        "b": False,
    }


def test_create_deduplication_state_stays_bounded(spark, tmp_path):
    source = Tables(tmp_path / "in")
    hour = timedelta(hours=1)
    for day in range(6):
        creates = [
            make_change(100 * day + i, "create", f"{day}-{i}", 24 * day)
            for i in range(20)
        ]
        append_log_file(source, "doc_changes", day, creates)
    changes = stream_table(spark, source.folder, "doc_changes", files_per_batch=1)
    stream = stream_deduplicated_creates(
        changes, str(tmp_path / "out"), delay=hour, disorder=hour
    )
    query = stream.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    # Each create falls in two windows, and the watermark lags by one micro-batch.
    assert (
        max(
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        )
        <= 2 * 2 * 20
    )
    assert stream.current().count() == 6 * 20


def test_live_table_compacts_old_parts_and_ignores_replayed_batches(spark, tmp_path):
    table = LiveTable(
        spark,
        str(tmp_path),
        "key string, total bigint",
        sum_by_key(["key"]),
        sorted_by="total",
    )
    assert table.read().isEmpty()
    for batch_id in [*range(9), 8, 9, 10, 10]:
        table.commit(batch_id, spark.sql(f"SELECT 'a' AS key, {2**batch_id} AS total"))
        if batch_id == 8:
            assert table.rows_before(8).count() == 8
    assert collect_tuples(table.read()) == [("a", 2**11 - 1)]
    assert sorted(total for _, total in collect_tuples(table.rows_before(10))) == [
        1,
        2**9 - 2,
        2**9,
    ]
    assert Tables(tmp_path).sql(
        f"SELECT count(*), sum(total) FROM '{tmp_path}/*/*.parquet'"
    ) == [(4, 2**11 - 1)]


def test_live_table_looks_up_keys_in_all_parts_and_deletes_only_current_run_parts(
    spark, tmp_path
):
    first_run, resumed_run = (
        LiveTable(spark, str(tmp_path), "id bigint", keys=["id"]) for _ in range(2)
    )
    for batch_id in range(1, 11):
        (first_run if batch_id < 3 else resumed_run).commit(
            batch_id, spark.range(batch_id, 1_500, 10, 1)
        )
    assert_same_rows(resumed_run.look_up(spark.range(7, 11), 10), [(7,), (8,), (9,)])
    assert len(list(tmp_path.glob("*1-*8/part-*"))) == 12
    batch_ranges = [
        tuple(map(int, part.name.split("-"))) for part in sorted(tmp_path.glob("0*"))
    ]
    assert batch_ranges == [(1, 1), (1, 8), (2, 2), (9, 9), (10, 10)]


def test_retries_and_late_writes_do_not_replay_full_history_of_hot_key(
    spark, tmp_path, monkeypatch
):
    def make_update(seq: int) -> dict:
        return make_change(
            seq,
            "update",
            "hot",
            0,
            script="view_count = 0" if seq == 850 else "view_count += 1",
        )

    def spy_replay(initial_state, writes):
        replay_counts.append(writes.count())
        return original_replay(initial_state, writes)

    source = Tables.write(
        tmp_path / "in",
        stored_docs=[{**make_change(0, "", "hot", 0), "doc_no": 1, "doc_version": 1}],
    )
    for file_no in range(10):
        seqs = [seq for seq in range(100 * file_no, 100 * file_no + 100) if seq != 850]
        append_log_file(
            source,
            "doc_changes",
            file_no,
            list(map(make_update, [*seqs, 3, *[850] * (file_no == 9)])),
        )
    original_replay, replay_counts = stores.replay, []
    monkeypatch.setattr(stores, "replay", spy_replay)
    result = streams.write_log_stream(spark, source.folder, files_per_batch=1)
    assert collect_tuples(result.select("doc_version", "view_count")) == [(1_001, 149)]
    assert replay_counts == [100] * 8 + [99, 200]


def test_create_behind_watermark_is_reported_as_late(spark, tmp_path):
    source = Tables(tmp_path / "in")
    for i, (doc_id, hours) in enumerate([("a", 1_000), ("b", 1_001), ("c", 0)]):
        append_log_file(
            source, "doc_changes", i, [make_change(i, "create", doc_id, hours)]
        )
    accepted = streams.create_within_delay_stream(
        spark, source.folder, tmp_path / "out", files_per_batch=1
    )
    assert_same_rows(accepted.select("doc_id"), [("a",), ("b",)])
    assert Tables(max((tmp_path / "out").glob("as-of-*"))).sql(
        "SELECT doc_id, seq FROM late"
    ) == [("c", 2)]


def test_batch_job_can_search_stream_output(spark, tmp_path):
    source = Tables.write(tmp_path / "in", stored_docs=[])
    # The second request is deliberately malformed.
    bodies = [
        '{"index": {"_index": "main", "_type": "note", "_id": "a"}}\n{"text": "red fox"}',
        "{",
    ]
    append_log_file(
        source,
        "bulk_requests",
        1,
        [{"request_id": i, "body": body} for i, body in enumerate(bodies)],
    )
    streams.bulk_load_stream(spark, source.folder, tmp_path / "out")
    snapshot = Tables.write(
        tmp_path / "out" / "as-of-1", search_requests=[{"search_id": 1, "q": "fox"}]
    )
    assert collect_tuples(
        search_batch(spark, snapshot.folder).select("doc_id", "doc_version")
    ) == [("a", 1)]
    assert snapshot.sql(
        "SELECT request_id, item_no FROM quarantine WHERE reason <> ''"
    ) == [(1, None)]
