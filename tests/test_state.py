"""Streams that keep state in Spark's state store and append to its file sink."""

import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sparkdocs.functions.times import to_timer_ticks
from sparkdocs.jobs import streams
from sparkdocs.sources.schemas import SCHEMAS
from sparkdocs.sources.tables import read_table, stream_table
from sparkdocs.streaming import alerts
from sparkdocs.streaming.lifetimes import stream_expiry
from sparkdocs.streaming.state import deduplicate_arrow_batches
from sparkdocs.streaming.stores import stream_external_versions
from tests.logs import NOON, append_log_file, make_change
from tests.support import (
    Tables,
    assert_same_rows,
    get_query_plan,
    collect_tuples,
    unreadable,
)

HOUR_MS = 3_600_000


def run_to_completion(stream):
    query = stream.start(availableNow=True)
    query.awaitTermination()
    return query


def test_hot_key_is_deduplicated_before_shuffle(spark):
    writes = spark.range(0, 40_000, 1, 2).selectExpr(
        "'main' AS index_name",
        "'note' AS doc_type",
        "IF(id % 1000 = 0, string(id), 'hot') AS doc_id",
        "id AS seq",
    )
    deduplicated = deduplicate_arrow_batches(writes, [("seq", "descending")])
    assert "Exchange" not in get_query_plan(deduplicated)
    expected_seqs = [*range(0, 40_000, 1_000), *range(9_999, 40_000, 10_000)]
    assert_same_rows(deduplicated.select("seq"), [(seq,) for seq in expected_seqs])


def test_version_stream_does_not_reread_previous_output_or_stored_docs(spark, tmp_path):
    def make_write(seq: int, doc_id: str, version: int, op: str = "index") -> dict:
        return make_change(
            seq,
            op,
            doc_id,
            0,
            doc_version=version,
            version_type="external",
            doc={"text": f"v{version}"},
        )

    stored_docs = [
        {
            **make_change(0, "", "kept", 0),
            "doc_no": 1,
            "doc_version": 5,
            "text": "stored",
        }
    ]
    source = Tables.write(tmp_path / "in", stored_docs=stored_docs)
    output = tmp_path / "out"
    append_log_file(
        source,
        "doc_changes",
        1,
        [make_write(seq, "hot", seq // 2) for seq in range(10, 3_000)],
    )
    changes = stream_table(spark, source.folder, "doc_changes", files_per_batch=1)
    stream = stream_external_versions(
        changes, read_table(spark, source.folder, "stored_docs"), str(output)
    )
    run_to_completion(stream)
    append_log_file(
        source,
        "doc_changes",
        2,
        [
            make_write(1, "kept", 5),
            make_write(2, "gone", 9, "delete"),
            make_write(3, "hot", 7),
        ],
    )
    append_log_file(
        source,
        "doc_changes",
        3,
        [
            make_write(4, "gone", 8),
            make_write(5, "hot", 1_499),
            make_write(1, "kept", 5),
        ],
    )
    with unreadable(
        source.path / "stored_docs.parquet", *output.glob("versions/part-*")
    ):
        progress = run_to_completion(stream).recentProgress
    assert [batch.stateOperators[0].numRowsUpdated for batch in progress] == [2, 1]
    assert_same_rows(
        stream.current().drop("index_name", "doc_type"),
        [
            ("hot", 1_499, 5, False, "v1499"),
            ("kept", 5, None, False, "stored"),
            ("gone", 9, 2, True, None),
        ],
    )


def test_timers_survive_restart_and_emit_each_expiry_once(spark, tmp_path):
    source = Tables(tmp_path / "in")
    output = tmp_path / "out"
    microsecond = timedelta(microseconds=1)
    initial_writes = [
        make_change(1, "index", "due", 0, ttl_ms=HOUR_MS),
        make_change(2, "index", "renewed", 0, ttl_ms=HOUR_MS),
    ]
    append_log_file(
        source,
        "doc_changes",
        1,
        [
            *initial_writes,
            make_change(3, "index", "almost", 0, ts=NOON + microsecond, ttl_ms=HOUR_MS),
        ],
    )
    stream = stream_expiry(
        stream_table(spark, source.folder, "doc_changes", files_per_batch=1),
        str(output),
    )
    run_to_completion(stream)
    append_log_file(source, "doc_changes", 2, [make_change(4, "index", "renewed", 1)])
    late_writes = [
        make_change(0, "index", "due", -9),
        make_change(5, "index", "late", -9, ttl_ms=1),
    ]
    append_log_file(source, "doc_changes", 3, initial_writes + late_writes)
    with unreadable(*output.glob("leases/part-*")):
        run_to_completion(stream)
    lease_events = spark.read.parquet(str(output / "leases")).select("seq", "expired")
    assert_same_rows(
        lease_events,
        [(1, False), (2, False), (3, False), (4, False), (1, True), (5, True)],
    )
    expired = dict(collect_tuples(stream.current().select("doc_id", "expired")))
    assert expired == {"due": True, "renewed": False, "almost": False, "late": True}


def test_timer_ticks_preserve_order_and_fit_timestamp_range(spark):
    times = [
        datetime.min,
        datetime(1900, 1, 1),
        datetime(1969, 1, 1),
        NOON,
        NOON + timedelta(microseconds=1),
    ]
    rows = [(str(time),) for time in [*times, datetime(2500, 1, 1), datetime.max]] + [
        (None,)
    ]
    ticks_df = spark.createDataFrame(rows, "time string").select(
        to_timer_ticks(F.col("time").cast("timestamp_ntz"))
    )
    *ticks, null_tick = [tick for (tick,) in collect_tuples(ticks_df)]
    assert (
        ticks == sorted(set(ticks))
        and 0 < ticks[0]
        and ticks[-1] * 1_000 < 2**63
        and null_tick is None
    )


def test_queries_are_anchored_on_their_rarest_terms(spark):
    docs = spark.createDataFrame(
        [("main", "the fox")] * 3 + [("main", "the owl")] * 2, ["index_name", "text"]
    )
    queries = [
        (1, "main", "all", "the owl fox", "AND", None, None),
        (2, "main", "any", "the fox", None, None, None),
    ]
    queries_df = spark.createDataFrame(queries, SCHEMAS["registered_queries"])
    assert_same_rows(
        alerts.anchor_queries(
            queries_df, alerts.compute_index_doc_frequencies(docs)
        ).select("query_id", "term", "others"),
        [
            (1, "main:owl", ["main:fox", "main:the"]),
            (2, "main:fox", []),
            (2, "main:the", ["main:fox"]),
        ],
    )


def test_query_registered_between_runs_alerts_only_on_new_documents(spark, tmp_path):
    def run_with_queries(*queries: str) -> list[tuple]:
        rows = [
            {"query_id": i, "index_name": "main", "query_name": q, "q": q}
            for i, q in enumerate(queries)
        ]
        Tables.write(source.path, registered_queries=rows)
        return collect_tuples(
            streams.percolate_stream(spark, source.folder, tmp_path / "out").select(
                "seq", "query_name"
            )
        )

    source = Tables(tmp_path / "in")
    writes = [
        make_change(seq, "index", "", 0, doc={"text": "red fox"}) for seq in (1, 1, 2)
    ]
    append_log_file(source, "doc_changes", 1, writes[:2])
    assert run_with_queries("red fox") == [(1, "red fox")]
    append_log_file(source, "doc_changes", 2, writes)
    assert_same_rows(
        run_with_queries("red fox", "red"), [(1, "red fox"), (2, "red fox"), (2, "red")]
    )


def test_document_is_routed_only_to_shards_of_its_index(spark, as_if_huge):
    index_sizes = {"large": 600, "small:1": 50, "tiny": 30}
    doc_terms = [
        [f"{index}:word{i}" for i in range(size)] for index, size in index_sizes.items()
    ]
    docs = spark.createDataFrame(list(enumerate(doc_terms)), ["seq", "terms"])
    anchors = docs.selectExpr(
        "'' AS query_name", "explode(terms) AS term", "array('') AS others"
    )
    joined = alerts._meet(docs, anchors)
    assert_same_rows(
        joined.select("seq", "term"),
        [(seq, term) for seq, terms in enumerate(doc_terms) for term in terms],
    )
    assert_same_rows(
        joined.select("seq", "cell").distinct().groupBy("seq").count(),
        [(0, 3), (1, 1), (2, 1)],
    )
