"""Event-time streams for document expiry and time-windowed deduplication of creates."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.columns import null_as_false, is_non_empty
from sparkdocs.functions.times import as_instant, expiry_time, to_timer_ticks
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.ranking import get_latest_per_key
from sparkdocs.sources.schemas import ADDRESS_COLUMNS
from sparkdocs.streaming.live_table import (
    LiveResult,
    LiveTable,
    append_to_table,
    build_batch_writer,
    keep_last,
)
from sparkdocs.streaming.state import ExpiryProcessor, deduplicate_arrow_batches


def stream_expiry(changes: DataFrame, output_dir: str) -> LiveResult:
    """Track ``seq``, ``expires_at`` and ``expired`` for the latest ``index`` write to each address.

    Event time is the maximum ``sent_at`` seen so far. Each document has an event-time timer that marks it as
    expired without requiring another write. A later write renews a document, even an expired one. Every renewal
    and expiry is appended to the table ``leases`` in ``output_dir``, which other streams can consume.
    """
    expires_at = expiry_time(F.coalesce("ts", "sent_at"), F.col("ttl_ms"))
    writes = (
        changes.where((F.col("op") == "index") & is_non_empty("doc_id"))
        .withColumn("clock", F.timestamp_millis(to_timer_ticks(F.col("sent_at"))))
        .withWatermark("clock", "0 seconds")
        # Drop the event-time column so the watermark still fires timers but does not discard late writes.
        .select(
            *ADDRESS_COLUMNS,
            "seq",
            expires_at.cast("string").alias("expires_at"),
            to_timer_ticks(expires_at).alias("due"),
        )
    )
    by_address = deduplicate_arrow_batches(writes, [("seq", "descending")]).groupBy(
        *ADDRESS_COLUMNS
    )
    lease_events = by_address.transformWithState(
        ExpiryProcessor(), ExpiryProcessor.REPORT, "Append", "EventTime"
    )
    leases = append_to_table(
        lease_events.withColumn(
            "expires_at", F.col("expires_at").cast("timestamp_ntz")
        ),
        output_dir,
        "leases",
    )
    return replace(
        leases,
        current=lambda: get_latest_per_key(
            leases.current(), ADDRESS_COLUMNS, F.struct("seq", "expired")
        ),
    )


def stream_deduplicated_creates(
    changes: DataFrame, output_dir: str, delay: timedelta, disorder: timedelta
) -> LiveResult:
    """Deduplicate creates, dropping any received less than ``delay`` after another for the same address.

    State is bounded because the watermark on ``received_at`` evicts an address soon after its delay has passed.
    Rows may be out of order by up to ``disorder``. Rows that arrive too late to be deduplicated are
    written to the table ``late``.

    Time is divided into periods of length ``delay``. Only the first create per address and period is a
    candidate, and it is kept unless the last create of the previous period was less than ``delay`` earlier.
    One windowed aggregation computes both, so bursts of duplicates are pre-aggregated before the shuffle and
    the result does not depend on batch boundaries.
    """
    period_seconds = int(delay.total_seconds())
    creates = changes.where((F.col("op") == "create") & is_non_empty("doc_id"))
    windowed_creates = (
        creates.withColumn("arrival", as_instant(F.col("received_at")))
        .withWatermark("arrival", f"{int(disorder.total_seconds())} seconds")
        .withColumn(
            "span",
            F.window(
                "arrival", f"{2 * period_seconds} seconds", f"{period_seconds} seconds"
            ),
        )
    )
    in_current_period = (
        F.unix_seconds("arrival") >= F.unix_seconds("span.start") + period_seconds
    )
    candidates = (
        windowed_creates.groupBy(*ADDRESS_COLUMNS, "span")
        .agg(
            F.min(
                F.when(
                    in_current_period,
                    F.struct("received_at", "seq", "doc.title", "doc.text"),
                )
            ).alias("first"),
            F.max(F.when(~in_current_period, F.col("received_at"))).alias("previous"),
        )
        .where("first IS NOT NULL")
        .select(
            *ADDRESS_COLUMNS,
            F.unix_seconds("span.end").alias("period"),
            "first.*",
            null_as_false(
                F.col("first.received_at") - F.col("previous") < F.lit(delay)
            ).alias("repeat"),
        )
    )
    output_columns = [*ADDRESS_COLUMNS, "seq", "received_at", "title", "text"]
    group_keys = [*ADDRESS_COLUMNS, "period"]
    period_end = (
        F.floor(F.unix_seconds(as_instant(F.col("received_at"))) / period_seconds) + 1
    ) * period_seconds
    raw_creates = creates.select(
        *ADDRESS_COLUMNS,
        period_end.alias("period"),
        "seq",
        "received_at",
        "doc.title",
        "doc.text",
    )
    schema = candidates.selectExpr("*", "0L AS batch_no").schema
    creates_table = LiveTable(
        changes.sparkSession,
        f"{output_dir}/creates",
        schema,
        keep_last(group_keys, "batch_no"),
    )
    late_table = LiveTable(
        changes.sparkSession,
        f"{output_dir}/late",
        raw_creates.select(output_columns).schema,
        DataFrame.distinct,
    )

    def process_batch(batch_no: int, batch: DataFrame) -> None:
        # The aggregation emits every group that accepted a row, so rows with no matching group arrived too late.
        aggregated = batch.where("repeat IS NOT NULL")
        late_table.commit(
            batch_no,
            join_skewed(
                batch.where("repeat IS NULL"), aggregated, group_keys, "left_anti"
            ),
        )
        creates_table.commit(
            batch_no, aggregated.withColumn("batch_no", F.lit(batch_no))
        )

    return LiveResult(
        build_batch_writer(
            candidates.unionByName(raw_creates, allowMissingColumns=True),
            output_dir,
            process_batch,
        ).outputMode("update"),
        lambda: creates_table.read().where("NOT repeat").select(output_columns),
        {"late": late_table.read},
    )
