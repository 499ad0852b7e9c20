"""Stateful processors that keep per-address state in Spark's state store.

A batch accesses only the state for its own addresses and for expired timers. Spark checkpoints that state
with the stream's progress, so an executor failure or a restart does not apply an update twice.
"""

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from sparkdocs.sources.schemas import ADDRESS_COLUMNS

# Pickle this module's classes by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deduplicate_arrow_batches(
    writes: DataFrame, sort_keys: Sequence[tuple[str, str]]
) -> DataFrame:
    """Keep the first write per address within each Arrow batch, ordered by the Arrow ``sort_keys``.

    A stream cannot aggregate before a stateful operator. This is a stateless alternative that reduces a hot
    key to one shuffled row per several thousand input rows.
    """

    def keep_first_per_address(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_table = pa.table(batch).sort_by(list(sort_keys))
            indexed_keys = sorted_table.select(ADDRESS_COLUMNS).append_column(
                "row", pa.array(range(len(batch)), pa.int64())
            )
            yield from sorted_table.take(
                indexed_keys.group_by(ADDRESS_COLUMNS).aggregate([("row", "min")])[
                    "row_min"
                ]
            ).to_batches()

    return writes.mapInArrow(keep_first_per_address, writes.schema)


class HighestVersionProcessor(StatefulProcessor):
    """Emit a write if it has the highest ``doc_version`` so far for its address, breaking ties by lowest ``seq``."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._best = handle.getValueState(
            "best", "doc_version bigint, earliness bigint"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        candidate = max(rows, key=self._precedence)
        stored_precedence = self._best.get()
        if stored_precedence is None or self._precedence(candidate) > tuple(
            stored_precedence
        ):
            self._best.update(self._precedence(candidate))
            yield candidate

    @staticmethod
    def _precedence(write: Row) -> tuple[int, int]:
        return write.doc_version, ~write.seq


class ExpiryProcessor(StatefulProcessor):
    """Emit an event when a write renews a document, and another when the watermark reaches its ``due`` time.

    Each address has at most one timer. Its ``seq`` is retained after the timer fires, so a late-arriving older
    write cannot renew the document.
    """

    REPORT = "index_name string, doc_type string, doc_id string, seq bigint, expires_at string, expired boolean"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._lease = handle.getValueState(
            "lease", "seq bigint, expires_at string, timer bigint"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        latest_write = max(rows, key=lambda row: row.seq)
        stored_seq, _, timer = self._lease.get() or (None, None, None)
        if stored_seq is not None and latest_write.seq <= stored_seq:
            return
        if timer is not None:
            self._timers.deleteTimer(timer)
        is_expired = (
            latest_write.due is not None
            and latest_write.due <= timerValues.getCurrentWatermarkInMs()
        )
        timer = None if is_expired else latest_write.due
        if timer is not None:
            self._timers.registerTimer(timer)
        self._lease.update((latest_write.seq, latest_write.expires_at, timer))
        yield Row(
            **dict(zip(ADDRESS_COLUMNS, key)),
            seq=latest_write.seq,
            expires_at=latest_write.expires_at,
            expired=is_expired
        )

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        seq, expires_at, _ = self._lease.get()
        self._lease.update((seq, expires_at, None))
        yield Row(
            **dict(zip(ADDRESS_COLUMNS, key)),
            seq=seq,
            expires_at=expires_at,
            expired=True
        )
