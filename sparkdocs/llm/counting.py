"""Compute corpus-wide fingerprint counts and distribute them back to each block.

Each block pre-aggregates its counts, so even a hot key is shuffled only once per block. The counts
are sent in packets, one per key range. Each range sums its packets and returns the totals in
request order, so the responses do not need to include the fingerprints.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.arrays import Texts, run_starts
from sparkdocs.llm.corpus import (
    Columns,
    Corpus,
    arrow_schema,
    to_arrow_table,
    block_column,
    store,
)
from sparkdocs.llm.limits import MAX_COUNTED_KEYS
from sparkdocs.settings import SHUFFLE_PARTITIONS

# Counts are encoded in one byte. This sentinel means the count is the next value in the packet's "large" column.
_OVERFLOW_MARKER = 255

_PACKET_SCHEMA = "block long, key_range long, small binary, large binary"
_TOTALS_SCHEMA = f"{_PACKET_SCHEMA}, n_keys long, total long"


class GlobalCounts(NamedTuple):
    """Response packets holding the corpus-wide counts for every block."""

    answers: DataFrame

    def notes(self) -> DataFrame:
        """Return the per-block input for :func:`read_global_counts`."""
        return self.answers.drop("n_keys", "total")

    def overall(self) -> tuple[int, int]:
        """Return the number of fingerprints with a positive count and the sum of all counts."""
        return tuple(
            value or 0
            for value in self.answers.agg(F.sum("n_keys"), F.sum("total")).first()
        )


def aggregate_global_counts(
    corpus: Corpus,
    count_block: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    expected_keys: float,
) -> GlobalCounts:
    """Sum fingerprint counts across all blocks.

    ``count_block`` returns a block's distinct fingerprints in ascending order, and their counts.
    ``expected_keys`` estimates the total keys emitted by all blocks and determines the number of key ranges.
    """
    spark = corpus.rows.sparkSession
    n_ranges = max(
        math.ceil(expected_keys / MAX_COUNTED_KEYS.of(spark)),
        SHUFFLE_PARTITIONS.of(spark),
    )
    response_schema = arrow_schema(_TOTALS_SCHEMA)

    def build_requests(block: pa.Table) -> Columns:
        keys, counts = count_block(block)
        key_range = (keys >> np.uint64(33)).astype(np.int64) * n_ranges >> 31
        offsets = np.append(np.flatnonzero(run_starts(key_range)), len(keys))
        return {
            "block": block_column(block, len(offsets) - 1),
            "key_range": key_range[offsets[:-1]],
            "keys": _split_into_packets(keys, offsets),
            **_pack_counts(counts, offsets),
        }

    def aggregate_key_range(packets: pa.Table) -> pa.Table:
        requested_keys = Texts.of(packets["keys"])
        keys, inverse = np.unique(
            requested_keys.data.view(np.uint64), return_inverse=True
        )
        totals = np.bincount(inverse, _unpack_counts(packets), len(keys)).astype(
            np.int64
        )
        is_first = np.arange(len(packets)) == 0
        responses = {
            "block": packets["block"],
            "key_range": packets["key_range"],
            **_pack_counts(totals[inverse], requested_keys.offsets // 8),
            "n_keys": is_first * np.count_nonzero(totals),
            "total": is_first * totals.sum(),
        }
        return to_arrow_table(responses, response_schema)

    return GlobalCounts(
        store(
            corpus.map(build_requests, f"{_PACKET_SCHEMA}, keys binary")
            .groupBy("key_range")
            .applyInArrow(aggregate_key_range, _TOTALS_SCHEMA)
        )
    )


def read_global_counts(packets: pa.Table) -> np.ndarray:
    """Return the corpus-wide counts of a block's distinct fingerprints, in ascending fingerprint order."""
    return _unpack_counts(packets.sort_by("key_range"))


def _split_into_packets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Texts(values.view(np.uint8), offsets * values.itemsize).to_arrow()


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> Columns:
    overflow_idx = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    return {
        "small": _split_into_packets(
            np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": _split_into_packets(
            counts[overflow_idx].astype(np.int64),
            np.searchsorted(overflow_idx, offsets),
        ),
    }


def _unpack_counts(packets: pa.Table) -> np.ndarray:
    counts = Texts.of(packets["small"]).data.astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = Texts.of(packets["large"]).data.view(np.int64)
    return counts
