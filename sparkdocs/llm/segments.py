"""Partition the windows of a corpus into shards so that identical windows are co-located.

A window is a fixed number of consecutive symbols (words or bytes). Its *anchor* is the minimum
fingerprint among its n-grams of half that length (winnowing: Schleimer, Wilkerson and Aiken, 2003).
Identical windows have the same anchor, and adjacent windows usually do too, so a text splits into
a few *segments* with one anchor each. A segment whose anchor is unique contains no duplicate
windows and is not shuffled. Fingerprints are only used for routing; shards compare the actual text.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sparkdocs.llm.arrays import (
    Texts,
    ngram_fingerprints,
    mix,
    lengths_to_offsets,
    run_starts,
    whole,
)
from sparkdocs.llm.corpus import Columns, Corpus, block_column, map_batches, store
from sparkdocs.llm.counting import aggregate_global_counts, read_global_counts
from sparkdocs.llm.limits import MAX_ANCHOR_SEGMENTS, SHARD_BYTES

# Periodic text keeps the same anchor indefinitely, so split its segments after about this many windows.
_MAX_RUN_LENGTH = 1_024

# Windows per chunk when computing anchors. Longer texts are processed in overlapping chunks.
_STRETCH_WINDOWS = 2**22

_POSITION_MASK = np.uint64(2**32 - 1)

_SEGMENT_SCHEMA = "anchor long, salt long, weight byte, total long, block long, start int, text binary"


class Segments(NamedTuple):
    """Symbol ranges. ``weight`` is 2 if the anchor repeats within the segment, otherwise 1."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    weight: np.ndarray


class Shard(NamedTuple):
    """The segments for a subset of anchors. Identical segments share one entry in ``distinct``."""

    number: int
    rows: pa.Table
    distinct: pa.Array
    text_of_row: np.ndarray
    # For each distinct text, whether its anchor also has segments in other shards.
    is_split: np.ndarray


def build_byte_segments(corpus: Corpus, window: int) -> DataFrame:
    """Return the segments that may contain a duplicate byte window. ``start`` is a byte offset in the block."""

    def segment_block(
        block: pa.Table,
    ) -> tuple[Segments, Callable[[Segments], Columns]]:
        texts = Texts.of(block["text"])

        def build_columns(segments: Segments) -> Columns:
            return {"text": texts.slices(segments.start, segments.end).to_arrow()}

        return split_into_segments(texts.data, texts.offsets, window), build_columns

    return _find_recurring_segments(
        corpus, segment_block, _SEGMENT_SCHEMA, bytes_per_segment=window / 4
    )


def build_word_segments(corpus: Corpus, window: int) -> DataFrame:
    """Return the segments that may contain a duplicate word window.

    ``start`` is a word offset in the block and ``position`` is a word offset in the document. A
    null ``doc_id`` is replaced with the maximum int64 value.
    """

    def segment_block(
        block: pa.Table,
    ) -> tuple[Segments, Callable[[Segments], Columns]]:
        texts = Texts.of(block["text"])
        words = texts.words()

        def build_columns(segments: Segments) -> Columns:
            return {
                "text": texts.slices(
                    words.starts[segments.start], words.ends[segments.end - 1]
                ).to_arrow(),
                "doc_id": block["doc_id"].fill_null(2**63 - 1).take(segments.row),
                "position": segments.start - words.offsets[segments.row],
            }

        return (
            split_into_segments(texts.fingerprints(words), words.offsets, window),
            build_columns,
        )

    return _find_recurring_segments(
        corpus,
        segment_block,
        f"{_SEGMENT_SCHEMA}, doc_id long, position int",
        bytes_per_segment=1.5 * window,
    )


def search_shards(
    segments: DataFrame, search_fn: Callable[[Shard], Iterable[Columns]], schema: str
) -> DataFrame:
    """Repartition segments by salted anchor, apply ``search_fn`` to each shard and materialise the results."""
    shard_bytes = SHARD_BYTES.of(segments.sparkSession)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_id, rows in enumerate(
            _split_into_shards(batches, shard_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield from search_fn(_build_shard(shard_id, rows))

    partitioned = (
        segments.repartition("anchor", "salt")
        .drop("salt")
        .sortWithinPartitions("anchor")
    )
    return store(map_batches(partitioned, search_partition, schema))


def split_into_segments(
    symbols: np.ndarray, offsets: np.ndarray, window: int
) -> Segments:
    """Split texts into segments so that each window belongs to exactly one segment."""
    chunk_segments = []
    for chunk_start in range(0, max(len(symbols) - window + 1, 1), _STRETCH_WINDOWS):
        chunk = symbols[chunk_start : chunk_start + _STRETCH_WINDOWS + window - 1]
        segments = _segment_chunk(
            chunk, (offsets - chunk_start).clip(0, len(chunk)), window
        )
        chunk_segments.append(
            segments._replace(
                start=segments.start + chunk_start, end=segments.end + chunk_start
            )
        )
    return Segments(*map(np.concatenate, zip(*chunk_segments)))


def _segment_chunk(symbols: np.ndarray, offsets: np.ndarray, window: int) -> Segments:
    ngram_size = (window + 1) // 2
    fingerprints = ngram_fingerprints(symbols, ngram_size)
    minima = _sliding_minimum(
        (fingerprints & ~_POSITION_MASK)
        | np.arange(len(fingerprints), dtype=np.uint64),
        window - ngram_size + 1,
    )
    is_boundary = np.append(run_starts(minima), True)
    has_window = np.diff(offsets) >= window
    is_boundary[offsets[:-1][has_window]] = is_boundary[
        offsets[1:][has_window] - window + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    start = boundaries[:-1]
    end = boundaries[1:] + window - 1
    row = np.searchsorted(offsets, start, "right") - 1
    in_bounds = end <= offsets[row + 1]
    start = start[in_bounds]
    end = end[in_bounds]
    row = row[in_bounds]
    # Minimum fingerprints skew low, so rehash them to avoid concentrating anchors in a few key ranges.
    anchor = mix(fingerprints[minima[start] & _POSITION_MASK])
    run_offsets = np.append(
        np.flatnonzero(run_starts(anchor, row, start // _MAX_RUN_LENGTH)), len(anchor)
    )
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    return Segments(
        anchor[first], row[first], start[first], end[last], 1 + (last > first)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_recurring_segments(
    corpus: Corpus, cut: Callable, schema: str, bytes_per_segment: float
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, salting hot anchors to reduce skew."""
    max_segments = MAX_ANCHOR_SEGMENTS.of(corpus.rows.sparkSession)

    def count_anchors(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        segments, _ = cut(block)
        return np.unique(
            np.repeat(segments.anchor, segments.weight), return_counts=True
        )

    def select_recurring(block: pa.Table, anchor_counts: pa.Table) -> Columns:
        segments, build_columns = cut(block)
        total = read_global_counts(anchor_counts)[
            np.unique(segments.anchor, return_inverse=True)[1]
        ]
        recurring, total = (
            Segments(*(column[total > 1] for column in segments)),
            total[total > 1],
        )
        block_ids = block_column(block, len(total))
        salt_hashes = mix(
            mix(block_ids.astype(np.uint64)) + recurring.start.astype(np.uint64)
        ).view(np.int64)
        return {
            "anchor": recurring.anchor.view(np.int64),
            "salt": salt_hashes % ((total - 1) // max_segments + 1),
            "weight": recurring.weight,
            "total": total,
            "block": block_ids,
            "start": recurring.start,
            **build_columns(recurring),
        }

    global_counts = aggregate_global_counts(
        corpus, count_anchors, corpus.n_bytes() / bytes_per_segment
    )
    return corpus.map_with(global_counts.notes(), select_recurring, schema)


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Split anchor-sorted rows into shards at anchor boundaries, unless a single anchor overflows a shard."""
    pending_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending_batches, batch])
        anchors = rows["anchor"].to_numpy()
        offsets = lengths_to_offsets(pc.binary_length(rows["text"]).to_numpy())
        start = 0
        while offsets[-1] - offsets[start] >= 3 * shard_bytes:
            min_end, max_end = np.searchsorted(
                offsets, offsets[start] + np.array([1, 3]) * shard_bytes
            )
            end = min(np.searchsorted(anchors, anchors[min_end - 1], "right"), max_end)
            yield rows[start:end]
            start = end
        pending_batches = [
            remainder for remainder in rows[start:].to_batches() if len(remainder)
        ]
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _build_shard(number: int, rows: pa.Table) -> Shard:
    encoded = whole(rows["text"]).dictionary_encode()
    text_indices = encoded.indices.to_numpy()
    anchor_indices = np.cumsum(run_starts(rows["anchor"].to_numpy())) - 1
    is_split = np.zeros(len(encoded.dictionary), bool)
    is_split[text_indices] = (
        np.bincount(anchor_indices, rows["weight"].to_numpy())[anchor_indices]
        < rows["total"].to_numpy()
    )
    return Shard(number, rows, encoded.dictionary, text_indices, is_split)
