"""Remove long duplicate byte sequences using suffix arrays.

Each shard builds a suffix array over its segments and detects duplicates from the longest common
prefix (LCP) of adjacent suffixes. Segments are partitioned by anchor, so most shards are
independent. When an anchor spans several shards, their sorted suffixes are merged by binary search.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.arrays import (
    Texts,
    coverage_mask,
    join_indices,
    lengths_to_offsets,
    group_indices,
    run_starts,
    segment_sums,
    window_starts,
)
from sparkdocs.llm.corpus import Columns, Corpus
from sparkdocs.llm.limits import SHARD_BYTES
from sparkdocs.llm.segments import Shard, build_byte_segments, search_shards
from sparkdocs.llm.suffix_arrays import (
    compute_lcp_lengths,
    merge_runs,
    build_suffix_array,
)
from sparkdocs.settings import SHUFFLE_PARTITIONS

# Sentinel between segments. It is outside the byte range, so no match can cross it.
_SEPARATOR = 256

_SPAN_SCHEMA = "block long, start int, end int"


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove duplicate byte sequences, returning ``(doc_id, n_bytes, n_removed, spans, kept)`` for every row.

    A UTF-8 byte is removed if it is part of a ``min_bytes``-byte window within one text that also
    occurs at any other position in the input. All occurrences are removed, including overlapping
    ones, so no copy is kept for duplicate rows. ``spans`` holds the maximal removed ranges. ``kept``
    is binary because a span boundary may split a multi-byte character.

    IDs do not affect matching and may be null. Null and empty texts have zero bytes, long texts are
    not truncated, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    corpus = Corpus.of(docs)
    shard_results = search_shards(
        build_byte_segments(corpus, min_bytes),
        partial(_search_shard, window=min_bytes),
        f"{_SPAN_SCHEMA}, prefix binary, shard long, rank int",
    )
    local_spans = shard_results.where("prefix IS NULL").select("block", "start", "end")
    duplicate_spans = local_spans.union(
        _merge_shards(shard_results.where("prefix IS NOT NULL"), min_bytes)
    )
    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary"
    return corpus.map_with(duplicate_spans, _remove_bytes, schema)


def _search_shard(shard: Shard, window: int) -> Iterator[Columns]:
    """Yield a shard's duplicate spans, then the windows that may occur in other shards, with their suffix ranks."""
    texts = Texts.of(shard.distinct)
    symbols = np.insert(texts.data.astype(np.int16), texts.offsets[1:], _SEPARATOR)
    starts, segment = window_starts(texts.offsets, window)
    suffixes = starts + segment
    offset = starts - texts.offsets[segment]
    suffix_array, rank = build_suffix_array(symbols)
    is_first = (
        compute_lcp_lengths(symbols, suffix_array, rank, suffixes, window) < window
    )

    has_duplicate = np.zeros(len(symbols), bool)
    duplicate_ranks = rank[suffixes[~is_first]]
    has_duplicate[duplicate_ranks] = has_duplicate[duplicate_ranks - 1] = True
    is_repeated = (
        has_duplicate[rank[suffixes]] | (np.bincount(shard.text_of_row) > 1)[segment]
    )
    is_boundary = np.append(run_starts(is_repeated, segment), True)
    first = np.flatnonzero(is_boundary[:-1] & is_repeated)
    last = np.flatnonzero(is_boundary[1:] & is_repeated)
    row, run = join_indices(shard.text_of_row, segment[first])
    block = shard.rows["block"].to_numpy()
    base_offset = shard.rows["start"].to_numpy()
    yield {
        "block": block[row],
        "start": base_offset[row] + offset[first[run]],
        "end": base_offset[row] + offset[last[run]] + window,
    }

    candidates = np.flatnonzero(is_first & shard.is_split[segment])
    row = np.unique(shard.text_of_row, return_index=True)[1][segment[candidates]]
    prefixes = np.ndarray(
        len(texts.data) - window + 1, f"V{window}", texts.data, strides=(1,)
    )[starts[candidates]]
    yield {
        "block": block[row],
        "start": base_offset[row] + offset[candidates],
        "end": base_offset[row] + offset[candidates] + window,
        "prefix": Texts(
            prefixes.view(np.uint8), window * np.arange(len(candidates) + 1)
        ).to_arrow(),
        "shard": np.full(len(candidates), shard.number),
        "rank": rank[suffixes[candidates]],
    }


def _merge_shards(suffixes: DataFrame, window: int) -> DataFrame:
    """Return the spans of suffixes whose prefix occurs in multiple shards. The merge is hash-partitioned by prefix."""
    spark = suffixes.sparkSession
    n_partitions = max(
        suffixes.count() * window // (16 * SHARD_BYTES.of(spark)),
        SHUFFLE_PARTITIONS.of(spark),
    )

    def merge_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by([("shard", "ascending"), ("rank", "ascending")])
        prefixes = Texts.of(partition["prefix"]).data.view(f"S{window}")
        order = merge_runs(
            prefixes,
            np.append(
                np.flatnonzero(run_starts(partition["shard"].to_numpy())),
                len(partition),
            ),
        )
        is_boundary = np.append(run_starts(prefixes[order]), True)
        return partition.select(["block", "start", "end"]).take(
            order[~(is_boundary[:-1] & is_boundary[1:])]
        )

    return (
        suffixes.withColumn("part", F.pmod(F.xxhash64("prefix"), n_partitions))
        .groupBy("part")
        .applyInArrow(merge_partition, _SPAN_SCHEMA)
    )


def _remove_bytes(block: pa.Table, spans: pa.Table) -> Columns:
    texts = Texts.of(block["text"])
    is_removed = coverage_mask(
        spans["start"].to_numpy(), spans["end"].to_numpy(), len(texts.data)
    )
    runs = texts.runs(is_removed)
    base_offset = texts.offsets[group_indices(np.diff(runs.offsets))]
    bounds = pa.StructArray.from_arrays(
        [runs.starts - base_offset, runs.ends - base_offset], ["start", "end"]
    )
    n_bytes = np.diff(texts.offsets)
    n_removed = segment_sums(runs.ends - runs.starts, runs.offsets)
    return {
        "doc_id": block["doc_id"],
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "spans": pa.ListArray.from_arrays(runs.offsets.astype(np.int32), bounds),
        "kept": Texts(
            texts.data[~is_removed], lengths_to_offsets(n_bytes - n_removed)
        ).to_arrow(),
    }
