"""Deduplicate passages with Aho-Corasick matching, keeping the first occurrence of each.

Each shard verifies which passages in its segments are repeated and compiles them into its own
automaton. Documents are scanned segment by segment, and each segment is routed only to the one
automaton that can match it, so the total work does not grow with the number of shards.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.arrays import (
    Texts,
    coverage_mask,
    join_indices,
    lengths_to_offsets,
    ranges,
    run_starts,
    segment_sums,
    window_starts,
)
from sparkdocs.llm.corpus import Columns, Corpus
from sparkdocs.llm.segments import Shard, search_shards, build_word_segments
from sparkdocs.plans.balance import join_skewed

# Each word is encoded as one character for the automaton. Code points start above the surrogate range.
_FIRST_SYMBOL_CODE_POINT = 0xE000

_OCCURRENCE_SCHEMA = (
    "block long, start int, end int, phrase string, doc_id long, position int"
)


class _Passages(NamedTuple):
    """Word ranges within a shard's distinct segments."""

    start: np.ndarray
    length: np.ndarray


def remove_repeated_phrases(docs: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate phrases, returning ``(doc_id, n_words, n_removed, text)`` for every row.

    A word is removed if it is part of a ``window``-word sequence that also occurs earlier in the
    input, ordered by ``doc_id`` and then word position. Matching is case-sensitive and ignores
    whitespace differences. The remaining words are joined with single spaces.

    Null IDs sort last. Duplicate rows tie, so they are not deduplicated against each other. Null and
    empty texts produce an empty string, long texts are not truncated, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = Corpus.of(docs)
    occurrences = search_shards(
        build_word_segments(corpus, window),
        partial(_search_shard, window=window),
        _OCCURRENCE_SCHEMA,
    )
    duplicates = occurrences.where("phrase IS NULL").unionByName(
        _find_cross_shard_duplicates(occurrences.where("phrase IS NOT NULL"))
    )
    schema = "doc_id long, n_words long, n_removed long, text string"
    return corpus.map_with(
        duplicates.select("block", "start", "end"), _remove_words, schema
    )


def _find_cross_shard_duplicates(first_occurrences: DataFrame) -> DataFrame:
    """Return the per-shard first occurrences whose phrase occurs earlier in another shard."""
    sort_key = F.struct("doc_id", "position")
    earliest = (
        first_occurrences.groupBy("phrase")
        .agg(F.min(sort_key).alias("earliest"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return (
        join_skewed(first_occurrences, earliest, ["phrase"])
        .where(sort_key > F.col("earliest"))
        .select(*first_occurrences.columns)
    )


def _search_shard(shard: Shard, window: int) -> Iterator[Columns]:
    """Yield a shard's duplicate spans, then the first occurrences that need a cross-shard check, with their phrases."""
    tokenised = pc.ascii_split_whitespace(shard.distinct.view(pa.string()))
    words = tokenised.flatten()
    offsets = tokenised.offsets.to_numpy().astype(np.int64)
    symbols = (
        words.dictionary_encode().indices.to_numpy().astype("<u4")
        + _FIRST_SYMBOL_CODE_POINT
    )
    passages = _confirm_passages(shard, symbols, offsets, window)
    if not len(passages.start):
        return
    passage, segment, offset = _find_occurrences(passages, symbols, offsets)
    row, occurrence = join_indices(shard.text_of_row, segment)
    doc_id = shard.rows["doc_id"].to_numpy()[row]
    position = shard.rows["position"].to_numpy()[row] + offset[occurrence]
    order = np.lexsort((position, doc_id, passage[occurrence]))
    row = row[order]
    occurrence = occurrence[order]
    doc_id = doc_id[order]
    position = position[order]
    passage = passage[occurrence]
    first_index = np.searchsorted(passage, passage)
    is_duplicate = (doc_id != doc_id[first_index]) | (position != position[first_index])

    start = shard.rows["start"].to_numpy()[row] + offset[occurrence]
    spans = {
        "block": shard.rows["block"].to_numpy()[row],
        "start": start,
        "end": start + passages.length[passage],
    }
    yield {name: column[is_duplicate] for name, column in spans.items()}

    is_candidate = ~is_duplicate & shard.is_split[segment[occurrence]]
    lengths = passages.length[passage[is_candidate]]
    phrases = _join_words(
        words.take(ranges(passages.start[passage[is_candidate]], lengths)), lengths
    )
    columns = spans | {"doc_id": doc_id, "position": position}
    yield {name: column[is_candidate] for name, column in columns.items()} | {
        "phrase": phrases
    }


def _confirm_passages(
    shard: Shard, symbols: np.ndarray, offsets: np.ndarray, window: int
) -> _Passages:
    """Return the distinct passages that have an exact duplicate in this shard or may have one in another.

    Windows that always occur together are merged into one passage to keep the automaton small.
    """
    starts, segment = window_starts(offsets, window)
    window_buffer = pa.py_buffer(
        np.ascontiguousarray(sliding_window_view(symbols, window)[starts])
    )
    windows = pa.Array.from_buffers(
        pa.binary(4 * window), len(starts), [None, window_buffer]
    )
    phrase_ids = windows.dictionary_encode().indices.to_numpy()
    first_index = np.unique(phrase_ids, return_index=True)[1][phrase_ids]

    def has_constant_neighbour(neighbour_ids: np.ndarray) -> np.ndarray:
        return (neighbour_ids >= 0) & (
            np.bincount(phrase_ids, neighbour_ids != neighbour_ids[first_index])[
                phrase_ids
            ]
            == 0
        )

    is_segment_start = run_starts(segment)
    is_split = shard.is_split[segment]
    same_predecessor = has_constant_neighbour(
        np.where(is_segment_start, -1, np.roll(phrase_ids, 1))
    )
    same_successor = has_constant_neighbour(
        np.roll(np.where(is_segment_start, -1, phrase_ids), -1)
    )
    passage_starts = np.flatnonzero(
        is_split | ~(same_predecessor & np.roll(same_successor, 1))
    )
    lengths = np.diff(passage_starts, append=len(phrase_ids)) + window - 1
    is_repeated = (
        np.bincount(phrase_ids, np.bincount(shard.text_of_row)[segment])[phrase_ids] > 1
    )
    is_selected = (first_index[passage_starts] == passage_starts) & (
        is_repeated | is_split
    )[passage_starts]
    return _Passages(starts[passage_starts[is_selected]], lengths[is_selected])


def _find_occurrences(
    passages: _Passages, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the passage index, segment index and word offset of every occurrence, ordered by segment."""
    encoded_text = symbols.tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, length) in enumerate(
        zip(passages.start.tolist(), passages.length.tolist())
    ):
        automaton.add_word(encoded_text[start : start + length], passage_id)
    automaton.make_automaton()

    stream = np.insert(symbols, offsets[1:], ord("\n")).tobytes().decode("utf-32-le")
    stream_offsets = offsets + np.arange(len(offsets))
    end_index, passage = np.array(list(automaton.iter(stream))).T
    segment = np.searchsorted(stream_offsets, end_index, "right") - 1
    return (
        passage,
        segment,
        end_index + 1 - passages.length[passage] - stream_offsets[segment],
    )


def _remove_words(block: pa.Table, spans: pa.Table) -> Columns:
    texts = Texts.of(block["text"])
    words = texts.words()
    keep_mask = ~coverage_mask(
        spans["start"].to_numpy(), spans["end"].to_numpy(), len(words.starts)
    )
    n_words = np.diff(words.offsets)
    n_kept = segment_sums(keep_mask, words.offsets)
    text = _join_words(
        texts.slices(words.starts[keep_mask], words.ends[keep_mask])
        .to_arrow()
        .view(pa.string()),
        n_kept,
    )
    return {
        "doc_id": block["doc_id"],
        "n_words": n_words,
        "n_removed": n_words - n_kept,
        "text": text,
    }


def _join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_offsets(counts), words), " "
    )
