"""Test phrase-level and byte-level deduplication against brute-force references that enumerate every window."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkdocs.llm import jobs
from sparkdocs.llm.repeated_bytes import remove_repeated_bytes
from sparkdocs.llm.repeated_phrases import remove_repeated_phrases
from sparkdocs.llm.segments import split_into_segments
from sparkdocs.llm.suffix_arrays import (
    compute_lcp_lengths,
    merge_runs,
    build_suffix_array,
)
from tests.llm.corpora import make_edge_case_corpus, table, with_clashing_columns
from tests.support import assert_same_rows, get_query_plan

SYMBOLS = st.lists(st.integers(0, 2), max_size=150)


def without_later_phrases(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]

    def iter_phrases(doc_id, words):
        for start in range(len(words) - window + 1):
            yield b" ".join(words[start : start + window]), (
                doc_id is None,
                doc_id or 0,
                start,
            )

    first_seen = {}
    for doc in tokenized_docs:
        for phrase, sort_key in iter_phrases(*doc):
            first_seen[phrase] = min(sort_key, first_seen.get(phrase, sort_key))
    result = []
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            sort_key[2]
            for phrase, sort_key in iter_phrases(doc_id, words)
            if sort_key > first_seen[phrase]
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        cleaned = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), cleaned.decode()))
    return result


def without_repeated_bytes(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + window]
        for _, data in texts
        for start in range(len(data) - window + 1)
    )
    result = []
    for doc_id, data in texts:
        spans = []
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                span_start = (
                    spans.pop()["start"]
                    if spans and spans[-1]["end"] >= start
                    else start
                )
                spans.append({"start": span_start, "end": start + window})
        bounds = [0, *(bound for span in spans for bound in span.values()), len(data)]
        cleaned = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        result.append((doc_id, len(data), len(data) - len(cleaned), spans, cleaned))
    return result


@settings(deadline=None)
@given(SYMBOLS, st.integers(1, 40))
def test_suffix_array_and_lcp_match_reference(symbols, max_length):
    array = np.array(symbols, np.int16)
    order, ranks = build_suffix_array(array)
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    previous_suffixes = [symbols[order[rank - 1] :] if rank else [] for rank in ranks]
    expected = [
        min(len(os.path.commonprefix([symbols[start:], previous])), max_length)
        for start, previous in enumerate(previous_suffixes)
    ]
    assert (
        compute_lcp_lengths(
            array, order, ranks, np.arange(len(symbols)), max_length
        ).tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(min_size=2, max_size=2)).map(sorted), min_size=1))
def test_merges_sorted_runs(runs):
    keys = [key for run in runs for key in run]
    order = merge_runs(np.array(keys, "S2"), np.cumsum([0, *map(len, runs)]))
    assert [keys[position] for position in order] == sorted(keys)


@settings(deadline=None)
@given(st.lists(SYMBOLS, max_size=4), st.integers(1, 9))
def test_each_window_is_in_one_segment_and_equal_windows_share_anchor(texts, window):
    symbols = [symbol for text in texts for symbol in text]
    offsets = np.cumsum([0, *map(len, texts)])
    starts, anchors = [], {}
    for anchor, _, segment_start, end, _ in zip(
        *split_into_segments(np.array(symbols, np.uint8), offsets, window)
    ):
        for start in range(segment_start, end - window + 1):
            starts.append(start)
            assert (
                anchors.setdefault(tuple(symbols[start : start + window]), anchor)
                == anchor
            )
    assert starts == [
        start
        for text_start, end in zip(offsets, offsets[1:])
        for start in range(text_start, end - window + 1)
    ]


def test_keeps_first_occurrence_of_phrase(spark):
    docs = table(
        spark, [(2, "x a b c y"), (1, "a b\nc a b c d"), (3, "A b c"), (4, None)]
    )
    expected = [
        (1, 7, 3, "a b c d"),
        (2, 5, 3, "x y"),
        (3, 3, 0, "A b c"),
        (4, 0, 0, ""),
    ]
    cleaned = remove_repeated_phrases(docs, window=3)
    assert_same_rows(cleaned, expected)
    assert "Bucketed: true" in get_query_plan(cleaned)


@pytest.mark.parametrize("window", [2, 20])
def test_phrase_dedup_matches_reference_on_edge_cases(spark, tiny_pieces, window):
    cleaned = remove_repeated_phrases(
        with_clashing_columns(table(spark, make_edge_case_corpus())), window
    )
    assert_same_rows(cleaned, without_later_phrases(make_edge_case_corpus(), window))


@pytest.mark.parametrize("window", [13, 200])
def test_byte_dedup_matches_reference_on_edge_cases(spark, tiny_pieces, window):
    cleaned = remove_repeated_bytes(
        with_clashing_columns(table(spark, make_edge_case_corpus())), window
    )
    assert_same_rows(cleaned, without_repeated_bytes(make_edge_case_corpus(), window))


def test_phrase_report_matches_reference(spark, sample):
    cleaned = without_later_phrases(
        sample.sql("SELECT doc_id, text FROM documents"), 20
    )
    expected = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in cleaned
    ]
    assert_same_rows(jobs.repeated_phrases(spark, sample.folder), expected)


def test_byte_report_matches_reference(spark, sample):
    cleaned = without_repeated_bytes(
        sample.sql("SELECT doc_id, text FROM documents"), 200
    )
    expected = [
        (*counts, len(spans), hashlib.sha256(data).hexdigest())
        for *counts, spans, data in cleaned
    ]
    assert_same_rows(jobs.repeated_bytes(spark, sample.folder), expected)


@pytest.mark.parametrize("remove", [remove_repeated_phrases, remove_repeated_bytes])
def test_empty_table(spark, remove):
    assert remove(table(spark, [])).collect() == []
