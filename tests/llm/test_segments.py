"""Test chunked text segmentation against a pure-Python reference, and its memory usage on long texts."""

import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pytest import MonkeyPatch

from sparkdocs.llm import arrays, segments
from sparkdocs.llm.arrays import Texts, coverage_mask
from sparkdocs.llm.segments import split_into_segments

RANGES = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 30)).map(sorted), max_size=8
)


def anchored_windows(texts: Texts, window: int) -> list[tuple[int, int, int]]:
    segment_rows = zip(
        *(
            column.tolist()
            for column in split_into_segments(texts.data, texts.offsets, window)
        )
    )
    return [
        (row, pos, anchor)
        for anchor, row, start, end, _ in segment_rows
        for pos in range(start, end - window + 1)
    ]


@given(
    st.lists(st.none() | st.text("abc", max_size=40), max_size=5),
    st.integers(1, 9),
    st.integers(1, 12),
)
def test_window_anchors_are_independent_of_chunk_size(strings, window, chunk_size):
    texts = Texts.of(pa.array(strings, pa.string()))
    unchunked = anchored_windows(texts, window)
    bounds = enumerate(zip(texts.offsets, texts.offsets[1:]))
    expected_windows = [
        (row, pos)
        for row, (start, end) in bounds
        for pos in range(start, end - window + 1)
    ]
    assert [entry[:2] for entry in unchunked] == expected_windows
    with MonkeyPatch.context() as patch:
        patch.setattr(segments, "_STRETCH_WINDOWS", chunk_size)
        assert anchored_windows(texts, window) == unchunked


@given(RANGES, st.integers(1, 20))
def test_coverage_mask_and_slices_match_ranges(bounds, batch_bytes):
    text, (starts, ends) = bytes(range(30)), np.array(bounds, np.int64).reshape(-1, 2).T
    assert coverage_mask(starts, ends, 30).tolist() == [
        any(start <= pos < end for start, end in bounds) for pos in range(30)
    ]
    with MonkeyPatch.context() as patch:
        patch.setattr(arrays, "_GATHERED_BYTES", batch_bytes)
        slices = Texts.of(pa.array([text])).slices(starts, ends)
    assert slices.to_arrow().to_pylist() == [text[start:end] for start, end in bounds]


def test_segmenting_and_slicing_50mb_text_uses_bounded_memory(record_property):
    size = 50 * 2**20
    texts = Texts(
        np.random.default_rng(1).integers(97, 123, size, np.uint8), np.array([0, size])
    )
    tracemalloc.start()
    try:
        text_segments = split_into_segments(texts.data, texts.offsets, 200)
        split_peak = tracemalloc.get_traced_memory()[1]
        assert coverage_mask(text_segments.start, text_segments.end, size).all()
        texts.slices(text_segments.start, text_segments.end)
        slice_peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    record_property(
        "peak MB", f"{split_peak >> 20} to cut, {slice_peak >> 20} if all of it repeats"
    )
    assert (text_segments.end - text_segments.start - 199).sum() == size - 199
    assert split_peak < 5 * size and slice_peak < 12 * size
