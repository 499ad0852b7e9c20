"""Test winnowing against a brute-force reference that hashes each k-gram from scratch and scans every window."""

import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sparkdocs.llm import jobs
from sparkdocs.llm.arrays import mix
from sparkdocs.llm.winnowing import (
    HASH_BASE,
    FINGERPRINT_ENTRY_DTYPE,
    WinnowingConfig,
    Winnower,
    fingerprint_texts,
    locate_matches,
    find_rightmost_minima,
)
from tests.llm.corpora import (
    make_edge_case_corpus,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_query_plan

SCHEMES = st.builds(WinnowingConfig, st.integers(1, 5), st.integers(1, 7))


def reference_fingerprints(
    text: str | None, config: WinnowingConfig
) -> list[tuple[int, int]]:
    if not text:
        return []
    kgrams = [
        text[pos : pos + config.gram]
        for pos in range(max(len(text) - config.gram + 1, 1))
    ]
    raw_hashes = [
        sum(
            (ord(char) + 1) * HASH_BASE**power for power, char in enumerate(kgram[::-1])
        )
        % 2**64
        for kgram in kgrams
    ]
    hashes = mix(np.array(raw_hashes, np.uint64)).tolist()
    windows = (
        range(len(hashes))[pos : pos + config.window]
        for pos in range(max(len(hashes) - config.window + 1, 1))
    )
    min_positions = {
        min(window, key=lambda pos: (hashes[pos], -pos)) for window in windows
    }
    return [(pos, hashes[pos]) for pos in sorted(min_positions)]


def test_matches_winnowing_paper_example():
    hashes = np.array(
        [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98], np.uint64
    )
    assert find_rightmost_minima(hashes, 4).tolist() == [3, 6, 8, 11, 15]


@given(st.text("ab\0😀", max_size=60), SCHEMES, st.integers(1, 20))
def test_fingerprints_are_independent_of_chunk_size(text, config, chunk_size):
    assert Winnower(config, chunk_size).marks(text).tolist() == reference_fingerprints(
        text, config
    )


@given(
    st.text("abc", min_size=11),
    st.lists(st.text("abc"), min_size=4, max_size=4),
    SCHEMES,
)
def test_shared_passage_has_common_fingerprint_at_same_offset(
    passage, contexts, config
):
    def get_passage_fingerprints(prefix: str, suffix: str) -> set[tuple]:
        fingerprints = (
            Winnower(config, 9)
            .marks(prefix + passage[: config.guarantee] + suffix)
            .tolist()
        )
        return {
            (pos - len(prefix), value)
            for pos, value in fingerprints
            if 0 <= pos - len(prefix) < config.window
        }

    assert get_passage_fingerprints(*contexts[:2]) & get_passage_fingerprints(
        *contexts[2:]
    )


def test_large_text_is_fully_fingerprinted_in_bounded_memory():
    text = generate_text(random.Random(1), 100_000) * 20
    config = WinnowingConfig()
    tracemalloc.start()
    fingerprints = Winnower(config).marks(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2 * len(text)
    assert (
        np.diff(
            fingerprints["position"], prepend=0, append=len(text) - config.gram
        ).max()
        <= config.window
    )
    assert len(fingerprints) / len(text) == pytest.approx(
        2 / (config.window + 1), rel=0.05
    )


def test_fingerprints_and_similarity_match_reference_on_edge_cases(spark, tiny_pieces):
    config, rows = WinnowingConfig(5, 8), make_edge_case_corpus()
    rows = [
        (doc_id, text, other)
        for (doc_id, text), (_, other) in zip(rows, rows[-1:] + rows)
    ] + [(7, None, "")]
    fingerprints = {text: reference_fingerprints(text, config) for _, text, _ in rows}
    expected = []
    for doc_id, text, other in rows:
        hashes, other_hashes = (
            {value for _, value in fingerprints[version]} for version in (text, other)
        )
        packed = (
            np.array(fingerprints[version], FINGERPRINT_ENTRY_DTYPE).tobytes()
            for version in (text, other)
        )
        expected.append(
            (
                doc_id,
                text,
                other,
                *packed,
                (
                    len(hashes & other_hashes) / len(hashes | other_hashes)
                    if hashes | other_hashes
                    else 1.0
                ),
            )
        )
    actual = fingerprint_texts(
        with_clashing_columns(table(spark, rows)), ["lang"], config
    )
    assert actual.columns == [
        "doc_id",
        "text",
        "lang",
        "fingerprint",
        "lang_fingerprint",
        "near_lang",
    ]
    assert_same_rows(actual, expected)


def test_matches_point_to_first_occurrence(spark, tiny_pieces):
    config = WinnowingConfig(12, 9)
    rows = make_edge_case_corpus()
    first_seen = {}
    expected = []
    fingerprints = {
        (doc_id, *entry)
        for doc_id, text in rows
        if doc_id is not None
        for entry in reference_fingerprints(text, config)
    }
    for doc_id, position, value in sorted(fingerprints):
        if first_seen.setdefault(value, (doc_id, position))[0] < doc_id:
            expected.append((doc_id, position, *first_seen[value]))
    assert_same_rows(
        locate_matches(with_clashing_columns(table(spark, rows)), config), expected
    )


def test_report_computes_fingerprints_without_shuffle(spark, sample):
    winnower = Winnower(WinnowingConfig())
    actual = jobs.document_fingerprints(spark, sample.folder)
    assert "Exchange" not in get_query_plan(actual)
    docs = sample.rows("documents")
    assert_same_rows(
        actual, [(row["doc_id"], winnower.marks(row["text"]).tobytes()) for row in docs]
    )


def test_empty_table(spark):
    assert (
        fingerprint_texts(table(spark, [])).collect()
        == locate_matches(table(spark, [])).collect()
        == []
    )
