"""Test passage-item candidate pairs against a brute-force reference, and check memory usage on a long text."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pytest import MonkeyPatch

from sparkdocs.llm import item_index, latent_space
from sparkdocs.llm.item_index import build_index, chunk_items, find_candidate_pairs
from sparkdocs.llm.latent_space import EMPTY_SLOT, STRIDE, Terms, fingerprints_to_slots
from tests.llm.corpora import apply_random_edits, generate_text

MIN_WEIGHT = 0.075


def extract_terms(texts: list[str | None]) -> Terms:
    return Terms.of(pa.array(texts, pa.string()))


def compute_idf(texts: Terms) -> np.ndarray:
    counts = np.bincount(fingerprints_to_slots(texts.prints), minlength=EMPTY_SLOT)
    return np.append(np.log((len(texts.prints) + 1) / (counts + 0.5)), 0).astype(
        np.float32
    )


def reference_matches(
    texts: Terms, items: Terms, idf: np.ndarray
) -> set[tuple[int, int, int]]:
    """Return the text row, passage start offset (in terms) and item chunk of each candidate pair."""
    null_answers = extract_terms([None] * (len(items.offsets) - 1))
    index = build_index(
        items,
        null_answers,
        chunk_items(items),
        idf,
        np.ones(len(idf), bool),
        quoted_terms=13,
    )
    return {
        pair
        for batch in find_candidate_pairs(texts, index, idf, MIN_WEIGHT)
        for pair in zip(
            batch.rows[batch.passage].tolist(),
            batch.starts[batch.passage].tolist(),
            batch.piece.tolist(),
        )
    }


def test_candidate_pairs_match_brute_force(monkeypatch):
    monkeypatch.setattr(item_index, "_STRETCH_PASSAGES", 7)
    monkeypatch.setattr(item_index, "_TURN_POSTINGS", 20)
    rng = random.Random(1)
    item_texts = [generate_text(rng, rng.randrange(1, 65)) for _ in range(40)]
    contaminated = [
        f"{generate_text(rng, 25)} {apply_random_edits(rng, item, len(item.split()) // 20)}"
        for item in item_texts
    ]
    texts = extract_terms([None, *contaminated, ""])
    items = extract_terms(item_texts)
    idf, expected = compute_idf(texts), set()

    def to_unit_vector(fingerprints: list[int]) -> dict[int, float]:
        weights = {
            slot: n * float(idf[slot])
            for slot, n in Counter(term % EMPTY_SLOT for term in fingerprints).items()
        }
        return {
            slot: weight / math.hypot(*weights.values())
            for slot, weight in weights.items()
        }

    passages = [
        (row, start, text, to_unit_vector(text[start : start + 2 * STRIDE]))
        for row, text in enumerate(
            texts.of_text(row).tolist() for row in range(len(texts.offsets) - 1)
        )
        for start in range(0, len(text), STRIDE)
    ]
    for item_id in range(len(item_texts)):
        item = items.of_text(item_id).tolist()
        vector, length = to_unit_vector(item), min(len(item), 13)
        rarest_slots = sorted(vector, key=lambda slot: (-idf[slot], slot))[
            : max(len(vector) // 3, 5)
        ]
        ngrams = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)}
        for row, start, text, passage in passages:
            shares_ngram = any(
                tuple(text[i : i + length]) in ngrams
                for i in range(start, start + STRIDE)
            )
            if (
                shares_ngram
                or sum(vector[slot] * passage.get(slot, 0) for slot in rarest_slots)
                >= MIN_WEIGHT
            ):
                expected.add((row, start, item_id))
    assert reference_matches(texts, items, idf) == expected


def test_unrelated_passages_produce_few_candidates():
    rng = random.Random(2)
    texts = extract_terms([generate_text(rng, 10 * STRIDE, 10**6) for _ in range(300)])
    items = extract_terms([generate_text(rng, 40, 10**6) for _ in range(500)])
    assert (
        len(reference_matches(texts, items, compute_idf(texts)))
        < 0.001 * (10 * 300) * 500
    )


@given(
    st.lists(st.none() | st.text("aB É—漢。\n", max_size=30), max_size=5),
    st.integers(1, 9),
)
def test_tokenization_is_independent_of_chunk_size(texts, chunk_bytes):
    expected = extract_terms(texts)
    with MonkeyPatch.context() as patch:
        patch.setattr(latent_space, "_CHUNK_BYTES", chunk_bytes)
        assert [column.tolist() for column in extract_terms(texts)] == [
            column.tolist() for column in expected
        ]


def test_finds_item_at_end_of_50_mb_text_with_bounded_memory(record_property):
    rng = random.Random(3)
    page = generate_text(rng, 1_000 * STRIDE) + " "
    item = generate_text(rng, 30, 10**9)
    n_pages = 50 * 2**20 // len(page) + 1
    column = pa.array([page * n_pages + item])
    tracemalloc.start()
    try:
        texts = Terms.of(column)
        matches = reference_matches(texts, extract_terms([item]), compute_idf(texts))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    record_property("peak MB", peak_bytes // 2**20)
    assert (
        0,
        n_pages * 1_000 * STRIDE,
        0,
    ) in matches and peak_bytes < 8 * column.nbytes
