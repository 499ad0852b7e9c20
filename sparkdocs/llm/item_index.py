"""Generate candidate pairs of passages and benchmark items using an inverted index.

Items are split into *chunks*, and each chunk is indexed by its rarest terms and those of its answer. A
passage and a chunk form a *candidate pair* if those terms alone, in any order, contribute enough TF-IDF
cosine similarity. The cost therefore scales with the shared rare terms, not with passages times chunks.

A chunk is also indexed by every n-gram that counts as a quotation. A match on one always yields a candidate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sparkdocs.llm.arrays import (
    ngram_fingerprints,
    join_indices,
    lengths_to_offsets,
    group_indices,
    ranges,
    window_starts,
)
from sparkdocs.llm.latent_space import (
    EMPTY_SLOT,
    STRIDE,
    Terms,
    compute_tfidf_norms,
    strides_to_passages,
    fingerprints_to_slots,
)

# Items with more terms than this are split into equal-sized chunks.
_TERMS_PER_CHUNK = 4 * STRIDE

# A third of a text's distinct terms count as rare, with this as the minimum.
_MIN_RARE_TERMS = 5

# Passages per lookup batch, and the approximate number of postings per scoring batch.
_STRETCH_PASSAGES, _TURN_POSTINGS = 2_048, 2**15


class ItemChunks(NamedTuple):
    """The slots and item index of each chunk, and the chunk index of each item term."""

    slots: np.ndarray
    item: np.ndarray
    of_term: np.ndarray


class InvertedIndex(NamedTuple):
    """Posting lists of chunks (``pieces``) and ``weights``, starting at ``offsets``: one per slot, then one per n-gram.

    ``runs`` holds the sorted n-gram fingerprints, and ``run_lengths`` the distinct n-gram lengths.
    ``run_marks`` is a membership prefilter indexed by the low bits of a fingerprint.
    """

    offsets: np.ndarray
    pieces: np.ndarray
    weights: np.ndarray
    runs: np.ndarray
    run_lengths: list[int]
    run_marks: np.ndarray


class CandidatePairs(NamedTuple):
    """A batch of ``passages`` with their rows and start terms, and index pairs of a ``passage`` and a chunk (``piece``)."""

    passages: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    passage: np.ndarray
    piece: np.ndarray
    quotes: np.ndarray


def get_rare_term_count(n_distinct: np.ndarray | int) -> np.ndarray:
    """Return how many of a text's distinct terms to treat as rare."""
    return np.maximum(n_distinct // 3, _MIN_RARE_TERMS)


def chunk_items(items: Terms) -> ItemChunks:
    """Split each item into equal-sized chunks. Items without terms produce no chunks."""
    n_terms = np.diff(items.offsets)
    n_chunks = -(-n_terms // _TERMS_PER_CHUNK)
    item_idx = group_indices(n_terms)
    position = np.arange(len(item_idx)) - items.offsets[item_idx]
    term_to_chunk = (
        lengths_to_offsets(n_chunks)[item_idx]
        + position * n_chunks[item_idx] // n_terms[item_idx]
    )
    slots = np.full((n_chunks.sum(), _TERMS_PER_CHUNK), EMPTY_SLOT, np.int32)
    slots[np.arange(_TERMS_PER_CHUNK) < np.bincount(term_to_chunk)[:, None]] = (
        fingerprints_to_slots(items.prints)
    )
    return ItemChunks(slots, group_indices(n_chunks), term_to_chunk)


def build_index(
    items: Terms,
    answers: Terms,
    chunks: ItemChunks,
    idf: np.ndarray,
    occupied_mask: np.ndarray,
    quoted_terms: int,
) -> InvertedIndex:
    """Index the chunks by their rarest slots among those in ``occupied_mask``, and by their quotation n-grams."""
    slots, rare_term_chunks, rare_term_weights = _build_rare_term_postings(
        items, answers, chunks, idf, idf * occupied_mask
    )
    ngram_lengths = np.setdiff1d(
        np.minimum(np.diff(items.offsets), quoted_terms), [0]
    ).tolist()
    fingerprints, starts = map(
        np.concatenate,
        zip(
            *(
                _fingerprint_quote_ngrams(items, length, quoted_terms)
                for length in ngram_lengths
            )
        ),
    )
    ngrams, ngram_idx = np.unique(fingerprints, return_inverse=True)
    ngram_prefilter = np.zeros(max(2 ** (4 * len(ngrams)).bit_length(), 2**20), bool)
    ngram_prefilter[ngrams & np.uint64(len(ngram_prefilter) - 1)] = True
    list_ids = np.append(slots, EMPTY_SLOT + 1 + ngram_idx)
    order = np.argsort(list_ids, kind="stable")
    postings = np.append(rare_term_chunks, chunks.of_term[starts])[order].astype(
        np.int32
    )
    weights = np.append(rare_term_weights, np.full(len(ngram_idx), np.inf))[
        order
    ].astype(np.float32)
    return InvertedIndex(
        lengths_to_offsets(np.bincount(list_ids)).astype(np.int32),
        postings,
        weights,
        ngrams,
        ngram_lengths,
        ngram_prefilter,
    )


def find_candidate_pairs(
    terms: Terms, index: InvertedIndex, idf: np.ndarray, min_score: float
) -> Iterator[CandidatePairs]:
    """Yield bounded batches of passage-chunk pairs whose indexed terms give a cosine of at least ``min_score``."""
    strides, stride_offsets = terms.strides()
    quote_passages, quote_list_ids = _find_quote_matches(terms, stride_offsets, index)
    has_postings = np.diff(index.offsets[: EMPTY_SLOT + 2]) > 0
    for batch_start in range(0, len(strides) - 1, _STRETCH_PASSAGES):
        passages = strides_to_passages(
            strides[batch_start : batch_start + _STRETCH_PASSAGES + 1]
        )
        passage_idx, column = np.nonzero(
            has_postings[passages] & (passages[:, :1] != EMPTY_SLOT)
        )
        slots = passages[passage_idx, column]
        quote_slice = slice(
            *np.searchsorted(quote_passages, [batch_start, batch_start + len(passages)])
        )
        weights = np.append(
            idf[slots] / compute_tfidf_norms(passages, idf)[passage_idx],
            np.ones(len(quote_list_ids[quote_slice])),
        )
        passage_idx = np.append(passage_idx, quote_passages[quote_slice] - batch_start)
        list_ids = np.append(slots, quote_list_ids[quote_slice])
        for pairs, scores in _accumulate_pair_scores(
            passage_idx, list_ids, weights, index
        ):
            is_candidate = scores >= min_score
            matched_idx, inverse = np.unique(
                pairs[is_candidate] >> 32, return_inverse=True
            )
            rows = (
                np.searchsorted(stride_offsets, batch_start + matched_idx, "right") - 1
            )
            starts = (batch_start + matched_idx - stride_offsets[rows]) * STRIDE
            yield CandidatePairs(
                passages[matched_idx],
                rows,
                starts,
                inverse,
                pairs[is_candidate] % 2**32,
                np.isinf(scores[is_candidate]),
            )


def _build_rare_term_postings(
    items: Terms,
    answers: Terms,
    chunks: ItemChunks,
    idf: np.ndarray,
    rarity: np.ndarray,
) -> tuple:
    """Return the slot, chunk index and normalised TF-IDF weight of the rarest terms in each chunk and its answer."""
    chunk_terms = _select_rarest_terms(
        chunks.of_term, items.prints, rarity, _TERMS_PER_CHUNK
    )
    item_idx, slots, counts = _select_rarest_terms(
        group_indices(np.diff(answers.offsets)), answers.prints, rarity, _MIN_RARE_TERMS
    )
    term_idx, chunk_idx = join_indices(item_idx, chunks.item)
    chunk_idx, slots, counts = map(
        np.append, chunk_terms, (chunk_idx, slots[term_idx], counts[term_idx])
    )
    return (
        slots,
        chunk_idx,
        counts * idf[slots] / compute_tfidf_norms(chunks.slots, idf)[chunk_idx],
    )


def _select_rarest_terms(
    term_to_text: np.ndarray,
    fingerprints: np.ndarray,
    rarity: np.ndarray,
    max_terms: int,
) -> tuple:
    """Return the text index, slot and count for up to ``max_terms`` of each text's rarest terms."""
    keys, counts = np.unique(
        term_to_text * EMPTY_SLOT + fingerprints_to_slots(fingerprints),
        return_counts=True,
    )
    text_idx, slots = np.divmod(keys, EMPTY_SLOT)
    n_distinct = np.bincount(text_idx)
    rank = np.arange(len(text_idx)) - lengths_to_offsets(n_distinct)[text_idx]
    selected = np.lexsort([-rarity[slots], text_idx])[
        rank < np.minimum(get_rare_term_count(n_distinct), max_terms)[text_idx]
    ]
    return text_idx[selected], slots[selected], counts[selected]


def _fingerprint_quote_ngrams(
    items: Terms, length: int, quoted_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint and start of each n-gram of ``length`` terms that is a quotation or an entire shorter item."""
    starts, item_idx = window_starts(items.offsets, length)
    starts = starts[
        np.minimum(np.diff(items.offsets), quoted_terms)[item_idx] == length
    ]
    return ngram_fingerprints(items.prints, length)[starts], starts


def _find_quote_matches(
    terms: Terms, stride_offsets: np.ndarray, index: InvertedIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting passage and posting list id of each indexed n-gram in the texts, sorted by passage."""
    passages, list_ids = [], []
    for length in index.run_lengths:
        fingerprints = ngram_fingerprints(terms.prints, length)
        candidate_starts = np.flatnonzero(
            index.run_marks[fingerprints & np.uint64(len(index.run_marks) - 1)]
        )
        hit_idx, ngram_idx = join_indices(fingerprints[candidate_starts], index.runs)
        starts = candidate_starts[hit_idx]
        rows = np.searchsorted(terms.offsets, starts, "right") - 1
        within_text = starts + length <= terms.offsets[rows + 1]
        passages.append(
            (stride_offsets[rows] + (starts - terms.offsets[rows]) // STRIDE)[
                within_text
            ]
        )
        list_ids.append(EMPTY_SLOT + 1 + ngram_idx[within_text])
    order = np.argsort(np.concatenate(passages), kind="stable")
    return np.concatenate(passages)[order], np.concatenate(list_ids)[order]


def _accumulate_pair_scores(
    passage_idx: np.ndarray,
    list_ids: np.ndarray,
    weights: np.ndarray,
    index: InvertedIndex,
) -> Iterator[tuple]:
    """Yield batches of packed passage-chunk pairs (32 bits per index) and their dot products over the posting lists."""
    list_sizes = index.offsets[list_ids + 1] - index.offsets[list_ids]
    batch_ids = (np.cumsum(np.bincount(passage_idx, list_sizes)) // _TURN_POSTINGS)[
        passage_idx
    ]
    for batch_id in np.unique(batch_ids):
        batch_entries = np.flatnonzero(batch_ids == batch_id)
        entry_idx = np.repeat(batch_entries, list_sizes[batch_entries])
        posting_idx = ranges(
            index.offsets[list_ids[batch_entries]], list_sizes[batch_entries]
        )
        pairs, pair_idx = np.unique(
            passage_idx[entry_idx] << 32 | index.pieces[posting_idx],
            return_inverse=True,
        )
        yield pairs, np.bincount(
            pair_idx, weights[entry_idx] * index.weights[posting_idx]
        )
