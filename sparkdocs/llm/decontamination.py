"""Find documents that contain a benchmark item, either verbatim or paraphrased.

Every passage of every document is looked up in an item index and compared with the items that share its
rare terms, by cosine similarity in a latent semantic space (Deerwester et al., 1990). This ignores word
order and tolerates substitutions, but only generates candidates. A candidate is a leak if its context
has a long quotation from the item, or a long enough common subsequence: most of the item if the answer
is absent, half of it if the answer is present, and an interpolated threshold for a partial answer.

A quotation or a short item can be too small a part of a passage to affect the similarity. So every
n-gram is also looked up among the items' n-grams, and a hit is a candidate regardless of its cosine.
Verbatim items and quotations are therefore always found; only paraphrases depend on the cosine.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.arrays import pieces
from sparkdocs.llm.corpus import Columns, map_batches, row_key, store, exclude_keys
from sparkdocs.llm.item_index import (
    InvertedIndex,
    build_index,
    chunk_items,
    find_candidate_pairs,
    get_rare_term_count,
)
from sparkdocs.llm.latent_space import (
    STRIDE,
    LatentSpace,
    Terms,
    fit_space,
    compute_idf,
    compute_tfidf_norms,
    get_occupied_slot_mask,
    fingerprints_to_slots,
)
from sparkdocs.llm.limits import BLOCK_BYTES
from sparkdocs.plans.balance import fits_broadcast, join_skewed, ensure_parallelism
from sparkdocs.plans.ordered import with_preceding_aggregates

# A passage is compared with a chunk if the chunk's rarest terms contribute this fraction of min_cosine.
_RARE_FRACTION = 0.25

# Per-item overhead added to the text size when batching, which bounds the number of latent vectors.
_ITEM_BYTES = 128

_LEAK_FIELDS = ("item_id", "cosine", "overlap", "has_answer")
_MATCH_SCHEMA = "key struct<doc_id:long,content:long>, item_id long, cosine double, overlap double, has_answer boolean"


class Search(NamedTuple):
    """Configuration for leak detection.

    The latent space has ``rank`` dimensions and is fitted to the items and all corpus passages.
    Term statistics and the search also cover every passage. The benchmark is processed in
    batches of ``batch_bytes``, with one corpus search per batch, which bounds the broadcast size.
    Overlaps are fractions of an item's terms. Partial matches of a short item are indistinguishable
    from chance, so an item with fewer than ``min_terms`` terms must occur verbatim, and one with
    fewer than ``min_inner_terms`` must match the entire document.
    """

    rank: int = 256
    batch_bytes: int = 2**23
    min_terms: int = 5
    min_inner_terms: int = 3
    min_cosine: float = 0.3
    copy_overlap: float = 0.8
    paraphrase_overlap: float = 0.5
    answer_share: float = 0.6
    quoted_terms: int = 13


class _BenchmarkItem(NamedTuple):
    terms: list[int]
    answer: set[int]


class _CorpusStatistics(NamedTuple):
    """Per-slot IDF, a mask of the slots that occur in the corpus, and the corpus texts."""

    idf: np.ndarray
    occurs: np.ndarray
    background: DataFrame


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: Search = Search()
) -> DataFrame:
    """Return ``(doc_id, leaks)`` for every row. A leak is ``(item_id, cosine, overlap, has_answer)``.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``. A missing answer falls back to the
    item's rarest terms, as a proxy for the facts a paraphrase preserves. Case and punctuation are ignored.

    Texts that are null or have no words, in either table, match nothing. Ids may be null. Duplicate documents
    get identical results, and duplicate items count once. Long texts are searched in full, using eight bytes
    of memory per term. An empty benchmark returns no leaks, and an empty corpus returns no rows.
    """
    distinct_leaks = (
        _match_benchmark(docs, benchmark, search)
        .groupBy("key", "leak.item_id")
        .agg(F.max("leak").alias("leak"))
    )
    leaks = distinct_leaks.groupBy("key").agg(F.collect_list("leak").alias("leaks"))
    docs_with_leaks = join_skewed(docs.select(row_key()), leaks, ["key"], "left")
    return docs_with_leaks.select(
        "key.doc_id", F.coalesce(F.sort_array("leaks"), F.array()).alias("leaks")
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, search: Search = Search()
) -> DataFrame:
    """Return the rows for which :func:`find_leaks` reports no leaks."""
    contaminated_keys = (
        _match_benchmark(docs, benchmark, search).select("key").distinct()
    )
    return exclude_keys(
        docs,
        (
            F.broadcast(contaminated_keys)
            if fits_broadcast(contaminated_keys, [])
            else contaminated_keys
        ),
    )


def lcs_length(terms: list[int], other_terms: list[int]) -> int:
    """Return the longest common subsequence length, using a bit-vector algorithm (Crochemore et al., 2001)."""
    position_masks = {}
    for position, term in enumerate(terms):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    unmatched = full_mask = 2 ** len(terms) - 1
    for term in other_terms:
        hits = unmatched & position_masks.get(term, 0)
        unmatched = (unmatched + hits | unmatched - hits) & full_mask
    return len(terms) - unmatched.bit_count()


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, search: Search
) -> DataFrame:
    rows = ensure_parallelism(docs).select(row_key(), F.col("text").cast("string"))
    idf, n_passages = compute_idf(rows.select("text"))
    statistics = _CorpusStatistics(
        idf, get_occupied_slot_mask(idf, n_passages), rows.select("text")
    )
    batch_matches = (
        _search_batch(rows, batch, statistics, search)
        for batch in _iter_benchmark_batches(benchmark, search.batch_bytes)
    )
    return reduce(DataFrame.union, batch_matches).select(
        "key", F.struct(*_LEAK_FIELDS).alias("leak")
    )


def _iter_benchmark_batches(
    benchmark: DataFrame, batch_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated benchmark items in size-bounded batches."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        "item_id", F.col("text").cast("string"), answer.cast("string").alias("answer")
    ).distinct()
    item_bytes = (
        F.octet_length(F.concat_ws("", "text", "answer")).cast("long") + _ITEM_BYTES
    )
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= batch_bytes:
        yield items.toArrow()
        return
    with_offsets = store(
        with_preceding_aggregates(
            items, [], items.columns, before=(F.sum, item_bytes)
        ).fillna({"before": 0})
    )
    for start in range(0, total_bytes, batch_bytes):
        yield with_offsets.where(
            F.col("before").between(start, start + batch_bytes - 1)
        ).toArrow()


def _search_batch(
    rows: DataFrame, batch: pa.Table, statistics: _CorpusStatistics, search: Search
) -> DataFrame:
    spark = rows.sparkSession
    idf, occupied_mask, background = statistics
    items = Terms.of(batch["text"])
    answers = Terms.of(batch["answer"])
    if not len(items.prints):
        return spark.createDataFrame([], _MATCH_SCHEMA)
    chunks = chunk_items(items)
    space = fit_space(chunks.slots, background, idf, search.rank)
    # Rescale so that each chunk has cosine 1 with itself, regardless of projection loss.
    chunk_vectors = (
        space.project(chunks.slots) / compute_tfidf_norms(chunks.slots, idf)[:, None]
    )
    chunk_vectors /= np.maximum(
        np.square(chunk_vectors).sum(axis=1, keepdims=True), 1e-12
    )
    index = build_index(items, answers, chunks, idf, occupied_mask, search.quoted_terms)
    plain_tuples = map(tuple, (space, index, items, answers))
    broadcast_state = spark.sparkContext.broadcast(
        (
            *plain_tuples,
            chunk_vectors,
            chunks.item.tolist(),
            batch["item_id"].to_pylist(),
        )
    )
    block_bytes = BLOCK_BYTES.of(spark)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        space, index, items, answers, chunk_vectors, chunk_to_item, item_ids = (
            broadcast_state.value
        )
        space, index, items, answers = (
            LatentSpace(*space),
            InvertedIndex(*index),
            Terms(*items),
            Terms(*answers),
        )
        get_item = lru_cache(
            lambda item_idx: _build_benchmark_item(
                items.of_text(item_idx), answers.of_text(item_idx), space.idf
            )
        )
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in pieces(batch["text"], block_bytes)
        ):
            terms, leaks = Terms.of(block["text"]), {}
            for row, start, chunk_idx, cosine in _find_candidate_passages(
                terms, space, chunk_vectors, index, search.min_cosine
            ):
                item_idx = chunk_to_item[chunk_idx]
                if (row, item_idx) not in leaks and (
                    match := _verify_candidate(
                        get_item(item_idx), terms, row, start, search
                    )
                ):
                    leaks[row, item_idx] = (
                        row,
                        item_ids[item_idx],
                        min(cosine, 1.0),
                        *match,
                    )
            if leaks:
                matched_rows, *columns = map(list, zip(*leaks.values()))
                yield {
                    "key": block["key"].take(matched_rows),
                    **dict(zip(_LEAK_FIELDS, columns)),
                }

    matches = store(map_batches(rows, scan_partition, _MATCH_SCHEMA))
    broadcast_state.unpersist()
    return matches


def _build_benchmark_item(
    terms: np.ndarray, answer: np.ndarray, idf: np.ndarray
) -> _BenchmarkItem:
    if not len(answer):
        distinct_terms = np.unique(terms)
        answer = distinct_terms[
            np.argsort(-idf[fingerprints_to_slots(distinct_terms)], kind="stable")[
                : get_rare_term_count(len(distinct_terms))
            ]
        ]
    return _BenchmarkItem(terms.tolist(), set(answer.tolist()))


def _find_candidate_passages(
    terms: Terms,
    space: LatentSpace,
    chunk_vectors: np.ndarray,
    index: InvertedIndex,
    min_cosine: float,
) -> Iterator[tuple]:
    """Yield ``(row, start term, chunk, cosine)`` for passages that are similar to a chunk or quote it.

    Each batch of candidates is sorted by descending cosine similarity.
    """
    for candidates in find_candidate_pairs(
        terms, index, space.idf, _RARE_FRACTION * min_cosine
    ):
        passage_vectors = (
            space.project(candidates.passages)
            / compute_tfidf_norms(candidates.passages, space.idf)[:, None]
        )
        cosines = np.einsum(
            "ij,ij->i",
            passage_vectors[candidates.passage],
            chunk_vectors[candidates.piece],
        )
        hits = np.flatnonzero(candidates.quotes | (cosines >= min_cosine))
        hits = hits[np.argsort(-cosines[hits], kind="stable")]
        columns = (
            candidates.rows[candidates.passage],
            candidates.starts[candidates.passage],
            candidates.piece,
            cosines,
        )
        yield from zip(*(column[hits].tolist() for column in columns))


def _verify_candidate(
    item: _BenchmarkItem, terms: Terms, row: int, start: int, search: Search
) -> tuple[float, bool] | None:
    """Return ``(overlap, has_answer)`` if the text around a passage contains the item, otherwise None."""
    context = terms.of_text(row)[
        max(start - len(item.terms), 0) : start + 2 * STRIDE + len(item.terms)
    ].tolist()
    overlap = lcs_length(item.terms, context) / len(item.terms)
    answer_coverage = min(
        len(item.answer.intersection(context))
        / (search.answer_share * len(item.answer)),
        1,
    )
    has_answer = answer_coverage == 1
    if len(item.terms) < search.min_terms:
        is_long_enough = len(item.terms) >= min(
            search.min_inner_terms, len(terms.of_text(row))
        )
        return (
            (overlap, has_answer)
            if is_long_enough
            and tuple(item.terms) in _distinct_ngrams(context, len(item.terms))
            else None
        )
    min_overlap = (
        answer_coverage * search.paraphrase_overlap
        + (1 - answer_coverage) * search.copy_overlap
    )
    has_quote = not _distinct_ngrams(item.terms, search.quoted_terms).isdisjoint(
        _distinct_ngrams(context, search.quoted_terms)
    )
    return (overlap, has_answer) if overlap >= min_overlap - 1e-9 or has_quote else None


def _distinct_ngrams(terms: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(terms[shift:] for shift in range(length))))
