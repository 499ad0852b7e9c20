"""Score query documents against candidates that share their terms, without shuffling document pairs.

Terms are partitioned into shards. Each candidate is replicated, with all its term numbers, to the shards of its
lead terms (those used to retrieve it), as in parallel FP-growth (Li et al., 2008). Each task scores its candidates
against the queries that selected those terms and emits only the top hits, so shuffle volume does not depend on
how common a term is.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.scoring import SCORE_DECIMALS, SCORE_MARGIN
from sparkdocs.settings import MAX_GROUP_ROWS, SHARD_BYTES

# Serialize this module's functions with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Queries and candidates compared per block. Rare terms are batched together to fill half a block.
_BLOCK_ASKERS, _BLOCK_HOLDERS = 1_024, 256

# Estimated task memory per term, and fixed overhead per document.
_TERM_BYTES, _DOCUMENT_BYTES = 4, 200


class _QueryDocs(NamedTuple):
    """Query documents, each with a row of selected ``terms``, rarest first. A hit's quantized score must exceed ``bar``."""

    doc_no: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    required: np.ndarray
    bar: np.ndarray


class _CandidateDocs(NamedTuple):
    """Candidate documents, each with a list of ``terms``."""

    doc_no: np.ndarray
    terms: pa.Array


def search_shards(
    queries: DataFrame,
    candidates: DataFrame,
    lead_range: range,
    max_doc_freq: int,
    doc_count: int,
    size: int,
) -> DataFrame:
    """Return ``doc_no``, ``related_doc_no`` and ``score`` once per hit whose rarest shared term is in ``lead_range``.

    Terms are numbered from 1, most frequent first, and no term in ``lead_range`` occurs in more than ``max_doc_freq``
    documents. ``candidates`` have ``terms`` in ascending order. ``queries`` have ``chosen``, an array of ``(term_no,
    tf, doc_freq, weight)``, rarest first, of which a hit must match at least ``required``. The result includes
    every such hit that is in the query's top ``size`` and reaches its ``min_score``.
    """
    in_range = f"BETWEEN {lead_range.start} AND {lead_range.stop - 1}"
    candidates = candidates.withColumn(
        "leads", F.expr(f"filter(terms, term_no -> term_no {in_range})")
    )
    leads_expr = f"""filter(chosen, (term, place) -> term.term_no {in_range} AND place + required <= size(chosen)
        AND aggregate(slice(chosen.weight, place + 1, size(chosen)), {SCORE_MARGIN}D, (a, b) -> a + b) >= min_score)"""
    # Salt very frequent terms: split their candidates into parts and replicate the queries to every part.
    n_parts = -(
        -min(max_doc_freq, doc_count) // MAX_GROUP_ROWS.of(candidates.sparkSession)
    )
    n_groups = -(-_count_shards(candidates) // n_parts)
    groups = F.expr(
        f"array_distinct(transform(leads, term_no -> term_no % {n_groups}))"
    ).alias("groups")
    encode_udf = F.arrow_udf(_encode_varints, "binary")

    def replicate_to_shards(df: DataFrame, part: Column) -> DataFrame:
        replicated = df.withColumn("group", F.explode_outer("groups")).where(
            "group IS NOT NULL"
        )
        shard = (F.col("part") * n_groups + F.col("group")).cast("int").alias("shard")
        return replicated.withColumn("part", part).select(
            shard, *df.drop("groups").columns
        )

    deltas = F.expr(
        "transform(terms, (term_no, place) -> term_no - coalesce(get(terms, place - 1), 0))"
    )
    term_stats = F.expr(
        "flatten(transform(chosen, term -> array(term.term_no, term.tf, term.doc_freq)))"
    )
    encoded_candidates = candidates.select(
        "doc_no", groups, encode_udf(deltas).alias("packed")
    )
    encoded_queries = queries.withColumn("leads", F.expr(leads_expr)["term_no"]).select(
        "doc_no",
        groups,
        encode_udf(term_stats).alias("packed"),
        F.size("chosen").alias("width"),
        "required",
        "min_score",
    )
    sharded = replicate_to_shards(
        encoded_candidates, F.pmod(F.xxhash64("doc_no"), n_parts)
    ).unionByName(
        replicate_to_shards(
            encoded_queries, F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))
        ),
        allowMissingColumns=True,
    )
    return sharded.repartitionById(n_groups * n_parts, "shard").mapInArrow(
        lambda batches: _search_shard(batches, lead_range, n_groups, doc_count, size),
        "doc_no bigint, related_doc_no bigint, score double",
    )


def _count_shards(candidates: DataFrame) -> int:
    """Return the smallest shard count that uses all cores and fits in memory, as long documents go to every shard."""
    spark = candidates.sparkSession
    shard_counts = [
        spark.sparkContext.defaultParallelism << shift for shift in range(16)
    ]
    sizes = candidates.selectExpr(
        f"size(terms) * {_TERM_BYTES}L + {_DOCUMENT_BYTES} AS bytes",
        "size(leads) AS copies",
    )
    shard_sizes = sizes.selectExpr(
        *[
            f"coalesce(sum(bytes * least(copies / {count}, 1)), 0)"
            for count in shard_counts
        ]
    ).first()
    return next(
        (
            count
            for count, n_bytes in zip(shard_counts, shard_sizes)
            if n_bytes <= SHARD_BYTES.of(spark)
        ),
        shard_counts[-1],
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch],
    lead_range: range,
    n_groups: int,
    doc_count: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    """For each lead term in a shard, score the queries that selected it against the candidates that contain it."""
    query_batches, candidate_batches = [], []
    for batch in batches:
        for side, mask in (
            (query_batches, batch["required"].is_valid()),
            (candidate_batches, batch["required"].is_null()),
        ):
            if mask.true_count:
                side.append(batch.filter(mask))
    if not query_batches or not candidate_batches:
        return
    max_terms = max(pc.max(batch["width"]).as_py() for batch in query_batches)
    group = query_batches[0]["shard"][0].as_py() % n_groups
    queries = _QueryDocs(
        *map(
            np.concatenate,
            zip(
                *(
                    _read_query_docs(batch, max_terms, doc_count)
                    for batch in query_batches
                )
            ),
        )
    )
    vocabulary = np.unique(queries.terms)
    queries = queries._replace(terms=np.searchsorted(vocabulary, queries.terms))
    is_lead = (
        (vocabulary >= lead_range.start)
        & (vocabulary < lead_range.stop)
        & (vocabulary % n_groups == group)
    )
    candidates, candidate_leads, candidate_rows = _read_candidate_docs(
        candidate_batches, vocabulary, is_lead
    )
    query_rows, positions = np.nonzero(is_lead[queries.terms])
    order = np.argsort(queries.terms[query_rows, positions])
    query_leads = queries.terms[query_rows, positions][order]
    query_rows = query_rows[order]
    term_slots = np.zeros(len(vocabulary), np.int32)
    hit_buffer = []
    for bounds in pairwise(
        [*np.unique(candidate_leads[:: _BLOCK_HOLDERS // 2]), len(vocabulary)]
    ):
        candidate_indices = np.unique(
            candidate_rows[slice(*np.searchsorted(candidate_leads, bounds))]
        )
        candidate_indices = candidate_indices[
            np.argsort(candidates.doc_no[candidate_indices])
        ]
        query_indices = np.unique(
            query_rows[slice(*np.searchsorted(query_leads, bounds))]
        )
        for start in range(0, len(query_indices), _BLOCK_ASKERS):
            query_block = _QueryDocs(
                *(
                    column[query_indices[start : start + _BLOCK_ASKERS]]
                    for column in queries
                )
            )
            lead_mask = (
                is_lead[query_block.terms]
                & (query_block.terms >= bounds[0])
                & (query_block.terms < bounds[1])
            )
            query_idx, candidate_idx, score = _find_top_candidates(
                query_block, lead_mask, candidates, candidate_indices, term_slots, size
            )
            hit_buffer.append(
                (query_block.doc_no[query_idx], candidates.doc_no[candidate_idx], score)
            )
            if len(hit_buffer) == 64:
                yield _flush_hits(hit_buffer)
    if hit_buffer:
        yield _flush_hits(hit_buffer)


def _find_top_candidates(
    queries: _QueryDocs,
    lead_mask: np.ndarray,
    candidates: _CandidateDocs,
    candidate_indices: np.ndarray,
    term_slots: np.ndarray,
    size: int,
) -> list[np.ndarray]:
    """Return query index, candidate index and score of the top hits whose rarest shared term is in ``lead_mask``.

    Only ``candidate_indices`` are scanned, and they must be in tie-break order. A query terminates early once no
    such hit can enter its top ``size``, which avoids pairwise comparison within large groups of duplicates.
    ``term_slots`` is a zero-filled scratch buffer with one entry per term.
    """
    term_slots[queries.terms] = np.arange(1, queries.terms.size + 1).reshape(
        queries.terms.shape
    )
    query_slots = term_slots[queries.terms]
    thresholds = queries.bar.copy()
    upper_bounds = _quantize_scores(
        (np.logical_or.accumulate(lead_mask, axis=1) * queries.weights).sum(axis=1)
    )
    top_hits = [np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float64, bool)]
    for start in range(0, len(candidate_indices), _BLOCK_HOLDERS):
        if not len(active := np.flatnonzero(upper_bounds > thresholds)):
            break
        block = candidate_indices[start : start + _BLOCK_HOLDERS]
        term_lists = candidates.terms.take(block)
        candidate_slots = term_slots.take(term_lists.values.to_numpy())
        positions = np.flatnonzero(candidate_slots > 0)
        incidence = np.zeros(
            (query_slots.size + 1, len(block)), np.min_scalar_type(query_slots.shape[1])
        )
        incidence[
            candidate_slots[positions],
            np.repeat(
                np.arange(len(block)),
                np.diff(np.searchsorted(positions, term_lists.offsets)),
            ),
        ] = 1
        matches = incidence[query_slots[active]]
        has_min_matches = matches.sum(
            axis=1, dtype=incidence.dtype
        ) >= queries.required[active, None].astype(incidence.dtype)
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(has_min_matches), len(block)
        )
        shared_mask = matches[query_idx, :, candidate_idx]
        query_idx = active[query_idx]
        candidate_idx = block[candidate_idx]
        score = (shared_mask * queries.weights[query_idx]).sum(axis=1)
        is_hit = (shared_mask & lead_mask[query_idx]).any(axis=1) & (
            candidates.doc_no[candidate_idx] != queries.doc_no[query_idx]
        )
        hit_idx = np.flatnonzero(
            is_hit & (_quantize_scores(score) > thresholds[query_idx])
        )
        hits = (
            query_idx[hit_idx],
            candidate_idx[hit_idx],
            score[hit_idx],
            lead_mask[query_idx[hit_idx], shared_mask[hit_idx].argmax(axis=1)],
        )
        query_idx, _, score, _ = top_hits = list(
            map(np.concatenate, zip(top_hits, hits))
        )
        order = np.lexsort((-_quantize_scores(score), query_idx))
        rank = np.arange(1, len(order) + 1) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        thresholds[query_idx[order[rank == size]]] = _quantize_scores(
            score[order[rank == size]]
        )
        top_hits = [column[order[rank <= size]] for column in top_hits]
    term_slots[queries.terms] = 0
    return [column[top_hits[-1]] for column in top_hits[:-1]]


def _read_query_docs(
    batch: pa.RecordBatch, max_terms: int, doc_count: int
) -> _QueryDocs:
    term_stats, offsets = _decode_varints(batch["packed"])
    term_no, tf, doc_freq = term_stats.reshape(-1, 3).T
    has_term = np.arange(max_terms) < np.diff(offsets)[:, None] // 3
    terms = np.zeros(has_term.shape, np.int64)
    weights = np.zeros(has_term.shape)
    terms[has_term], weights[has_term] = term_no, tf * np.log(doc_count / doc_freq)
    doc_no, required, min_score = (
        batch[name].to_numpy() for name in ("doc_no", "required", "min_score")
    )
    return _QueryDocs(doc_no, terms, weights, required, _quantize_scores(min_score) - 1)


def _read_candidate_docs(
    batches: list[pa.RecordBatch], vocabulary: np.ndarray, is_lead: np.ndarray
) -> tuple:
    """Return the candidates, with terms as ``vocabulary`` indices, and each lead posting's term and row, sorted by term."""
    term_buffer = np.empty(sum(batch["packed"].nbytes for batch in batches), np.int32)
    start_offsets = []
    lead_terms = []
    lead_rows = []
    n_terms = 0
    n_rows = 0
    for batch in (
        full_batch[start : start + 1_024]
        for full_batch in batches
        for start in range(0, len(full_batch), 1_024)
    ):
        deltas, offsets = _decode_varints(batch["packed"])
        prefix_sums = np.cumsum(deltas)
        term_numbers = prefix_sums - np.repeat(
            (prefix_sums - deltas)[offsets[:-1]], np.diff(offsets)
        )
        term_indices = np.searchsorted(vocabulary[:-1], term_numbers)
        match_positions = np.flatnonzero(vocabulary[term_indices] == term_numbers)
        term_indices = term_indices[match_positions]
        offsets = np.searchsorted(match_positions, offsets)
        term_buffer[n_terms : n_terms + len(match_positions)] = term_indices
        lead_positions = np.flatnonzero(is_lead[term_indices])
        start_offsets.append(n_terms + offsets[:-1])
        lead_terms.append(term_indices[lead_positions])
        lead_rows.append(n_rows + np.searchsorted(offsets[1:], lead_positions, "right"))
        n_terms = n_terms + len(match_positions)
        n_rows = n_rows + len(batch)
    term_lists = pa.LargeListArray.from_arrays(
        np.concatenate([*start_offsets, [n_terms]]), term_buffer[:n_terms]
    )
    order = np.argsort(lead_terms := np.concatenate(lead_terms))
    candidates = _CandidateDocs(
        np.concatenate([batch["doc_no"] for batch in batches]), term_lists
    )
    return candidates, lead_terms[order], np.concatenate(lead_rows)[order]


def _flush_hits(hit_buffer: list[tuple]) -> pa.RecordBatch:
    columns = list(map(np.concatenate, zip(*hit_buffer)))
    hit_buffer.clear()
    return pa.record_batch(columns, ["doc_no", "related_doc_no", "score"])


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores * 10**SCORE_DECIMALS)


def _encode_varints(lists: pa.Array) -> pa.Array:
    """Encode lists of non-negative integers as big-endian base-128 varints. The high bit marks a value's last byte."""
    values = lists.flatten().to_numpy()
    lengths = 1 + np.searchsorted(128 ** np.arange(1, 9), values, "right")
    ends = np.append(0, np.cumsum(lengths))
    remaining_bytes = np.repeat(ends[1:], lengths) - np.arange(1, ends[-1] + 1)
    data = (
        np.repeat(values, lengths) >> 7 * remaining_bytes & 127
        | (remaining_bytes == 0) << 7
    ).astype(np.uint8)
    offsets = ends[np.append(0, np.cumsum(lists.value_lengths()))].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint-encoded lists into a flat array of values and the list offsets."""
    data = np.frombuffer(b"".join(encoded.to_numpy(zero_copy_only=False)), np.uint8)
    ends = np.flatnonzero(data > 127)
    values = (data[ends] & 127).astype(np.int64)
    lengths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, lengths.max()):
        pending = np.flatnonzero(lengths > offset_from_end)
        values[pending] |= (
            data[ends[pending] - offset_from_end].astype(np.int64)
            << 7 * offset_from_end
        )
    return values, np.searchsorted(
        ends, np.append(0, np.cumsum(pc.binary_length(encoded)))
    )
