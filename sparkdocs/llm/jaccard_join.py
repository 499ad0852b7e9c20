"""Exact similarity self-join of documents on the Jaccard similarity of their word n-grams.

Implements PPJoin+ (Xiao, Wang, Lin and Yu, 2008). Each set's n-grams are sorted by ascending
document frequency, so two similar sets must share an n-gram in their *prefixes*. Candidate pairs
are generated by joining on prefix n-grams, pruned with the length, positional and suffix filters,
and then verified once against the original texts. Identical sets are deduplicated before the join.

A document's set contains its distinct ``n``-word sequences after ASCII lowercasing. A text with
fewer than ``n`` words yields a single n-gram. A null or blank text yields the empty set, which
matches nothing. Texts are never truncated, and empty input produces empty output.
"""

import hashlib
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.arrays import (
    Texts,
    ngram_fingerprints,
    lengths_to_offsets,
    group_indices,
    ranges,
    run_starts,
    segment_sums,
    window_starts,
)
from sparkdocs.llm.corpus import Columns, Corpus, store
from sparkdocs.llm.counting import aggregate_global_counts, read_global_counts
from sparkdocs.llm.limits import MAX_PREFIX_SETS
from sparkdocs.plans.balance import join_skewed, prevent_broadcast
from sparkdocs.plans.graphs import connected_components

# The n-grams after a prefix n-gram are hashed into 256 buckets. These columns hold one parity bit per bucket.
_PARITY = ("parity_0", "parity_1", "parity_2", "parity_3")

_POSTING = (
    f"struct<gram:long,position:long,{','.join(f'{name}:long' for name in _PARITY)}>"
)
_PROFILE = f"block long, place long, doc_id long, size long, digest binary, text string, prefix array<{_POSTING}>"


class _PrefixIndex(NamedTuple):
    """Inputs to the similarity join. Rows and sets are keyed by ``place``, their position in the corpus."""

    n: int
    threshold: Fraction
    # (block, place, doc_id, size, digest) for every input row.
    rows: DataFrame
    # (node, other): maps each duplicate row to the representative row with the same set.
    copies: DataFrame
    # (place, size, text, prefix) for the distinct sets with a prefix n-gram that also occurs in another row.
    sets: DataFrame


def find_similar_groups(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row, including duplicates.

    Pairs with a similarity of at least ``threshold`` form a graph, and ``component_id`` is the smallest
    id in the row's connected component. Null ids sort last, so it is null only if all of those ids are null.
    """
    rows = _with_representatives(_index(Corpus.of(docs), n, threshold))
    return rows.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_similar_groups`. Ties keep a single row."""
    corpus = Corpus.of_whole_rows(docs)
    duplicates = (
        _with_representatives(_index(corpus, n, threshold))
        .where("place != leader.place")
        .select("block", "place")
    )
    return corpus.rewrite(
        duplicates,
        lambda block, to_drop: block.filter(
            pc.invert(pc.is_in(block["place"], to_drop["place"]))
        ),
    )


def find_similar_pairs(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, other_id, similarity)`` for every similar pair of distinct sets, smaller id first.

    Each set is represented by its smallest id, and its duplicate rows are paired only with that id. The
    output is quadratic in the size of a near-duplicate cluster, unlike that of :func:`find_similar_groups`.
    """
    index = _index(Corpus.of(docs), n, threshold)
    postings = _build_postings(index).withColumn("label", F.col("posting.place"))
    edges = (
        _verify_pairs(index, _find_cross_label_pairs(postings, index.threshold))
        .where("linked")
        .drop("linked")
    )
    edges = edges.unionByName(index.copies.withColumn("similarity", F.lit(1.0)))
    for endpoint in ("node", "other"):
        edges = join_skewed(
            edges,
            index.rows.select(
                F.col("place").alias(endpoint), _row_sort_key().alias(f"{endpoint}_id")
            ),
            [endpoint],
        )
    id_cols = ["node_id", "other_id"]
    return edges.select(
        F.least(*id_cols).doc_id.alias("doc_id"),
        F.greatest(*id_cols).doc_id.alias("other_id"),
        "similarity",
    )


def _index(corpus: Corpus, n: int, threshold: float) -> _PrefixIndex:
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be at least 1, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)

    def count_doc_frequencies(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ngrams, ngram_indices, _ = _build_ngram_sets(block, n)
        return ngrams, np.bincount(ngram_indices, minlength=len(ngrams))

    doc_frequencies = aggregate_global_counts(
        corpus, count_doc_frequencies, corpus.n_bytes() / 6
    )
    profiles = store(
        corpus.map_with(
            doc_frequencies.notes(),
            partial(_profile_block, n=n, threshold=exact_threshold),
            _PROFILE,
        )
    )
    rows = profiles.drop("text", "prefix")
    non_empty = rows.where("size > 0")
    digest_groups = non_empty.groupBy("digest").agg(
        F.min(_row_sort_key()).place.alias("other"), F.count("*").alias("n")
    )
    duplicates = join_skewed(non_empty, digest_groups.where("n > 1"), ["digest"]).where(
        "place != other"
    )
    duplicates = store(duplicates.select(F.col("place").alias("node"), "other"))
    distinct_sets = profiles.where("text IS NOT NULL").join(
        duplicates, F.col("place") == F.col("node"), "left_anti"
    )
    return _PrefixIndex(
        n,
        exact_threshold,
        rows,
        duplicates,
        store(distinct_sets.select("place", "size", "text", "prefix")),
    )


def _row_sort_key() -> Column:
    """Return a unique sort key that orders rows by id, nulls last."""
    return F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest", "place")


def _with_representatives(index: _PrefixIndex) -> DataFrame:
    """Return every row with a ``leader`` column holding the smallest sort key in its connected component."""
    components = connected_components(
        _find_spanning_edges(index).union(index.copies)
    ).toDF("place", "component")
    rows = index.rows.join(components, "place", "left").withColumn(
        "component", F.coalesce("component", "place")
    )
    representatives = rows.groupBy("component").agg(
        F.min(_row_sort_key()).alias("leader")
    )
    return join_skewed(rows, representatives, ["component"])


def _find_spanning_edges(index: _PrefixIndex) -> DataFrame:
    """Find enough edges to span each component without enumerating all pairs in a near-duplicate cluster.

    Each set is first compared with the hub of each of its prefix n-grams: the set in which that n-gram
    has the lowest position, and which is therefore closest to the cluster centre. Sets linked to the
    same hub are already connected, so the second pass only joins sets assigned to different hubs.
    """
    postings = _build_postings(index)
    hubs = (
        postings.groupBy("gram")
        .agg(F.min("posting").alias("partner"), F.count("*").alias("n"))
        .where("n > 1")
    )
    checked_pairs = store(
        _verify_pairs(
            index, _pairs(join_skewed(postings, hubs, ["gram"]), index.threshold)
        )
    )
    hub_edges = checked_pairs.where("linked").select("node", "other")

    adjacency = hub_edges.union(hub_edges.select("other", "node")).toDF(
        "place", "label"
    )
    degrees = adjacency.groupBy("label").count()
    candidate_labels = join_skewed(adjacency, degrees, ["label"]).unionByName(
        degrees.withColumn("place", F.col("label"))
    )
    labels = candidate_labels.groupBy("place").agg(
        F.max(F.struct("count", "label")).label.alias("label")
    )
    labelled_sets = index.sets.join(labels, "place", "left").withColumn(
        "label", F.coalesce("label", "place")
    )
    cross_label_pairs = _find_cross_label_pairs(
        _build_postings(index._replace(sets=labelled_sets), "label"), index.threshold
    )
    remaining_pairs = _verify_pairs(
        index, cross_label_pairs.join(checked_pairs, ["node", "other"], "left_anti")
    )
    return hub_edges.union(remaining_pairs.where("linked").select("node", "other"))


def _build_postings(index: _PrefixIndex, *extra_cols: str) -> DataFrame:
    entries = prevent_broadcast(
        index.sets.select("place", "size", *extra_cols, F.inline("prefix"))
    )
    return entries.select(
        "gram",
        *extra_cols,
        F.struct("position", "size", "place", *_PARITY).alias("posting"),
    )


def _find_cross_label_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Find candidate pairs with different labels, without self-joining an n-gram's most frequent label.

    The first n-gram shared by two similar sets lies in the *indexing* prefix of the smaller one: the prefix
    needed to match a set of equal size. Two postings are therefore joined only if at least one is in its
    indexing prefix, which avoids pairing templated pages that fall just below the similarity threshold.
    """
    size = F.col("posting.size")
    postings = postings.withColumn(
        "indexed",
        _meets_threshold(size - F.col("posting.position"), size, size, threshold),
    )
    sets_per_salt = MAX_PREFIX_SETS.of(postings.sparkSession)
    label_counts = postings.groupBy("gram", "label").agg(
        F.count("*").alias("count"), F.count_if("indexed").alias("n_indexed")
    )
    ngram_stats = label_counts.groupBy("gram").agg(
        F.max(F.struct("count", "label")).label.alias("commonest"),
        F.ceil(F.sum("n_indexed") / sets_per_salt).alias("n_salts"),
        F.ceil((F.sum("count") - F.sum("n_indexed")) / sets_per_salt).alias(
            "n_other_salts"
        ),
        F.count("*").alias("n_labels"),
    )
    postings = store(
        join_skewed(
            postings, ngram_stats.where("n_labels > 1 AND n_salts > 0"), ["gram"]
        )
    )
    # Partners in the indexing prefix get non-negative salts; the rest get negative salts.
    probe_salts = F.expr(
        "explode(sequence(IF(indexed, -n_other_salts, 0), n_salts - 1))"
    )
    partner_salt = F.expr(
        "IF(indexed, pmod(xxhash64(posting.place), n_salts), ~pmod(xxhash64(posting.place), n_other_salts))"
    )
    probes = postings.where("label != commonest").select(
        "gram", "label", "posting", probe_salts.alias("salt")
    )
    partners = postings.select(
        "gram",
        partner_salt.alias("salt"),
        F.col("posting").alias("partner"),
        F.nullif("label", "commonest").alias("partner_label"),
    )
    joined = prevent_broadcast(probes).join(partners, ["gram", "salt"])
    return _pairs(
        joined.where("partner_label IS NULL OR partner_label < label"), threshold
    )


def _pairs(joined: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct ``posting`` and ``partner`` pairs that pass the length, positional and suffix filters.

    The overlap bounds assume that the joined n-gram is the first one the two sets share. A similar
    pair therefore passes at least once, on its actual first shared n-gram.
    """
    left, right = F.col("posting"), F.col("partner")
    left_suffix_len, right_suffix_len = (
        side["size"] - side.position - 1 for side in (left, right)
    )
    sizes = (left["size"], right["size"])
    # Each differing parity bit implies at least one n-gram in the symmetric difference of the suffixes.
    min_difference = sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in _PARITY
    )
    length_filter = _meets_threshold(F.least(*sizes), *sizes, threshold)
    positional_filter = _meets_threshold(
        1 + F.least(left_suffix_len, right_suffix_len), *sizes, threshold
    )
    suffix_filter = _meets_threshold(
        1 + F.shiftright(left_suffix_len + right_suffix_len - min_difference, 1),
        *sizes,
        threshold,
    )
    candidates = joined.where(
        (left.place != right.place) & length_filter & positional_filter & suffix_filter
    )
    endpoints = (left.place, right.place)
    return candidates.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    ).distinct()


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _verify_pairs(index: _PrefixIndex, pairs: DataFrame) -> DataFrame:
    """Return ``(node, other, similarity, linked)``, computed from the original words rather than fingerprints."""
    n = index.n

    @F.arrow_udf("long")
    def count_shared_ngrams(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        text_pairs = zip(
            left_texts.cast(pa.large_binary()), right_texts.cast(pa.large_binary())
        )
        return pa.array(
            [
                len(
                    _extract_ngrams(left.as_py(), n) & _extract_ngrams(right.as_py(), n)
                )
                for left, right in text_pairs
            ],
            pa.int64(),
        )

    for endpoint in ("node", "other"):
        endpoint_texts = index.sets.select("place", "size", "text").toDF(
            endpoint, f"{endpoint}_size", f"{endpoint}_text"
        )
        pairs = join_skewed(pairs, endpoint_texts, [endpoint])
    overlap = F.col("overlap")
    sizes = (F.col("node_size"), F.col("other_size"))
    return pairs.withColumn(
        "overlap", count_shared_ngrams("node_text", "other_text")
    ).select(
        "node",
        "other",
        (overlap / (sum(sizes) - overlap)).alias("similarity"),
        _meets_threshold(overlap, *sizes, index.threshold).alias("linked"),
    )


def _extract_ngrams(text: bytes, n: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(n, len(words))))))


def _build_ngram_sets(
    block: pa.Table, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct n-grams, the flattened set members as indices into them, and each set's size."""
    texts = Texts.of(block["text"]).lowered()
    words = texts.words()
    word_counts = np.diff(words.offsets)
    offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, n), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ranges(offsets[:-1], word_counts)] = texts.fingerprints(words)
    starts, row_indices = window_starts(offsets, n)
    ngrams, ngram_indices = np.unique(
        ngram_fingerprints(padded, n)[starts], return_inverse=True
    )
    packed_pairs = np.sort(row_indices << 32 | ngram_indices)
    packed_pairs = packed_pairs[run_starts(packed_pairs)]
    return (
        ngrams,
        packed_pairs & (2**32 - 1),
        np.bincount(packed_pairs >> 32, minlength=len(block)),
    )


def _profile_block(
    block: pa.Table, notes: pa.Table, n: int, threshold: Fraction
) -> Columns:
    """Compute each row's set digest and the postings for its prefix n-grams that also occur in other rows."""
    ngrams, ngram_indices, sizes = _build_ngram_sets(block, n)
    fingerprints = ngrams[ngram_indices]
    doc_frequencies = read_global_counts(notes)[ngram_indices]
    offsets = lengths_to_offsets(sizes)
    digests = [
        hashlib.sha256(fingerprints[start:end]).digest()[:16]
        for start, end in zip(offsets, offsets[1:])
    ]
    prefix_length = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    n_unique = segment_sums(doc_frequencies == 1, offsets)
    n_postings = np.maximum(np.minimum(prefix_length, sizes) - n_unique, 0)

    has_postings = n_postings > 0
    selected = ranges(offsets[:-1], sizes * has_postings)
    selected_offsets = lengths_to_offsets(sizes * has_postings)
    sorted_ngrams = fingerprints[
        selected[
            np.lexsort((doc_frequencies[selected], group_indices(sizes * has_postings)))
        ]
    ]
    row_indices = group_indices(n_postings)
    positions = ranges(n_unique, n_postings)
    posting_indices = selected_offsets[row_indices] + positions
    fields = {
        "gram": sorted_ngrams[posting_indices].view(np.int64),
        "position": positions,
    }
    parity_indices, bit_indices = np.divmod(
        sorted_ngrams % np.uint64(64 * len(_PARITY)), np.uint64(64)
    )
    for i, name in enumerate(_PARITY):
        cumulative_parity = np.bitwise_xor.accumulate(
            (parity_indices == i).astype(np.uint64) << bit_indices
        )
        fields[name] = (
            cumulative_parity[selected_offsets[row_indices + 1] - 1]
            ^ cumulative_parity[posting_indices]
        ).view(np.int64)
    postings = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        **{name: block[name] for name in ("block", "place", "doc_id")},
        "size": sizes,
        "digest": digests,
        "text": pc.if_else(has_postings, block["text"], None),
        "prefix": pa.ListArray.from_arrays(
            lengths_to_offsets(n_postings).astype(np.int32), postings
        ),
    }
