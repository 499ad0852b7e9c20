"""Test importance resampling against a naive reference that looks up each feature's log-probability ratio."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from sparkdocs.llm import jobs
from sparkdocs.llm.arrays import Texts
from sparkdocs.llm.chunks import iter_word_chunks
from sparkdocs.llm.resampling import (
    SamplingConfig,
    FeatureConfig,
    rank_by_importance,
    resample,
    slice_bits,
    slice_signed_bits,
    compute_sliced_dot_products,
)
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_edge_case_corpus,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def reference_ranks(
    rows: list[tuple], targets: list, sampling: SamplingConfig, features: FeatureConfig
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        lengths = range(1, features.max_words + 1)
        ngrams = (
            words[start : start + length]
            for length in lengths
            for start in range(len(words) - length + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % features.n_buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source_counts.total() + features.n_buckets
    target_total = target_counts.total() + features.n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for doc_id, text in rows:
        buckets = hash_ngrams(text)
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"{sampling.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append([doc_id, len(buckets), weight, score, None, len(tokenize(text))])
    eligible = [row for row in scored if row[5] >= sampling.min_words]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: sampling.percent * len(eligible) // 100], 1):
        row[4] = rank
    return list(map(tuple, scored))


@given(
    st.lists(
        st.tuples(
            st.integers(0, 2**20), st.integers(0, 3), st.integers(-(2**15), 2**15)
        ),
        min_size=1,
    )
)
def test_bit_sliced_dot_products_are_exact(columns):
    large_counts, small_counts, weights = np.array(columns).T
    vectors = [large_counts, 0 * small_counts, small_counts]
    packed = pa.array(
        [
            slice_bits(counts, int(counts.max()).bit_length()).tobytes()
            for counts in vectors
        ]
    )
    assert compute_sliced_dot_products(
        Texts.of(packed), *slice_signed_bits(weights)
    ).tolist() == [counts @ weights for counts in vectors]


@given(st.text("ab \n"), st.integers(1, 6), st.integers(0, 3))
def test_chunks_cover_each_word_once_and_include_lookahead(text, chunk_size, lookahead):
    words = text.encode().split()
    for chunk, following in iter_word_chunks(text.encode(), chunk_size, lookahead):
        chunk_words = chunk.split()
        assert (chunk + following).split() == words[: len(chunk_words) + lookahead]
        del words[: len(chunk_words)]
    assert not words


def test_resampling_matches_reference_on_edge_cases(spark, tiny_pieces):
    rows = [
        *make_edge_case_corpus(),
        (950, "Don't_stop: É42 {x}~`y` @Z[0]"),
        (951, "?! ..."),
    ]
    targets = [None, "", rows[3][1], generate_text(random.Random(1), 300), "la la"]
    sampling = SamplingConfig(percent=60, min_words=2, seed=3)
    features = FeatureConfig(max_words=3, n_buckets=333)
    docs = with_clashing_columns(table(spark, rows))
    target_docs = table(spark, list(enumerate(targets)))
    expected = reference_ranks(rows, targets, sampling, features)
    assert_same_rows(
        rank_by_importance(docs, target_docs, sampling, features), expected
    )
    sampled_rows = {row for row, ranked in zip(rows, expected) if ranked[4]}
    expected_sample = [
        (*row, None, None, *CLASHING_COLUMNS) for row in rows if row in sampled_rows
    ]
    assert_same_rows(resample(docs, target_docs, sampling, features), expected_sample)


def test_documents_similar_to_target_get_highest_weights(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng, 80).replace("a", "ay" if doc_id % 10 == 0 else "a"))
        for doc_id in range(600)
    ]
    target_docs = table(spark, [(0, generate_text(rng, 60_000).replace("a", "ay"))])
    by_weight = sorted(
        rank_by_importance(table(spark, rows), target_docs).collect(),
        key=lambda row: -row.weight,
    )
    assert sum(row.doc_id % 10 == 0 for row in by_weight[:60]) >= 54


def test_report_matches_reference(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample.rows("documents")]
    targets = [row["text"] for row in sample.rows("benchmark")]
    assert_same_rows(
        jobs.importance_sample(spark, sample.folder),
        reference_ranks(rows, targets, SamplingConfig(seed=7), FeatureConfig()),
    )


def test_empty_tables(spark):
    rows = [(1, "one two"), (2, None)]
    sampling = SamplingConfig(percent=100, min_words=1)
    assert rank_by_importance(table(spark, []), table(spark, rows)).collect() == []
    ranked = rank_by_importance(table(spark, rows), table(spark, []), sampling)
    assert_same_rows(ranked, reference_ranks(rows, [], sampling, FeatureConfig()))
