"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import itertools
import random
from fractions import Fraction

import pytest

from sparkdocs.llm import jaccard_join, jobs
from sparkdocs.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    apply_random_edits,
    make_edge_case_corpus,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def shingles(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return (
        {
            b" ".join(words[start : start + n])
            for start in range(max(len(words) - n + 1, 1))
        }
        if words
        else set()
    )


def links(shingle_sets: list[set], threshold: str):
    min_similarity = Fraction(threshold)
    for (left, left_set), (right, right_set) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        if (
            left_set
            and right_set
            and float(min_similarity) - 0.01
            < len(left_set) / len(right_set)
            < 1.01 / float(min_similarity)
        ):
            overlap = len(left_set & right_set)
            if overlap >= min_similarity * (len(left_set) + len(right_set) - overlap):
                yield left, right, overlap / len(left_set | right_set)


def reference_clusters(rows: list[tuple], n: int, threshold: str) -> list[tuple]:
    shingle_sets = [shingles(text, n) for _, text in rows]
    clusters = [{position} for position in range(len(rows))]
    for left, right, _ in links(shingle_sets, threshold):
        merged = clusters[left] | clusters[right]
        for position in merged:
            clusters[position] = merged
    cluster_ids = [
        min({rows[position][0] for position in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, len(ngrams), cluster_id)
        for (doc_id, _), ngrams, cluster_id in zip(rows, shingle_sets, cluster_ids)
    ]


def make_edit_chain_corpus() -> list[tuple]:
    """Generate texts by editing earlier ones, using a small vocabulary so that no n-gram is rare."""
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randrange(8, 70), vocabulary=12) for _ in range(12)]
    for _ in range(150):
        words = apply_random_edits(
            rng, rng.choice(texts[-25:]), rng.randrange(2)
        ).split()
        texts.append(
            " ".join(
                [
                    *words[rng.randrange(3) :],
                    generate_text(rng, rng.randrange(1, 4), vocabulary=12),
                ]
            )
        )
    return list(zip(rng.sample(range(1_000, 9_000), len(texts)), texts))


@pytest.mark.parametrize("n, threshold", [(3, "0.9"), (5, "0.8")])
def test_clusters_match_reference_on_edge_cases(spark, tiny_pieces, n, threshold):
    rows = make_edge_case_corpus() + make_edit_chain_corpus()
    actual = find_similar_groups(
        with_clashing_columns(table(spark, rows)), n, float(threshold)
    )
    assert_same_rows(actual, reference_clusters(rows, n, threshold))


def test_candidate_filters_have_no_false_negatives(spark, tiny_pieces):
    rows = sorted(
        {
            frozenset(shingles(text, 2)): (doc_id, text)
            for doc_id, text in make_edit_chain_corpus()
        }.values()
    )
    pairs = [
        (rows[i][0], rows[j][0], jaccard)
        for i, j, jaccard in links([shingles(t, 2) for _, t in rows], "0.6")
    ]
    actual = find_similar_pairs(
        table(spark, [*rows, (9_999, rows[0][1])]), n=2, threshold=0.6
    )
    assert_same_rows(actual, [*pairs, (rows[0][0], 9_999, 1.0)])


def test_dissimilar_template_pages_are_not_compared_pairwise(spark, monkeypatch):
    def spy_pairs(joined, threshold):
        candidate_counts.append(joined.count())
        return original_pairs(joined, threshold)

    def make_page(doc_id: int) -> str:
        return " ".join(
            f"own{doc_id}at{i}" if i % 50 == 25 else f"word{i}" for i in range(200)
        )

    original_pairs = jaccard_join._pairs
    candidate_counts = []
    monkeypatch.setattr(jaccard_join, "_pairs", spy_pairs)
    actual = find_similar_groups(
        table(spark, [(doc_id, make_page(doc_id)) for doc_id in range(1_000)]),
        n=3,
        threshold=0.9,
    )
    assert_same_rows(actual, [(doc_id, 198, doc_id) for doc_id in range(1_000)])
    # Each page is joined only to the hub documents of the eight shared n-grams in its prefix.
    assert candidate_counts == [8_000, 0]


def test_deduplication_keeps_one_row_per_cluster_and_threshold_is_inclusive(spark):
    retained_rows = [
        (1, "a b c d e f g h i"),
        (3, "a b c d e f"),
        (4, None),
        (5, None),
        (6, ""),
        (7, "x"),
        (None, "y"),
    ]
    duplicate_rows = [(2, "A B c d e f g h"), (7, "x"), (None, "x"), (None, "y")]
    actual = drop_near_duplicates(
        with_clashing_columns(table(spark, duplicate_rows + retained_rows))
    )
    assert actual.columns == ["doc_id", "text", "lang", "source", *CLASHING_COLUMNS]
    assert_same_rows(
        actual, [(*row, None, None, *CLASHING_COLUMNS) for row in retained_rows]
    )


def test_near_duplicates_job_matches_reference(spark, sample):
    expected = reference_clusters(
        sample.sql("SELECT doc_id, text FROM documents"), 3, "0.9"
    )
    assert_same_rows(jobs.near_duplicates(spark, sample.folder), expected)


def test_empty_table(spark):
    assert find_similar_groups(table(spark, [])).collect() == []
