"""Tests for approximate, sampling and machine learning jobs against exact results and their accuracy guarantees."""

import math
from collections import defaultdict

import pytest

from sparkdocs.jobs import discovery, relevance, search
from sparkdocs.jobs.discovery_sql import RELATED_PAIRS_WITHOUT_LIMIT
from sparkdocs.jobs.search_sql import DOCUMENTS_WITH_ANY_TERM, SCROLL_SEARCH_HITS
from sparkdocs.operators import learning
from sparkdocs.sources.tables import read_table
from tests.support import Tables, assert_same_rows, collect_tuples


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_count_estimates_are_within_tolerance(spark, tables):
    exact_counts = {
        search_id: counts for search_id, *counts in tables.sql(DOCUMENTS_WITH_ANY_TERM)
    }
    estimates = collect_tuples(search.count_estimate(spark, tables.folder))
    assert sorted(row[0] for row in estimates) == sorted(exact_counts)
    for search_id, term_count, estimate in estimates:
        assert term_count == exact_counts[search_id][0] and is_close(
            estimate, exact_counts[search_id][1]
        )


def test_score_percentiles_are_within_rank_tolerance(spark, tables):
    scores_by_search = defaultdict(list)
    for saved_id, *_, score in tables.sql(SCROLL_SEARCH_HITS):
        scores_by_search[saved_id].append(round(score, 6))
    for saved_id, total, *percentiles in collect_tuples(
        search.score_percentiles(spark, tables.folder)
    ):
        scores = scores_by_search.pop(saved_id)
        assert total == len(scores) and percentiles == sorted(percentiles)
        for percent, value in zip(
            (50, 90, 99), (round(value, 6) for value in percentiles)
        ):
            assert value in scores
            assert (
                100 * sum(score <= value for score in scores) >= (percent - 1) * total
            )
            assert 100 * sum(score < value for score in scores) <= (percent + 1) * total
    assert not scores_by_search


def check_related(spark, tables: Tables, quality: float) -> None:
    exact_scores = defaultdict(dict)
    for doc_no, related_no, score in tables.sql(RELATED_PAIRS_WITHOUT_LIMIT):
        exact_scores[doc_no][related_no] = score
    optimal_total = sum(
        sum(sorted(hits.values())[-10:]) for hits in exact_scores.values()
    )
    actual_scores = defaultdict(list)
    for doc_no, related_no, score in collect_tuples(
        discovery.related_docs_approx(spark, tables.folder, quality=quality)
    ):
        assert math.isclose(score, exact_scores[doc_no].pop(related_no))
        actual_scores[doc_no].append(score)
    assert max(map(len, actual_scores.values())) <= 10
    assert sum(map(sum, actual_scores.values())) >= quality * optimal_total - 1e-6


def test_approximate_related_documents_meet_quality_target(spark, tables):
    check_related(spark, tables, 0.9)


def test_full_quality_returns_exact_related_documents(spark, awkward):
    check_related(spark, awkward, 1.0)


def test_finds_related_documents_in_large_near_duplicate_cluster(spark, tmp_path):
    texts = [
        f"one two three four own{i}" if i % 3 == 0 else f"pair{i // 6}"
        for i in range(1500)
    ]
    docs = [{"doc_no": doc_no, "text": text} for doc_no, text in enumerate(texts)]
    check_related(spark, Tables.write(tmp_path, stored_docs=docs), 0.9)


def test_learned_ranking_beats_mean_baseline_and_saved_model_reproduces_scores(
    spark, sample, tmp_path
):
    sample = Tables(sample.path.with_name("sf0.1"))
    rows = collect_tuples(relevance.learn_ranking(spark, sample.folder, tmp_path))
    train_labels = [label for _, _, label, held_out, _ in rows if not held_out]
    holdout = [
        (label, predicted)
        for search_id, _, label, _, predicted in rows
        if search_id % 5 == 0
    ]
    model_mse = sum((label - predicted) ** 2 for label, predicted in holdout) / len(
        holdout
    )
    baseline_mse = sum(
        (label - sum(train_labels) / len(train_labels)) ** 2 for label, _ in holdout
    ) / len(holdout)
    assert len(holdout) >= 1_000 and model_mse < 0.8 * baseline_mse
    assert_same_rows(
        Tables(tmp_path).sql("FROM error"),
        [(len(train_labels), len(holdout), model_mse, baseline_mse)],
    )

    docs, requests = (
        read_table(spark, sample.folder, name)
        for name in ("stored_docs", "search_requests")
    )
    hits = spark.createDataFrame(
        [row[:2] for row in rows[:20]], "search_id bigint, doc_no bigint"
    )
    score = learning.predict_score(spark.read.parquet(str(tmp_path / "model.parquet")))
    rescored = learning.build_pair_features(docs, requests, hits).select(
        "search_id", "doc_no", score
    )
    assert_same_rows(rescored, [(*row[:2], row[4]) for row in rows[:20]])


def test_held_out_grades_do_not_influence_predictions(spark, awkward, tmp_path):
    ratings = [
        (
            {**row, "grade": 3 - row["grade"]}
            if row["search_id"] % 5 == 0 and row["grade"] is not None
            else row
        )
        for row in awkward.rows("hit_ratings")
    ]
    unchanged_tables = {
        name: awkward.rows(name) for name in ("stored_docs", "search_requests")
    }
    regraded = Tables.write(tmp_path, hit_ratings=ratings, **unchanged_tables)
    before, after = (
        relevance.learn_ranking(spark, tables.folder).drop("label")
        for tables in (awkward, regraded)
    )
    assert sorted(collect_tuples(before)) == sorted(collect_tuples(after))
    assert all(math.isfinite(row[-1]) for row in collect_tuples(before))


@pytest.mark.parametrize("labels, intercept", [([], 0.0), ([2.0, 2.0], 2.0)])
def test_empty_or_constant_labels_fit_intercept_only_model(spark, labels, intercept):
    model = learning.fit_model(
        spark.createDataFrame([(label,) for label in labels], "label double")
    )
    assert collect_tuples(model) == [(intercept, *[0.0] * len(learning.FEATURES))]
