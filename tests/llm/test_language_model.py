"""Test language model scores against a token-by-token reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkdocs.llm import jobs, jobs_sql
from sparkdocs.llm.language_model import maximise_likelihood, score_texts
from tests.llm.corpora import make_edge_case_corpus, table, with_clashing_columns
from tests.support import assert_same_rows, collect_tuples


def trigrams(text: str | None) -> list[tuple]:
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count(texts: list) -> Counter:
    """Count n-grams and their contexts. A context's key is the n-gram with ``None`` as its last token."""
    ngrams = [
        ngram[skip:] for text in texts for ngram in trigrams(text) for skip in range(3)
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def reference_scores(train_texts: list, texts: list) -> list[float]:
    counts = count(train_texts)
    vocab_size = len({ngram[2] for text in train_texts for ngram in trigrams(text)})

    def estimate(ngram: tuple, held_out_counts: Counter) -> tuple[tuple, list[float]]:
        bucket, estimates = (), [1 / (vocab_size + 1)]
        for suffix in (ngram[2:], ngram[1:], ngram):
            if (
                context_count := counts[(*suffix[:-1], None)]
                - held_out_counts[(*suffix[:-1], None)]
            ):
                bucket = len(suffix), context_count.bit_length()
                estimates.append(
                    (counts[suffix] - held_out_counts[suffix]) / context_count
                )
        return bucket, estimates

    events = defaultdict(list)
    for text in train_texts:
        held_out_counts = count([text])
        for bucket, estimates in (
            estimate(ngram, held_out_counts) for ngram in trigrams(text)
        ):
            events[bucket].append(estimates)
    weights = {
        bucket: maximise_likelihood(np.array(probs).T, np.ones(len(probs)))
        for bucket, probs in events.items()
    }

    def interpolate_probability(ngram: tuple) -> float:
        bucket, estimates = estimate(ngram, Counter())
        return (
            np.dot(weights[bucket], estimates)
            if bucket in weights
            else np.mean(estimates)
        )

    return [
        sum(math.log10(interpolate_probability(ngram)) for ngram in trigrams(text))
        for text in texts
    ]


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    assert maximise_likelihood(
        components, 1e7 * np.array([0.25, 0.75]) @ components
    ) == pytest.approx([0.25, 0.75], abs=1e-4)


def test_scores_match_reference_on_edge_cases(spark, tiny_pieces):
    rows = make_edge_case_corpus()
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 4]
    expected_scores = reference_scores(train_texts, [text for _, text in rows])
    expected = sorted(
        (str(doc_id), len(trigrams(text)), score)
        for (doc_id, text), score in zip(rows, expected_scores)
    )
    scores = score_texts(
        with_clashing_columns(table(spark, rows)), F.col("doc_id") % 4 == 0
    )
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.score) for row in scores.collect()
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] / row[1] for row in actual] == pytest.approx(
        [row[2] / row[1] for row in expected], abs=0.01
    )


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample):
    scores = collect_tuples(jobs.language_model_scores(spark, sample.folder))
    assert_same_rows([row[:6] for row in scores], sample.sql(jobs_sql.UNIGRAM_SCORES))
    baseline_score, model_score = (
        sum(row[column] for row in scores if row[1]) for column in (5, 6)
    )
    assert baseline_score < model_score < 0


def test_empty_training_set(spark):
    scores = score_texts(table(spark, [(1, "a b"), (2, None)]), F.lit(True), order=2)
    assert_same_rows(
        scores, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)]
    )
    assert score_texts(table(spark, []), F.lit(False)).collect() == []
