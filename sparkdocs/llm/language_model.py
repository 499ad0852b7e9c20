"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of all orders whose context was seen in training. Mixture weights are bucketed by the length of the
longest such context and the log2 bin of its count. They are fitted by expectation-maximisation (EM)
on leave-one-out counts: each training document is predicted from the counts of all the others.

No n-grams are pruned and the model stays distributed: each block of documents receives the global
counts of its own n-grams, which are identified by 64-bit fingerprints.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.arrays import (
    Texts,
    ngram_fingerprints,
    mix,
    lengths_to_offsets,
    group_indices,
    ranges,
    segment_sums,
)
from sparkdocs.llm.corpus import Columns, Corpus
from sparkdocs.llm.counting import aggregate_global_counts, read_global_counts

# Sentinel fingerprints for the start-of-text padding and the end-of-text token.
_START, _END = 0, 1

_NUM_LOG2_BINS = 64
_MOST_STEPS, _TOLERANCE = 500, 1e-7

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class _NgramModel(NamedTuple):
    order: int
    n_types: int
    n_tokens: int


class _Tokens(NamedTuple):
    """A tokenised block. ``symbols`` includes padding, and ``at`` holds each token's index in ``symbols``."""

    symbols: np.ndarray
    at: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    trains: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, order: int) -> "_Tokens":
        texts = Texts.of(block["text"]).lowered()
        words = texts.words()
        n_words = np.diff(words.offsets)
        text_starts = lengths_to_offsets(n_words + order)[:-1] + order - 1
        symbols = np.full((n_words + order).sum(), _START, np.uint64)
        symbols[ranges(text_starts, n_words)] = texts.fingerprints(words)
        symbols[text_starts + n_words] = _END
        row_indices = group_indices(n_words + 1)
        is_training = ~block["held_out"].to_numpy()[row_indices]
        return cls(
            symbols,
            ranges(text_starts, n_words + 1),
            lengths_to_offsets(n_words + 1),
            row_indices,
            is_training,
        )

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams and the index of the n-gram that ends at each token."""
        return np.unique(
            ngram_fingerprints(self.symbols, n)[self.at - n + 1], return_inverse=True
        )


def score_texts(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, and score every row.

    Tokens are the ASCII-lowercased words plus an end-of-text token. The output columns are:

    * ``doc_id``, ``held_out``, ``n_tokens``, and ``n_known`` (the number of in-vocabulary tokens);
    * ``train_tokens``: the total number of training tokens;
    * ``base_score``: the log10 probability under a baseline unigram model with add-0.5 smoothing;
    * ``score``: the model's log10 probability, and ``perplexity`` per token.

    A null or empty text consists of only the end-of-text token, and texts are never truncated.
    Duplicate rows count separately in both training and scoring. With no training rows, every
    score is 0. Empty input produces empty output.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    corpus = Corpus.of(docs, held_out=F.coalesce(held_out, F.lit(False)))
    estimated_words = corpus.n_bytes() / 6
    ngram_counts = [
        aggregate_global_counts(corpus, partial(_count_ngrams, n=n), estimated_words)
        for n in range(1, order + 1)
    ]
    counts_by_block = reduce(
        DataFrame.union,
        (
            totals.notes().withColumn("n", F.lit(n))
            for n, totals in enumerate(ngram_counts, 1)
        ),
    )
    model = _NgramModel(order, *ngram_counts[0].overall())
    weights = _fit_mixture_weights(corpus, counts_by_block, model)
    scores = corpus.map_with(
        counts_by_block,
        partial(_score_block, model=model, weights=weights),
        _SCORES_SCHEMA,
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def maximise_likelihood(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit maximum-likelihood mixture weights with EM.

    ``estimates`` has one row per mixture component and one column per observation, and ``counts``
    holds the observation frequencies. Each component gets a pseudocount of 1 to keep its weight above 0.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(_MOST_STEPS):
        expected_counts = weights * (estimates @ (counts / (weights @ estimates))) + 1
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights


def _count_ngrams(block: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens.of(block, n)
    ngrams, ngram_indices = tokens.grams(n)
    return ngrams, np.bincount(ngram_indices[tokens.trains], minlength=len(ngrams))


def _fit_mixture_weights(
    corpus: Corpus, notes: DataFrame, model: _NgramModel
) -> np.ndarray:
    """Fit the mixture weight matrix, with one row per order (starting at 0) and one column per bucket.

    Held-out tokens whose estimates fall in the same log2 bins are aggregated into one histogram cell
    with their mean estimates. This bounds the EM input for each bucket regardless of corpus size.
    """
    sum_cols = [f"sum_{n}" for n in range(model.order + 1)]
    schema = f"bucket long, cell long, n long, {', '.join(f'{name} double' for name in sum_cols)}"
    cells = corpus.map_with(
        notes, partial(_bin_held_out_estimates, model=model), schema
    )
    cells = cells.groupBy("bucket", "cell").agg(
        *(F.sum(name).alias(name) for name in ["n", *sum_cols])
    )

    def fit_bucket(bucket_cells: pa.Table) -> pa.Table:
        bucket = bucket_cells["bucket"][0].as_py()
        counts = bucket_cells["n"].to_numpy()
        means = np.array(
            [
                bucket_cells[name].to_numpy() / counts
                for name in sum_cols[: bucket // _NUM_LOG2_BINS + 1]
            ]
        )
        return pa.table(
            {"bucket": [bucket], "weights": [maximise_likelihood(means, counts)]}
        )

    order_mask = (
        np.arange(model.order + 1)[:, None]
        <= np.arange((model.order + 1) * _NUM_LOG2_BINS) // _NUM_LOG2_BINS
    )
    weights = order_mask / order_mask.sum(axis=0)
    for bucket, fitted_weights in (
        cells.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
        .collect()
    ):
        weights[: len(fitted_weights), bucket] = fitted_weights
    return weights


def _bin_held_out_estimates(
    block: pa.Table, notes: pa.Table, model: _NgramModel
) -> Columns:
    """Compute leave-one-document-out estimates for the training tokens and aggregate them into histogram cells."""
    tokens = _Tokens.of(block, model.order)
    counts = []
    for n in range(1, model.order + 1):
        _, ngram_indices = tokens.grams(n)
        _, pair_indices, in_doc_counts = np.unique(
            tokens.row << 32 | ngram_indices, return_inverse=True, return_counts=True
        )
        counts.append(
            _read_ngram_totals(notes, n)[ngram_indices]
            - in_doc_counts[pair_indices] * tokens.trains
        )
    n_other_tokens = (
        model.n_tokens - np.diff(tokens.offsets)[tokens.row] * tokens.trains
    )
    estimates, buckets = _estimate_probabilities(tokens, counts, n_other_tokens, model)
    estimates, buckets = [estimate[tokens.trains] for estimate in estimates], buckets[
        tokens.trains
    ]
    token_keys = buckets.astype(np.uint64)
    for estimate in estimates[1:]:
        token_keys = mix(token_keys) + (estimate.view(np.uint64) >> np.uint64(52))
    cell_keys, cell_indices = np.unique(token_keys, return_inverse=True)
    cell_buckets = np.zeros(len(cell_keys), np.int64)
    cell_buckets[cell_indices] = buckets
    cell_sums = {
        f"sum_{n}": np.bincount(cell_indices, estimate)
        for n, estimate in enumerate(estimates)
    }
    return {
        "bucket": cell_buckets,
        "cell": cell_keys.view(np.int64),
        "n": np.bincount(cell_indices),
        **cell_sums,
    }


def _score_block(
    block: pa.Table, notes: pa.Table, model: _NgramModel, weights: np.ndarray
) -> Columns:
    tokens = _Tokens.of(block, model.order)
    counts = [
        _read_ngram_totals(notes, n)[tokens.grams(n)[1]]
        for n in range(1, model.order + 1)
    ]
    estimates, buckets = _estimate_probabilities(
        tokens, counts, np.full(len(tokens.at), model.n_tokens), model
    )
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
    )
    baseline_probs = (counts[0] + 0.5) / (model.n_tokens + 0.5 * (model.n_types + 1))
    return {
        "doc_id": block["doc_id"],
        "held_out": block["held_out"],
        "n_tokens": np.diff(tokens.offsets),
        "n_known": segment_sums(counts[0] > 0, tokens.offsets),
        "train_tokens": np.full(len(block), model.n_tokens),
        "base_score": segment_sums(np.log10(baseline_probs), tokens.offsets),
        "score": segment_sums(np.log10(interpolated_probs), tokens.offsets),
    }


def _read_ngram_totals(notes: pa.Table, n: int) -> np.ndarray:
    return read_global_counts(notes.filter(pc.equal(notes["n"], n)))


def _estimate_probabilities(
    tokens: _Tokens, counts: list[np.ndarray], n_tokens: np.ndarray, model: _NgramModel
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each token's probability estimate for every order (starting at 0), and its weight bucket.

    A token's context is the (n-1)-gram ending at the previous token. The first token's context occurs
    once per text, so its count equals that of the end-of-text token.
    """
    context_counts = [n_tokens]
    for lower_order_counts in counts[:-1]:
        context_count = np.roll(lower_order_counts, 1)
        context_count[tokens.offsets[:-1]] = counts[0][tokens.offsets[1:] - 1]
        context_counts.append(context_count)
    estimates = [np.full(len(n_tokens), 1 / (model.n_types + 1))]
    buckets = np.zeros(len(n_tokens), np.int64)
    for n, (count, context_count) in enumerate(zip(counts, context_counts), 1):
        estimates.append(count / np.maximum(context_count, 1))
        buckets = np.where(
            context_count > 0, n * _NUM_LOG2_BINS + np.frexp(context_count)[1], buckets
        )
    return estimates, buckets
