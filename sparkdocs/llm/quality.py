"""Filter low-quality documents with rules calibrated to bound the false rejection rate.

Two base rules are fixed. Cutoffs for the other rules are calibrated per stratum (e.g. language) on
labelled documents, following Learn then Test (Angelopoulos et al., 2021). Rules and candidate
cutoffs are fixed in advance, so all labels serve as the holdout set. An exact binomial test
certifies the cutoffs with a low false rejection rate. A rule's cutoffs are nested, which allows
fixed-sequence testing; a Bonferroni correction is applied across rules and strata.

Splitting the risk budget across rules requires many labels, so the rules are also tested jointly at
the full risk. Step n of that fixed sequence uses the n-th candidate of every rule, and any cutoffs
looser than a certified step are also certified. The drawback is that a rule that fits a stratum poorly
forces looser cutoffs on the others. Each stratum runs both the per-rule and the joint test, splitting
the error budget between them, and uses the better set of cutoffs.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdocs.llm.arrays import (
    Texts,
    coverage_mask,
    ngram_fingerprints,
    mix,
    group_indices,
    pieces,
    run_starts,
    segment_sums,
    window_starts,
)
from sparkdocs.llm.corpus import arrow_schema, row_key, store, exclude_keys
from sparkdocs.llm.limits import BLOCK_BYTES
from sparkdocs.plans.balance import fits_broadcast, join_skewed, ensure_parallelism

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_doubled_words",
)

_SYMBOL_BYTE_MASK = bytes(byte in b"#*$%&|<>" for byte in range(256))
_UPPERCASE_BYTE_MASK = bytes(bytes([byte]).isupper() for byte in range(256))

# Only the joint test can pass with few labels, so it gets most of the error budget.
_JOINT_ERROR_SHARE = 0.98

_CUTOFF_SCHEMA = "stratum string, rule string, cutoff double, n_good long, n_good_rejected long, n_bad_rejected long"


class QualityRule(NamedTuple):
    """Rejects a text whose ``counted / per`` ratio exceeds a cutoff. ``candidates`` must be ascending."""

    name: str
    counted: str
    per: str
    candidates: Sequence[float]

    def value(self) -> Column:
        return F.col("counts")[self.counted] / F.greatest(
            F.col("counts")[self.per], F.lit(1)
        )


_RATIO_CUTOFFS = tuple(step / 50 for step in range(1, 50))

RULES = (
    QualityRule("symbols", "n_symbols", "n_words", _RATIO_CUTOFFS),
    QualityRule("capitals", "n_capitals", "word_chars", _RATIO_CUTOFFS),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", _RATIO_CUTOFFS),
    QualityRule("doubled_words", "n_doubled_words", "n_words", _RATIO_CUTOFFS),
    QualityRule(
        "long_words", "word_chars", "n_words", tuple(step / 2 for step in range(10, 60))
    ),
)


class QualityPolicy(NamedTuple):
    """Settings for calibrating the quality rules.

    With probability ``confidence``, the rules together reject at most a fraction ``risk`` of the
    good documents in any stratum. The guarantee covers documents that pass the base rules and
    assumes the labelled ones are a random sample. The certified cutoff with the lowest cost is
    used, where keeping a bad document costs 1.
    """

    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.95
    false_rejection_cost: float = 4.0
    rules: Sequence[QualityRule] = RULES


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return ``doc_id``, the text counts, ``base_failed``, ``kept`` and ``rejected_by`` for every row.

    ``labels`` has ``doc_id`` and ``quality`` columns, where 1 means good. Null labels are ignored,
    and a document with multiple labels is good if any of them is 1. The base rules reject texts with
    fewer than ten words (including null and empty texts) and texts with more than 20% of their words
    in repeated 5-grams. Null is treated as its own stratum. A stratum with too few labels for a
    guarantee uses only the base rules. Duplicate rows get the same result, long texts are not
    truncated, and empty input returns no rows.
    """
    metrics = store(_compute_metrics(docs, policy))
    evaluated = _apply_rules(
        metrics, _calibrate_cutoffs(metrics, labels, policy), policy
    )
    return evaluated.select("doc_id", "counts.*", "base_failed", "kept", "rejected_by")


def keep_good(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``.

    If the rejected keys are too large to broadcast, the metrics are recomputed, which is cheaper than shuffling the texts.
    """
    metrics = store(
        _compute_metrics(docs, policy, row_key(policy.stratum).alias("row_key"))
    )
    cutoffs = _calibrate_cutoffs(metrics, labels, policy)
    rejected_keys = (
        _apply_rules(metrics, cutoffs, policy)
        .where("NOT kept")
        .select(F.col("row_key").alias("key"))
    )
    if fits_broadcast(rejected_keys, []):
        return exclude_keys(docs, F.broadcast(rejected_keys), policy.stratum)
    return (
        _apply_rules(
            _compute_metrics(docs, policy, F.struct("*").alias("row")), cutoffs, policy
        )
        .where("kept")
        .select("row.*")
    )


def learn_cutoffs(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each calibrated ``cutoff`` by ``stratum`` and ``rule``, with counts of the labelled documents it rejects."""
    return _calibrate_cutoffs(store(_compute_metrics(docs, policy)), labels, policy)


def max_allowed_rejections(n: int, risk: float, alpha: float) -> int:
    """Return the largest ``k`` with P(Binomial(n, risk) <= k) <= alpha, or -1 if there is none.

    With ``k`` rejections out of ``n``, the exact Clopper-Pearson upper bound is at most ``risk``.
    """
    k = np.arange(min(n, int(n * risk) + 1))
    log_ratios = np.log((n - k) / (k + 1) * risk / (1 - risk))
    log_pmf = n * np.log1p(-risk) + np.concatenate([[0], np.cumsum(log_ratios)])
    return int(np.count_nonzero(np.logaddexp.accumulate(log_pmf) <= np.log(alpha))) - 1


def _doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def _compute_metrics(
    docs: DataFrame, policy: QualityPolicy, *extra_columns: Column
) -> DataFrame:
    stratum = F.col(policy.stratum).cast("string").alias("stratum")
    metrics = ensure_parallelism(docs).select(
        _doc_id(),
        stratum,
        _text_counts_column(docs.sparkSession).alias("counts"),
        *extra_columns,
    )
    n_words = F.col("counts.n_words")
    n_repeated = F.col("counts.n_repeat_words")
    return metrics.withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words),
    )


def _calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    doc_labels = (
        labels.groupBy(_doc_id())
        .agg(F.max(F.col("quality") == 1).alias("good"))
        .where("good IS NOT NULL")
    )
    n_exceeded = [
        F.size(
            F.filter(F.lit(list(rule.candidates)), lambda cutoff: rule.value() > cutoff)
        )
        for rule in policy.rules
    ]
    # Treat the joint sequence as an extra rule, indexed after the others.
    joint_index = n_rules = len(policy.rules)
    n_steps = max(len(rule.candidates) for rule in policy.rules)
    with_joint = F.array_append("passed", F.array_max("passed"))
    histogram = store(
        join_skewed(metrics.where("NOT base_failed"), doc_labels, ["doc_id"])
        .select("stratum", "good", F.array(*n_exceeded).alias("passed"))
        .select("stratum", "good", F.posexplode(with_joint).alias("rule", "n_passed"))
        .groupBy("stratum", "rule", "n_passed")
        .agg(
            F.count_if("good").alias("n_good"),
            F.count_if(~F.col("good")).alias("n_bad"),
        )
    )
    n_strata = histogram.select("stratum").distinct().count()
    schema = arrow_schema(_CUTOFF_SCHEMA)

    def calibrate_stratum(group: pa.Table) -> pa.Table:
        counts = np.zeros((2, joint_index + 1, n_steps + 1), np.int64)
        counts[:, group["rule"].to_numpy(), group["n_passed"].to_numpy()] = (
            group["n_good"],
            group["n_bad"],
        )
        good_rejected, bad_rejected = counts.sum(axis=2, keepdims=True) - counts.cumsum(
            axis=2
        )
        n_good = counts[0, joint_index].sum()
        alpha = (1 - policy.confidence) / n_strata
        joint_limit = max_allowed_rejections(
            n_good, policy.risk, alpha * _JOINT_ERROR_SHARE
        )
        per_rule_limit = max_allowed_rejections(
            n_good, policy.risk / n_rules, alpha * (1 - _JOINT_ERROR_SHARE) / n_rules
        )
        net_benefit = bad_rejected - policy.false_rejection_cost * good_rejected

        def select_best_steps(is_certified: np.ndarray) -> list[tuple[float, int]]:
            gains = np.where(is_certified, np.maximum(net_benefit, 0), 0)
            return [
                max(zip(rule_gains, range(len(rule.candidates))))
                for rule, rule_gains in zip(policy.rules, gains)
            ]

        steps_by_test = map(
            select_best_steps,
            [
                good_rejected <= per_rule_limit,
                good_rejected[joint_index] <= joint_limit,
            ],
        )
        best_steps = max(
            steps_by_test, key=lambda steps: sum(gain for gain, _ in steps)
        )
        rows = [
            (
                group["stratum"][0],
                rule.name,
                rule.candidates[step],
                n_good,
                good[step],
                bad[step],
            )
            for rule, (gain, step), good, bad in zip(
                policy.rules, best_steps, good_rejected, bad_rejected
            )
            if gain > 0
        ]
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    return store(
        histogram.groupBy("stratum").applyInArrow(calibrate_stratum, _CUTOFF_SCHEMA)
    )


def _apply_rules(
    metrics: DataFrame, cutoffs: DataFrame, policy: QualityPolicy
) -> DataFrame:
    cutoff_by_rule = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    stratum_cutoffs = cutoffs.groupBy(F.struct("stratum").alias("key")).agg(
        cutoff_by_rule.alias("cutoffs")
    )
    if fits_broadcast(cutoffs, ["stratum", "rule"]):
        stratum_cutoffs = F.broadcast(stratum_cutoffs)
    violations = [
        F.when(rule.value() > F.col("cutoffs")[rule.name], rule.name)
        for rule in policy.rules
    ]
    return (
        join_skewed(
            metrics.withColumn("key", F.struct("stratum")),
            stratum_cutoffs,
            ["key"],
            "left",
        )
        .withColumn("rejected_by", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
    )


def _text_counts_column(spark: SparkSession) -> Column:
    block_bytes = BLOCK_BYTES.of(spark)

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNT_COLUMNS))
    def count_text(texts: pa.Array) -> pa.Array:
        chunk_counts = [
            _compute_text_counts(Texts.of(texts[chunk]))
            for chunk in pieces(texts, block_bytes)
        ]
        return pa.StructArray.from_arrays(
            [
                np.concatenate([counts[name] for counts in chunk_counts])
                for name in _COUNT_COLUMNS
            ],
            _COUNT_COLUMNS,
        )

    # Mark the UDF nondeterministic so the optimiser does not evaluate it once for a filter and again for the output.
    return count_text.asNondeterministic()(F.col("text").cast("string"))


def _compute_text_counts(texts: Texts) -> dict[str, np.ndarray]:
    n_texts = len(texts.offsets) - 1
    words = texts.words()
    fingerprints = texts.fingerprints(words)
    starts, row_indices = window_starts(words.offsets, REPEAT_WINDOW)
    _, ngram_ids, ngram_counts = np.unique(
        _salt_fingerprints_by_row(
            row_indices, ngram_fingerprints(fingerprints, REPEAT_WINDOW)[starts]
        ),
        return_inverse=True,
        return_counts=True,
    )
    repeat_starts = starts[ngram_counts[ngram_ids] > 1]

    lines = texts.runs(texts.data != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    line_row = group_indices(np.diff(lines.offsets))[has_word]
    _, distinct_lines = np.unique(
        _salt_fingerprints_by_row(line_row, texts.fingerprints(lines)[has_word]),
        return_index=True,
    )
    n_lines = np.bincount(line_row, minlength=n_texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    return {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(words.ends - words.starts, words.offsets)
        - count_bytes(texts.data & 0xC0 == 0x80),
        "n_symbols": count_bytes(texts.where(_SYMBOL_BYTE_MASK)),
        "n_dup_lines": n_lines
        - np.bincount(line_row[distinct_lines], minlength=n_texts),
        "n_repeat_words": segment_sums(
            coverage_mask(
                repeat_starts, repeat_starts + REPEAT_WINDOW, len(fingerprints)
            ),
            words.offsets,
        ),
        "n_lines": n_lines,
        "n_capitals": count_bytes(texts.where(_UPPERCASE_BYTE_MASK)),
        "n_doubled_words": segment_sums(
            ~run_starts(fingerprints, group_indices(np.diff(words.offsets))),
            words.offsets,
        ),
    }


def _salt_fingerprints_by_row(
    row_indices: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Salt fingerprints with their row index so they only match within the same text."""
    return fingerprints + mix(row_indices.astype(np.uint64))
