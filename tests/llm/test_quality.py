"""Test quality metrics against a pure-Python reference, and the false rejection bound of the learned cutoffs."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from sparkdocs.llm import jobs
from sparkdocs.llm.quality import (
    QualityPolicy,
    evaluate_quality,
    keep_good,
    learn_cutoffs,
    max_allowed_rejections,
)
from sparkdocs.session import configured
from sparkdocs.settings import BROADCAST_BYTES
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_edge_case_corpus,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def reference_base_counts(doc_id: int | None, text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, n_chars = sum(map(data.count, b"#*$%&|<>")), len(
        b"".join(words).decode()
    )
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.mark.parametrize("n", [0, 1, 58, 59, 300, 1_000])
def test_binomial_bound_is_exact(n):
    risk, tail, allowed = Fraction(1, 20), 0, -1
    while (
        tail := tail
        + math.comb(n, allowed + 1)
        * risk ** (allowed + 1)
        * (1 - risk) ** (n - allowed - 1)
    ) <= 0.05:
        allowed += 1
    assert max_allowed_rejections(n, 0.05, 0.05) == allowed


def test_counts_match_reference_on_unlabelled_edge_cases(spark, tiny_pieces):
    rows = [
        *make_edge_case_corpus(),
        (990, "a <b>\n\n \n \na <b>\na <b>\r\na <b>"),
        (991, "#" * 9),
    ]
    evaluated = evaluate_quality(
        with_clashing_columns(table(spark, rows)),
        spark.createDataFrame([], LABELS_SCHEMA),
    )
    expected = [reference_base_counts(*row) for row in rows]
    assert_same_rows(
        evaluated.select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_cutoffs_are_learned_per_stratum_and_retain_unseen_good_documents(spark):
    rng = random.Random(1)

    # Synthetic texts: symbols are normal in code, the two classes overlap in prose, and one stratum has few labels.
    def make_text(lang: str | None, is_good: bool) -> str:
        symbol_ratio = (
            0.6 if lang == "code" else abs(rng.gauss(0 if is_good else 0.4, 0.1))
        )
        words = [
            word + "#" * (rng.random() < symbol_ratio)
            for word in generate_text(rng, 60).split()
        ]
        return (
            " ".join(words).upper()
            if lang == "code" and not is_good
            else " ".join(words)
        )

    langs = [None, "code"] * 1_500 + ["rare"] * 40
    is_good = [rng.random() < 0.6 for _ in langs]
    rows = [
        (doc_id, make_text(lang, is_good[doc_id]), lang)
        for doc_id, lang in enumerate(langs)
    ]
    labelled_ids = set(rng.sample(range(len(rows)), len(rows) // 2))
    labels = spark.createDataFrame(
        [*((n, int(is_good[n])) for n in labelled_ids), (None, 1), (0, None)] * 2,
        LABELS_SCHEMA,
    )
    docs = with_clashing_columns(table(spark, rows))
    policy = QualityPolicy(risk=0.15, false_rejection_cost=0.01)

    passing = [
        counts
        for doc_id, text, _ in rows
        if not (counts := reference_base_counts(doc_id, text))[-1]
    ]
    symbol_ratios = {
        doc_id: n_symbols / n_words for doc_id, n_words, _, n_symbols, *_ in passing
    }
    holdout = [
        (is_good[n], ratio)
        for n, ratio in symbol_ratios.items()
        if n in labelled_ids and langs[n] is None
    ]
    allowed = max_allowed_rejections(
        sum(label for label, _ in holdout), 0.15, 0.98 * 0.05 / 3
    )
    rejected = {
        step / 50: Counter(label for label, ratio in holdout if ratio > step / 50)
        for step in range(1, 50)
    }
    _, best_cutoff = max(
        (by_label[False] - 0.01 * by_label[True], cutoff)
        for cutoff, by_label in rejected.items()
        if by_label[True] <= allowed
    )

    cutoffs = {
        (row.stratum, row.rule): row.cutoff
        for row in learn_cutoffs(docs, labels, policy).collect()
    }
    assert (
        cutoffs[None, "symbols"] == best_cutoff
        and ("code", "capitals") in cutoffs
        and "rare" not in dict(list(cutoffs))
    )
    result = keep_good(docs, labels, policy).collect()
    assert {row[4:] for row in result} == {tuple(CLASHING_COLUMNS)}
    with configured(spark, {BROADCAST_BYTES.key: 0}):
        assert sorted(keep_good(docs, labels, policy).collect()) == sorted(result)
    retained_ids = {row.doc_id for row in result}
    assert all(
        {None: symbol_ratios[n] <= best_cutoff, "code": is_good[n], "rare": True}[
            langs[n]
        ]
        for n in retained_ids
    )
    for lang in (None, "code", "rare"):
        is_retained = [
            n in retained_ids
            for n in symbol_ratios
            if langs[n] == lang and is_good[n] and n not in labelled_ids
        ]
        assert sum(is_retained) >= (1 - policy.risk) * len(is_retained)


def test_small_strata_validate_rules_jointly_against_total_risk_budget(spark):
    rng = random.Random(2)

    # Synthetic texts: plain prose, and prose corrupted with symbols or uppercasing.
    def make_texts(n_plain: int, n_symbols: int, n_uppercase: int) -> list[str]:
        transforms = (
            [str] * n_plain
            + [lambda text: text.replace(" ", "# ")] * n_symbols
            + [str.upper] * n_uppercase
        )
        return [transform(generate_text(rng, 40)) for transform in transforms]

    # Up to 6 of 300 good documents may be rejected. In "over", each rule meets that limit, but together they exceed it.
    assert [max_allowed_rejections(n, 0.05, 0.05 / 4) for n in (85, 86, 300)] == [
        -1,
        0,
        6,
    ]
    good_texts = {
        "few": make_texts(85, 0, 0),
        "enough": make_texts(86, 0, 0),
        "within": make_texts(294, 3, 3),
        "over": make_texts(293, 4, 3),
    }
    labelled = [(text, lang, 1) for lang, texts in good_texts.items() for text in texts]
    labelled += [
        (text, lang, 0) for lang in good_texts for text in make_texts(0, 40, 40)
    ]
    docs = table(spark, [(n, text, lang) for n, (text, lang, _) in enumerate(labelled)])
    labels = spark.createDataFrame(
        [(n, quality) for n, (*_, quality) in enumerate(labelled)], LABELS_SCHEMA
    )
    rejected = Counter(
        labelled[row.doc_id][1:]
        for row in evaluate_quality(docs, labels).where("NOT kept").collect()
    )
    assert [
        (rejected[lang, 1], rejected[lang, 0]) for lang in list(good_texts)[:3]
    ] == [(0, 0), (0, 80), (6, 80)]
    assert rejected["over", 1] <= 6 and 40 <= rejected["over", 0] < 80


def test_more_labels_never_disable_filter(spark):
    rng = random.Random(3)
    # Synthetic texts: one good document has as many symbols as the bad ones. In "loud", good documents are uppercase.
    plain, corrupted = generate_text(rng, 40), generate_text(rng, 40).replace(" ", "# ")
    good_texts = {
        str(count): [plain] * (count - 1) + [corrupted] for count in (596, 597, 800)
    }
    good_texts["loud"] = [plain.upper()] * 1_200
    labelled = [(text, lang, 1) for lang, texts in good_texts.items() for text in texts]
    labelled += [(corrupted, lang, 0) for lang in good_texts for _ in range(100)]
    docs = table(spark, [(n, text, lang) for n, (text, lang, _) in enumerate(labelled)])
    labels = spark.createDataFrame(
        [(n, quality) for n, (*_, quality) in enumerate(labelled)], LABELS_SCHEMA
    )
    rejected = Counter(
        labelled[row.doc_id][1:]
        for row in evaluate_quality(docs, labels).where("NOT kept").collect()
    )
    assert [(rejected[lang, 1], rejected[lang, 0]) for lang in good_texts] == [
        (1, 100),
        (1, 100),
        (1, 100),
        (0, 100),
    ]


def test_report_matches_reference(spark, sample):
    expected = [
        reference_base_counts(*row)
        for row in sample.sql("SELECT doc_id, text FROM documents")
    ]
    assert_same_rows(
        jobs.quality_verdicts(spark, sample.folder).select(BASE_COLUMNS), expected
    )


def test_empty_table(spark):
    assert (
        evaluate_quality(
            table(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )
