"""Test branch-and-bound collocation mining against exhaustive n-gram counting."""

import random
import re
import subprocess
import sys
from collections import Counter, defaultdict

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sparkdocs.llm import collocations, jobs, jobs_sql
from sparkdocs.llm.collocations import (
    CollocationCriteria,
    dice_coefficient,
    mine_collocations,
)
from sparkdocs.llm.limits import BLOOM_FILTER_BYTES
from sparkdocs.session import configured
from tests.llm.corpora import (
    make_edge_case_corpus,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def count_ngrams(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = segment.split()
            for length in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(length)))
                )
    return counts


def reference_collocations(
    rows: list[tuple], criteria: CollocationCriteria
) -> list[tuple]:
    results = []
    for lang, freq in count_ngrams(rows, criteria.max_words).items():
        candidates = {
            phrase
            for phrase in freq
            if len(phrase) > 1 and freq[phrase] >= criteria.min_count
        }
        nested = {
            longer[start:end]
            for longer in candidates
            for end in range(len(longer) + 1)
            for start in range(end)
            if end - start < len(longer)
            and 100 * freq[longer] >= criteria.nested_percent * freq[longer[start:end]]
        }
        n_words, scored = (
            sum(count for phrase, count in freq.items() if len(phrase) == 1),
            [],
        )
        for phrase in candidates - nested:
            splits = (
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            )
            score, _, left_count, right_count = min(
                (2_000_000 * freq[phrase] // (a + b), k, a, b) for k, a, b in splits
            )
            scored.append(
                (
                    b" ".join(phrase).decode(),
                    freq[phrase],
                    left_count,
                    right_count,
                    n_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored[: criteria.top], 1)
        ]
    return results


def make_collocation_corpus(seed: int) -> list[tuple]:
    """Generate documents containing full and partial collocations of two to six words."""
    rng = random.Random(seed)
    phrases = [
        [f"w{rng.randrange(150)}" for _ in range(rng.randint(2, 6))] for _ in range(60)
    ]

    def make_sentence() -> str:
        phrase = rng.choice(phrases)[rng.random() < 0.2 :][
            : rng.choice([2, 3, 6, 6, 6, 6])
        ]
        return f"{generate_text(rng, 4, 40)} {' '.join(phrase)} {generate_text(rng, 3, 40)}{rng.choice('.,;:!? ')}"

    return [
        (
            n,
            " ".join(make_sentence() for _ in range(12)),
            rng.choice(["en", "en", "de", None]),
        )
        for n in range(250)
    ]


@pytest.mark.parametrize(
    "criteria",
    [
        CollocationCriteria(top=12, min_count=4),
        CollocationCriteria(top=45, min_count=3, max_words=5, nested_percent=60),
    ],
)
def test_collocations_match_reference(spark, criteria):
    rows = make_collocation_corpus(criteria.top)
    assert_same_rows(
        mine_collocations(table(spark, rows), criteria),
        reference_collocations(rows, criteria),
    )


def test_edge_cases_with_saturated_bloom_filter(spark, tiny_pieces):
    rng = random.Random(4)
    criteria = CollocationCriteria(top=40, min_count=3)
    rows = [
        (*row, rng.choice(["en", "en", "", "und", None]))
        for row in make_edge_case_corpus()
    ]
    rows += [(1, "Ünï Code\tX.ünï code\x0bx 😀 ￿,￿ 😀", "tied")] * 3 + [
        (2, "too rare", "rare")
    ]
    with configured(spark, {BLOOM_FILTER_BYTES.key: 64}):
        actual = mine_collocations(with_clashing_columns(table(spark, rows)), criteria)
    assert_same_rows(actual, reference_collocations(rows, criteria))


def test_bounds_prune_most_phrases_but_expand_ties(spark, monkeypatch):
    # "x y" and "p q r s" both reach the maximum score, so the higher count must break the tie.
    rows = [
        (1, "x y. " * 5 + "p q r s. " * 6, "en"),
        (2, generate_text(random.Random(1), 20_000, 40), "en"),
    ]
    original_combine = collocations._combine
    expanded = []
    criteria = CollocationCriteria(top=1, min_count=5)

    def spy_combine(known, extensions, frontier):
        expanded.extend(row.phrase for row in frontier.collect())
        return original_combine(known, extensions, frontier)

    monkeypatch.setattr(collocations, "_combine", spy_combine)
    assert [
        row.phrase for row in mine_collocations(table(spark, rows), criteria).collect()
    ] == ["p q r s"]
    assert sorted(expanded) == ["p q", "p q r", "q r", "q r s", "r s", "x y"]


def test_udfs_unpickle_without_package_installed(spark, tmp_path, monkeypatch):
    def spy_map_in_arrow(df, func, schema):
        captured_udfs.append(func)
        return original_map_in_arrow(df, func, schema)

    docs = table(spark, [(1, "a b c. " * 30)])
    captured_udfs = []
    original_map_in_arrow = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    mine_collocations(docs, CollocationCriteria(max_words=3))
    unpickle_cmd = [
        sys.executable,
        "-E",
        "-c",
        "import pickle, sys; assert pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        unpickle_cmd, input=cloudpickle.dumps(captured_udfs), cwd=tmp_path, check=True
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [2**62 - 1, 2**62, 2**62]
    assert (
        spark.range(1).select(dice_coefficient(*map(F.lit, counts))).first()[0]
        == 999_999
    )


def test_collocations_job_matches_sql(spark, sample):
    assert_same_rows(
        jobs.collocations(spark, sample.folder), sample.sql(jobs_sql.TOP_COLLOCATIONS)
    )


def test_tables_without_words(spark):
    assert mine_collocations(table(spark, [])).collect() == []
    assert mine_collocations(table(spark, [(1, None), (2, " .\n")])).collect() == []
