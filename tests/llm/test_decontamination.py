"""Test recall of injected benchmark leaks, and check verbatim leaks against a brute-force search."""

import itertools
import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkdocs.llm import decontamination, jobs
from sparkdocs.llm.decontamination import Search, lcs_length, drop_leaks, find_leaks
from sparkdocs.llm.latent_space import (
    EMPTY_SLOT,
    STRIDE,
    Terms,
    fit_space,
    compute_tfidf_norms,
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

ITEMS_SCHEMA = "item_id long, text string"


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_lcs_length_matches_dynamic_programming(terms, other_terms):
    curr_row = [0] * (len(other_terms) + 1)
    for term in terms:
        prev_row, curr_row = curr_row, [0]
        for position, other in enumerate(other_terms):
            curr_row.append(
                max(
                    prev_row[position] + (term == other),
                    prev_row[position + 1],
                    curr_row[-1],
                )
            )
    assert lcs_length(terms, other_terms) == curr_row[-1]


def test_tokenization_ignores_case_and_punctuation():
    terms = Terms.of(pa.array(["“Été”, dit-il … 漢字。", "été dit il 漢字"]))
    assert terms.of_text(0).tolist() == terms.of_text(1).tolist()


def test_latent_space_retains_nearly_as_much_energy_as_exact_svd(spark):
    passages = np.minimum(np.random.default_rng(1).zipf(1.3, (300, 64)), 500).astype(
        np.int32
    )
    idf = np.append(np.log(np.arange(EMPTY_SLOT) + 2), 0).astype(np.float32)
    matrix = (
        np.array([np.bincount(passage, minlength=501) for passage in passages])
        * idf[:501]
    )
    assert compute_tfidf_norms(passages, idf) == pytest.approx(
        np.linalg.norm(matrix, axis=1), rel=1e-5
    )
    svd_energy = np.square(
        np.linalg.svd(
            matrix / compute_tfidf_norms(passages, idf)[:, None], compute_uv=False
        )[:20]
    ).sum()
    space = fit_space(passages, spark.createDataFrame([], "slots binary"), idf, rank=20)
    retained_energy = np.square(
        space.project(passages) / compute_tfidf_norms(passages, idf)[:, None]
    ).sum()
    assert retained_energy == pytest.approx(svd_energy, rel=0.01)


def test_recall_with_rank_much_smaller_than_benchmark(spark):
    rng = random.Random(9)
    items = [
        generate_text(rng, rng.choice([14, 25, 40, 60, 150]), 10**6) for _ in range(300)
    ]
    rows = []
    for item_id, item in enumerate(items):
        words = apply_random_edits(rng, item, len(item.split()) // 7).split()
        paraphrase = " ".join([*words[3:], generate_text(rng, 2), *words[:3]])
        for kind, injected in enumerate(
            [item.upper().replace(" ", ", "), paraphrase, ""]
        ):
            prefix, suffix = (
                generate_text(rng, rng.randrange(90), 10**6) for _ in range(2)
            )
            rows.append((3 * item_id + kind, f"{prefix} {injected} {suffix}"))
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    leaks = find_leaks(
        table(spark, rows), benchmark, Search(rank=64, batch_bytes=100_000)
    )
    detected = {
        (doc_id, leak.item_id)
        for doc_id, doc_leaks in leaks.collect()
        for leak in doc_leaks
    }
    copies, paraphrases = (
        {(3 * item_id + kind, item_id) for item_id in range(len(items))}
        for kind in (0, 1)
    )
    assert copies <= detected <= copies | paraphrases
    assert len(detected & paraphrases) >= 0.9 * len(paraphrases)


def test_paraphrase_recall_against_brute_force_lcs(spark, record_property):
    rng = random.Random(2)
    edit_percents = (20, 30, 40)
    items = [
        generate_text(rng, rng.choice([20, 30, 40, 60]), 10**6).split()
        for _ in range(200)
    ]
    rows = []
    for (item_id, item), percent in itertools.product(enumerate(items), edit_percents):
        injected = apply_random_edits(rng, " ".join(item), percent * len(item) // 100)
        prefix, suffix = (
            generate_text(rng, rng.randrange(90), 10**6) for _ in range(2)
        )
        rows.append((100 * item_id + percent, f"{prefix} {injected} {suffix}"))
    search = Search(copy_overlap=0.6)
    expected = {
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in itertools.product(rows, enumerate(items))
        if lcs_length(item, text.split()) / len(item) >= search.copy_overlap
    }
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    leaks = find_leaks(table(spark, rows), benchmark, search).collect()
    detected = {
        (doc_id, leak.item_id) for doc_id, doc_leaks in leaks for leak in doc_leaks
    }
    assert detected <= expected
    for percent in edit_percents:
        relevant = {pair for pair in expected if pair[0] % 100 == percent}
        record_property(
            f"found at {percent}%", f"{len(detected & relevant)} of {len(relevant)}"
        )
        assert len(detected & relevant) >= 0.9 * len(relevant) >= 0.9 * len(items)


def test_multi_megabyte_benchmark_uses_one_scan_and_maintains_recall(
    spark, monkeypatch, record_property
):
    rng = random.Random(3)
    edit_percents = (0, 20, 30, 40)
    items = [
        generate_text(rng, rng.choice([20, 30, 40, 60]), 10**6) for _ in range(16_000)
    ]
    assert sum(map(len, items)) > 10 * 2**18
    rows = []
    for item_id, percent in enumerate(edit_percents * 200):
        injected = apply_random_edits(
            rng, items[item_id], percent * len(items[item_id].split()) // 100
        )
        prefix, suffix = (
            generate_text(rng, rng.randrange(90), 10**6) for _ in range(2)
        )
        rows.append((item_id, f"{prefix} {injected} {suffix}"))
    spy_search_batch = Mock(wraps=decontamination._search_batch)
    monkeypatch.setattr(decontamination, "_search_batch", spy_search_batch)
    leaks = find_leaks(
        table(spark, rows), spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    ).collect()
    assert spy_search_batch.call_count == 1
    assert all(
        leak.item_id == doc_id for doc_id, doc_leaks in leaks for leak in doc_leaks
    )
    n_detected = Counter(
        edit_percents[doc_id % len(edit_percents)]
        for doc_id, doc_leaks in leaks
        if doc_leaks
    )
    record_property("found of 200", dict(n_detected))
    assert n_detected[0] == 200 and min(n_detected[20], n_detected[30]) >= 180


def test_drops_partial_match_only_with_answer_and_keeps_edge_case_rows(
    spark, tiny_pieces
):
    # Synthetic question.
    question = (
        "Which small harbour town first built a lighthouse entirely from blue glass"
    )
    items = [(1, question, "Port Quill")] * 2 + [
        (2, None, None),
        (3, "two", None),
        (None, "", ""),
    ]
    benchmark = spark.createDataFrame(items, f"{ITEMS_SCHEMA}, answer string")
    paraphrase = "The harbour town that built a lighthouse of blue glass is"
    clean = [*make_edge_case_corpus(), (990, f"{paraphrase} unknown")]
    contaminated = [
        (991, f"{paraphrase} Port Quill"),
        (None, "word " * 30_000 + question),
        (901, question),
        (901, question),
    ]
    actual = drop_leaks(
        with_clashing_columns(table(spark, contaminated + clean)), benchmark
    )
    assert_same_rows(actual, [(*row, None, None, *CLASHING_COLUMNS) for row in clean])


def test_flags_long_quotation_from_item(spark):
    rng = random.Random(10)
    item = generate_text(rng, 120, 10**6).split()
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(rng, 50, 10**6),
                    *item[10 : 10 + n],
                    generate_text(rng, 50, 10**6),
                ]
            ),
        )
        for n in (8, 30)
    ]
    rows += [(100 + n, generate_text(rng, 300, 10**6)) for n in range(100)]
    leaks = find_leaks(
        table(spark, rows), spark.createDataFrame([(1, " ".join(item))], ITEMS_SCHEMA)
    )
    assert [doc_id for doc_id, doc_leaks in leaks.collect() if doc_leaks] == [30]


def test_detects_quotations_at_every_item_and_passage_offset(spark):
    rng = random.Random(11)
    # Synthetic one-chunk and two-chunk items that share no terms with each other or with the surrounding text.
    items = [
        [f"item{item_id}term{i}" for i in range(n_terms)]
        for item_id, n_terms in enumerate((59, 70))
    ]
    rows, expected = [], []
    for (item_id, item), length, offset in itertools.product(
        enumerate(items), range(12, 21), range(STRIDE)
    ):
        for start in range(len(item) - length + 1):
            prefix = generate_text(rng, offset, 10**6)
            suffix = generate_text(rng, rng.choice([0, 30]), 10**6)
            expected.append((len(rows), [item_id] if length >= 13 else []))
            rows.append(
                (len(rows), " ".join([prefix, *item[start : start + length], suffix]))
            )
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    assert_same_rows(
        find_leaks(table(spark, rows), benchmark).select("doc_id", "leaks.item_id"),
        expected,
    )


def test_detects_short_items_surrounded_by_repeated_words(spark):
    rng = random.Random(12)
    items = [generate_text(rng, n_terms, 10**6) for n_terms in range(5, 17)]
    rows, expected = [], []
    # Pad each item on both sides by repeating one rare synthetic word.
    for (item_id, item), offset in itertools.product(enumerate(items), range(STRIDE)):
        padding = f"junk{len(rows)} "
        expected.append((len(rows), [item_id, len(items) + item_id], [1.0, 1.0]))
        rows.append(
            (len(rows), f"{padding * (2 * STRIDE + offset)}{item} {padding * 40}")
        )
    leaks = find_leaks(
        table(spark, rows),
        spark.createDataFrame(list(enumerate(items * 2)), ITEMS_SCHEMA),
    )
    assert_same_rows(leaks.select("doc_id", "leaks.item_id", "leaks.overlap"), expected)


def test_detects_very_short_items_and_items_without_spaces(spark):
    # Synthetic questions.
    items = [
        "Who wrote Finnegans Wake?",
        "长江是中国最长的河流吗？",
        "Paris",
        "สวัสดีชาวโลก",
    ]
    cases = {
        "Who wrote Finnegans Wake?": [0],
        "Nobody knew who wrote FINNEGANS wake, at first": [0],
        "Who really wrote Finnegans Wake?": [],
        "老师问：长江是中国最长的河流吗，同学们": [1],
        "黄河不是中国的首都": [],
        "Paris.": [2],
        "A week in Paris": [],
        "เขาพูดว่าสวัสดีชาวโลกครับ": [3],
    }
    leaks = find_leaks(
        table(spark, list(enumerate(cases))),
        spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA),
    )
    assert_same_rows(
        leaks.select("doc_id", "leaks.item_id"), list(enumerate(cases.values()))
    )


def test_benchmark_leaks_job_matches_reference(spark, sample):
    def normalize_text(text: str) -> str:
        return " {} ".format(" ".join(re.findall(r"[^\W_]+", text.lower())))

    items = [normalize_text(row["text"]) for row in sample.rows("benchmark")]
    expected = [
        (row["doc_id"], any(map(normalize_text(row["text"]).__contains__, items)))
        for row in sample.rows("documents")
    ]
    assert_same_rows(
        jobs.benchmark_leaks(spark, sample.folder).select("doc_id", "contaminated"),
        expected,
    )


def test_empty_tables(spark):
    assert_same_rows(
        find_leaks(
            table(spark, [(1, "some words")]), spark.createDataFrame([], ITEMS_SCHEMA)
        ),
        [(1, [])],
    )
    assert (
        find_leaks(
            table(spark, []), spark.createDataFrame([(1, "a b c d e f")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.parametrize("held_cells", [2**25, 500])
def test_latent_space_is_fitted_on_all_passages_of_large_corpus(
    spark, monkeypatch, held_cells
):
    def spy_fit_space(focus, background, idf, rank):
        fitted.append((focus, fit_space(focus, background, idf, rank)))
        return fitted[-1][1]

    def compute_gram_matrix(passages: np.ndarray) -> np.ndarray:
        vectors = (passages[:, :, None] == used_slots).sum(axis=1) * space.idf[
            used_slots
        ]
        vectors /= compute_tfidf_norms(passages, space.idf)[:, None]
        return vectors.T @ vectors / len(passages)

    rng = random.Random(13)
    words = [f"word{i}" for i in range(40)]
    fitted = []
    texts = [" ".join(rng.choices(words, range(1, 41), k=8)) for _ in range(12_000)]
    items = [
        (item_id, " ".join(words[5 * item_id : 5 * item_id + 10]))
        for item_id in range(5)
    ]
    monkeypatch.setattr(decontamination, "fit_space", spy_fit_space)
    monkeypatch.setattr("sparkdocs.llm.latent_space._HELD_CELLS", held_cells)
    find_leaks(
        table(spark, list(enumerate(texts))),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        Search(rank=15),
    )
    ((focus, space),) = fitted
    used_slots = np.setdiff1d(focus, [EMPTY_SLOT])
    strides = Terms.of(pa.array(texts)).strides()[0]
    exact_basis = np.linalg.eigh(
        compute_gram_matrix(focus) + compute_gram_matrix(strides[::2])
    )[1][:, -15:]
    assert space.vectors[:-1] @ space.vectors[:-1].T == pytest.approx(
        exact_basis @ exact_basis.T, abs=1e-3
    )
