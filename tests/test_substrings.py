"""Substring postings, checked against plain Python. All texts are synthetic."""

import random

import pytest

from sparkdocs.operators import substrings
from sparkdocs.plans.scratch import materialize
from sparkdocs.session import configured
from sparkdocs.settings import BROADCAST_BYTES
from tests.support import assert_same_rows, get_query_plan


@pytest.mark.parametrize(
    "room, is_shuffled", [(0, True), (1_000, True), (10**6, False)]
)
def test_counting_shuffles_only_when_terms_exceed_broadcast_limit(
    spark, monkeypatch, room, is_shuffled
):
    rng, plans = random.Random(6), []
    texts = [
        "".join(rng.choices("a北 ", [3, 6, 1], k=rng.randrange(40))) for _ in range(60)
    ]
    terms = [
        "a",
        "aa",
        "北",
        "a北",
        "北北",
        "北a北",
        "北北北北",
        "北北北北a",
        "北北北北北",
    ]
    rows = [(doc_no, "main", "note", text) for doc_no, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_no", "index_name", "doc_type", "text"])
    monkeypatch.setattr(
        substrings,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    with configured(spark, {BROADCAST_BYTES.key: room}):
        postings = substrings.build_substring_postings(
            docs, spark.createDataFrame([(terms,)], ["terms"])
        ).rows
    expected = []
    for doc_no, text in enumerate(texts):
        counts = {"": 1} | {
            term: sum(text.startswith(term, offset) for offset in range(len(text)))
            for term in terms
        }
        expected += [
            (doc_no, term, tf, len(text.replace(" ", "")))
            for term, tf in counts.items()
            if tf
        ]
    assert_same_rows(postings.select("doc_no", "term", "tf", "dl"), expected)
    assert ("hashpartitioning" in plans[-1]) == is_shuffled
