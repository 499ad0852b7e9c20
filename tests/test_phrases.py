"""Shuffle behavior of the n-gram language model."""

from sparkdocs.operators import phrases
from tests.support import assert_same_rows, get_query_plan


def test_bigrams_are_aggregated_before_shuffle(spark, as_if_huge, monkeypatch):
    texts = spark.createDataFrame(
        [(["red", "fox", "ran"],), (["a", "red", "fox"],)], ["words"]
    )
    candidates = spark.createDataFrame([("red",), ("fox",)], ["word"])
    monkeypatch.setattr(phrases, "materialize", lambda df: df)
    bigram_counts = phrases._count_bigrams(texts, candidates)
    assert get_query_plan(bigram_counts).count("hashpartitioning") == 1
    assert_same_rows(bigram_counts, [("red", "fox", 2)])
