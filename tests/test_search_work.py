"""Batch searches avoid redundant work on common terms and still return exact results. All texts are synthetic."""

import random

import pytest

from sparkdocs.operators import matching, postings
from tests.support import Tables


def test_most_frequent_term_is_shared_even_if_all_terms_are_common(spark, as_if_huge):
    docs = spark.range(1_000).selectExpr(
        "id AS doc_no", "'the topic' || id % 20 AS text"
    )
    searches = spark.range(20).selectExpr(
        "id", "array('the', 'topic' || id) AS terms", "false AS require_all"
    )
    search_plan = matching.plan_searches(
        postings.build_postings(docs), searches, share_common=True
    )
    assert search_plan.probes.where("leads AND term = 'the'").count() == 1
