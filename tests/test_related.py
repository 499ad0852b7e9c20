"""Related-document search is exact and does not materialize document pairs. All texts are synthetic."""

import random

from sparkdocs import settings
from sparkdocs.operators import related
from sparkdocs.plans.scratch import materialize
from sparkdocs.session import configured
from tests.support import Tables
from tests.test_estimates import check_related


def test_common_terms_do_not_materialize_document_pairs(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"word{rank}" for rank in range(400)]
    materialized = []
    texts = [
        rng.choices(vocabulary, [1 / (rank + 1) for rank in range(400)], k=3 + n % 12)
        for n in range(600)
    ]
    docs = [
        {"doc_no": (i - 300) * 2**40, "text": " ".join(text)}
        for i, text in enumerate(texts)
    ]
    monkeypatch.setattr(
        related,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    with configured(spark, {settings.MAX_GROUP_ROWS.key: 100}):
        check_related(spark, Tables.write(tmp_path, stored_docs=docs), 1.0)
    assert max(df.count() for df in materialized) <= sum(
        len(set(text)) for text in texts
    )
