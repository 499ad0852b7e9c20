"""Term matching with a per-search field and analyzer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.columns import evaluate_once
from sparkdocs.functions.options import ALL, is_and_operator
from sparkdocs.functions.text import ANALYZERS, prefix_terms
from sparkdocs.operators.filters import TEXT_FIELDS
from sparkdocs.operators.matching import match
from sparkdocs.operators.postings import build_postings


def match_in_fields(docs: DataFrame, saved_searches: DataFrame) -> DataFrame:
    """Return ``saved_id``, ``doc_no`` and ``matched_terms`` for each matching search-document pair.

    ``field_name`` is a text field, or null or ``_all`` for all text fields. An unknown ``analyzer``
    falls back to the standard one. Terms are prefixed with their analyzer and field so that all
    searches share one join. Only the combinations used by at least one search are analysed.
    """
    requests = saved_searches.withColumns(
        {
            "analyzer": F.when(
                F.col("analyzer").isin(*ANALYZERS), F.col("analyzer")
            ).otherwise("standard"),
            "field_name": F.coalesce("field_name", F.lit(ALL)),
        }
    ).where(F.col("field_name").isin(ALL, *TEXT_FIELDS))
    query_terms = F.coalesce(
        *[
            F.when(F.col("analyzer") == name, analyzer("q"))
            for name, analyzer in ANALYZERS.items()
        ]
    )
    searches = requests.select(
        "saved_id",
        prefix_terms(query_terms, F.concat_ws(":", "analyzer", "field_name")).alias(
            "terms"
        ),
        is_and_operator("default_op").alias("require_all"),
    )
    # Safe to collect: there are only twelve combinations of analyzer and field.
    field_views = [
        tuple(row)
        for row in requests.select("analyzer", "field_name").distinct().collect()
    ]
    hits = match(
        build_postings(
            docs, searches, analyzed=_analyze_field_views(field_views), scored=False
        ),
        searches,
    )
    return hits.select(
        "saved_id", "doc_no", F.col("matched").cast("int").alias("matched_terms")
    )


def _analyze_field_views(field_views: list[tuple[str, str]]) -> Column:
    """Return a document's prefixed terms for each (analyzer, field), running an analyzer at most once per field."""
    prefixes = {}
    for analyzer, field_name in field_views:
        for field in TEXT_FIELDS if field_name == ALL else [field_name]:
            prefixes.setdefault((analyzer, field), []).append(
                F.lit(f"{analyzer}:{field_name}")
            )

    def build_prefixed_terms(analyzer: str, field: str) -> Column:
        field_terms = F.array_distinct(ANALYZERS[analyzer](field))
        return evaluate_once(
            field_terms,
            lambda terms: F.concat(
                *[prefix_terms(terms, prefix) for prefix in prefixes[analyzer, field]]
            ),
        )

    return F.concat(
        F.array().cast("array<string>"),
        *[build_prefixed_terms(*key) for key in sorted(prefixes)],
    )
