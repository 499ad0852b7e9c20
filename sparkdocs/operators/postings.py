"""Postings: the inverted index that every text operator joins against, with one row per document and term."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions import scoring
from sparkdocs.functions.options import explode_doc_scopes
from sparkdocs.functions.text import term_counts, terms
from sparkdocs.plans.balance import ensure_parallelism
from sparkdocs.plans.membership import bloom_prefilter_compact
from sparkdocs.plans.scratch import materialize
from sparkdocs.settings import PRUNE_ABOVE_POSTINGS

# No analyzer emits the empty term, so it is added to every document as a sentinel. Its postings cover
# the whole collection, which provides the corpus statistics and serves match-all queries.
MATCH_ALL_TERM = ""

_SCOPE_COLUMNS = ("index_name", "doc_type")


class Corpus(NamedTuple):
    """The count and mean length of the documents with at least one term."""

    doc_count: int
    mean_length: float


@dataclass(frozen=True)
class Postings:
    """Materialized postings and their statistics.

    ``rows`` has the ``key`` columns, ``index_name``, ``doc_type`` and ``term``. Scored postings also
    have ``tf`` and ``dl``, and a matching term adds its BM25 weight to a hit's score; otherwise it adds
    the weight assigned by the query. ``doc_freqs`` has ``term`` and ``doc_freq``.
    """

    rows: DataFrame
    doc_freqs: DataFrame
    key: tuple[str, ...]

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str] = ("doc_no",)) -> "Postings":
        """Create postings from materialized ``rows``, such as those saved by an earlier run."""
        return cls(rows, compute_doc_frequencies(rows), tuple(key))

    @cached_property
    def scored(self) -> bool:
        return "dl" in self.rows.columns

    @cached_property
    def are_many(self) -> bool:
        """Whether there are enough rows to justify the overhead of prefiltering before a join."""
        return self.rows.count() > PRUNE_ABOVE_POSTINGS.of(self.rows.sparkSession)

    @property
    def lengths(self) -> DataFrame:
        """The key and length (``dl``) of every document, including those without terms."""
        return self.rows.where(F.col("term") == MATCH_ALL_TERM).select(*self.key, "dl")

    @cached_property
    def corpus(self) -> Corpus:
        doc_count, term_count = (
            self.lengths.where("dl > 0").agg(F.count("*"), F.sum("dl")).first()
        )
        return Corpus(doc_count, term_count / doc_count if doc_count else 1.0)

    @cached_property
    def term_weight(self) -> Column:
        """The query-side factor of a term's score, computed from ``term`` and ``doc_freq``."""
        if not self.scored:
            return F.lit(1.0)
        return _neutralize_match_all(
            scoring.idf(F.col("doc_freq"), self.corpus.doc_count)
        )

    @cached_property
    def impact(self) -> Column:
        """The document-side factor of a term's score, computed from the columns of ``rows``."""
        if not self.scored:
            return F.lit(1.0)
        return _neutralize_match_all(
            scoring.tf_saturation(F.col("tf"), F.col("dl"), self.corpus.mean_length)
        )

    @cached_property
    def offered(self) -> DataFrame:
        """``rows`` with their ``impact``, exploded to one row per ``scope`` in which a query can match them."""
        return self.offer(self.rows)

    def offer(self, subset: DataFrame) -> DataFrame:
        """Add ``impact`` and explode by ``scope`` as in :attr:`offered`, for a subset of ``rows``."""
        return subset.select("*", self.impact.alias("impact"), explode_doc_scopes())

    @property
    def max_impact(self) -> float:
        return scoring.K1 + 1 if self.scored else 1.0

    def narrowed_to(self, searches: DataFrame) -> "Postings":
        """Prefilter the postings to the terms in ``searches`` in one scan. A few false positives may remain."""
        return Postings.of(
            materialize(_prefilter_by_search_terms(searches, self.rows)), self.key
        )


def count_terms(docs: DataFrame, columns: Sequence[str], analyzed: Column) -> DataFrame:
    """Return ``columns``, ``term``, ``tf`` and ``dl`` for each distinct term in each document."""
    return ensure_parallelism(docs).select(*columns, F.inline(term_counts(analyzed)))


def build_postings(
    docs: DataFrame,
    searches: DataFrame | None = None,
    key: Sequence[str] = ("doc_no",),
    analyzed: Column | None = None,
    scored: bool = True,
) -> Postings:
    """Analyze the documents once and materialize their postings.

    If ``searches`` is given, a Bloom filter keeps all postings for the terms in their ``terms`` arrays
    and for a few false positives, without a shuffle. Statistics still cover the full texts.
    ``key`` identifies a document and is included in each hit; it may contain extra non-null
    columns that are functionally dependent on the document. ``analyzed`` defaults to the standard
    terms of ``text``. Documents without ``index_name`` or ``doc_type`` are matched by unscoped searches.
    """
    rows = build_posting_rows(docs, key, analyzed, scored)
    return Postings.of(
        materialize(
            rows if searches is None else _prefilter_by_search_terms(searches, rows)
        ),
        key,
    )


def build_posting_rows(
    docs: DataFrame,
    key: Sequence[str] = ("doc_no",),
    analyzed: Column | None = None,
    scored: bool = True,
) -> DataFrame:
    """Return all rows that :func:`build_postings` would materialize, so they can be saved elsewhere."""
    docs = docs.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in _SCOPE_COLUMNS
            if name not in docs.columns
        }
    )
    columns = list(dict.fromkeys([*key, *_SCOPE_COLUMNS]))
    terms_with_sentinel = F.array_append(
        terms("text") if analyzed is None else analyzed, MATCH_ALL_TERM
    )
    if scored:
        return count_terms(docs, columns, terms_with_sentinel).withColumn(
            "dl", F.col("dl") - 1
        )
    return ensure_parallelism(docs).select(
        *columns, F.explode(F.array_distinct(terms_with_sentinel)).alias("term")
    )


def compute_doc_frequencies(postings: DataFrame) -> DataFrame:
    """Return the document frequency (``doc_freq``) of each ``term``."""
    return postings.groupBy("term").agg(F.count("*").alias("doc_freq"))


def _prefilter_by_search_terms(searches: DataFrame, rows: DataFrame) -> DataFrame:
    search_terms = (
        F.array_append("terms", MATCH_ALL_TERM)
        if "dl" in rows.columns
        else F.col("terms")
    )
    return bloom_prefilter_compact(
        rows, searches.select(F.explode(search_terms).alias("term")), ["term"]
    )


def _neutralize_match_all(factor: Column) -> Column:
    return F.when(F.col("term") == MATCH_ALL_TERM, 1.0).otherwise(factor)
