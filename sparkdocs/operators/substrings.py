"""Substring search for text written without spaces, where a term can match anywhere within a run of letters.

An analyzer cannot segment such text into words, so postings are built for exactly the query terms, and the usual
operators rank and count on those. The shortest terms, which are the most frequent, are counted per document with
an Aho-Corasick automaton (Aho and Corasick, 1975), up to the broadcast size limit.

The remaining terms use a byte prefix as their join key. Each position in a run emits one key per prefix length in
use, and a join verifies the full term. UTF-8 is self-synchronizing, so a byte match is also a character match.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.options import DEFAULT_PAGE_SIZE, first_page_bounds
from sparkdocs.functions.text import term_counts, terms
from sparkdocs.operators.counts import count_hits
from sparkdocs.operators.postings import MATCH_ALL_TERM, Postings
from sparkdocs.operators.search import search_postings
from sparkdocs.plans.balance import find_broadcast_cutoff, ensure_parallelism
from sparkdocs.plans.membership import join_wanted
from sparkdocs.plans.scratch import materialize

# Four Chinese characters in UTF-8. Few terms share a prefix this long.
_KEY_BYTES = 12

_DOCUMENT_COLUMNS = ("doc_no", "index_name", "doc_type")


def search_substrings(
    docs: DataFrame,
    searches: DataFrame,
    keys: Sequence[str],
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return ``keys``, ``hit_rank``, ``doc_no``, ``score`` and ``total`` for the top ``size`` hits of each search.

    See :func:`~sparkdocs.operators.matching.plan_searches` for the schema of ``searches``.
    """
    postings = build_substring_postings(docs, searches)
    pages = search_postings(
        postings, searches.select("*", *first_page_bounds(size)), keys
    )
    return pages.join(
        count_hits(postings, searches, keys).drop("total_kept"), list(keys)
    )


def build_substring_postings(docs: DataFrame, searches: DataFrame) -> Postings:
    """Build postings by matching the searches' ``terms`` as substrings of the standard terms of each ``text``.

    ``tf`` includes overlapping occurrences, and ``dl`` is the number of letters and digits in the text.
    """
    query_terms = searches.select(
        F.explode(F.array_append("terms", MATCH_ALL_TERM)).alias("term")
    ).distinct()
    keyed_terms = materialize(
        query_terms.withColumn(
            "key", F.substring(F.col("term").cast("binary"), 1, _KEY_BYTES)
        )
    )
    cutoff = find_broadcast_cutoff(keyed_terms, ["term"], F.length("key"))
    is_short = F.lit(True) if cutoff is None else F.length("key") < max(cutoff, 1)
    tokenized = ensure_parallelism(docs).select(
        *_DOCUMENT_COLUMNS, terms("text").alias("runs")
    )
    texts = tokenized.withColumn("dl", F.length(F.array_join("runs", "")))
    postings = _match_by_automaton(
        texts, keyed_terms.where(is_short).select("term").toArrow()["term"].to_pylist()
    )
    return Postings.of(
        materialize(
            postings
            if cutoff is None
            else postings.union(_match_by_join(texts, keyed_terms.where(~is_short)))
        )
    )


def _match_by_automaton(texts: DataFrame, query_terms: list[str]) -> DataFrame:
    """Build postings without a shuffle, for a term list that fits in each task's memory."""
    match_all_terms = [term for term in query_terms if term == MATCH_ALL_TERM]

    @F.arrow_udf("array<struct<term:string,tf:long>>")
    def count_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in query_terms:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for batch in batches:
            matched_terms, term_freqs, offsets = [], [], [0]
            for text in batch.to_pylist():
                counts = Counter(
                    map(itemgetter(1), automaton.iter(text) if len(automaton) else ())
                )
                counts.update(match_all_terms)
                matched_terms += counts
                term_freqs += counts.values()
                offsets.append(len(matched_terms))
            columns = [
                pa.array(matched_terms, pa.string()),
                pa.array(term_freqs, pa.int64()),
            ]
            yield pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(columns, ["term", "tf"])
            )

    postings = texts.select(
        *_DOCUMENT_COLUMNS, "dl", F.inline(count_words(F.array_join("runs", " ")))
    )
    return postings.select(*_DOCUMENT_COLUMNS, "term", "dl", "tf")


def _match_by_join(texts: DataFrame, keyed_terms: DataFrame) -> DataFrame:
    """Build postings for any number of non-empty terms by joining on their byte prefixes."""
    key_lengths, max_term_bytes = keyed_terms.agg(
        F.collect_set(F.length("key")), F.max(F.octet_length("term"))
    ).first()
    candidates = (
        texts.select(
            *_DOCUMENT_COLUMNS, "dl", F.explode(term_counts("runs")).alias("counted")
        )
        .select(
            *_DOCUMENT_COLUMNS,
            "dl",
            "counted.tf",
            F.col("counted.term").cast("binary").alias("run"),
        )
        .withColumn("width", F.explode(F.lit(key_lengths).cast("array<int>")))
        .where("width <= length(run)")
        .withColumn("start", F.expr("explode(sequence(1, length(run) - width + 1))"))
        .withColumn("key", F.expr("substring(run, start, width)"))
        .withColumn(
            "ahead",
            F.expr(
                f"IF(width < {_KEY_BYTES}, NULL, substring(run, start, {max_term_bytes or 0}))"
            ),
        )
        .drop("run", "start", "width")
    )
    matches = join_wanted(candidates, keyed_terms, ["key"]).where(
        "ahead IS NULL OR startswith(ahead, CAST(term AS BINARY))"
    )
    return matches.groupBy(*_DOCUMENT_COLUMNS, "term", "dl").agg(
        F.sum("tf").alias("tf")
    )
