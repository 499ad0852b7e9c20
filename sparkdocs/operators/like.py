"""More like this: find similar documents using the top tf-idf terms of an example document."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.columns import evaluate_once, content_key, null_as_false
from sparkdocs.functions.options import (
    DEFAULT_PAGE_SIZE,
    parse_name_list,
    non_negative_or_default,
    page_bounds,
)
from sparkdocs.functions.scoring import SCORE_DECIMALS, score_desc, tf_idf
from sparkdocs.functions.text import term_counts, terms
from sparkdocs.operators.lookup import find_documents
from sparkdocs.operators.matching import (
    Queries,
    find_hits,
    filter_leading_postings,
    build_term_struct,
    deduplicate_queries,
)
from sparkdocs.operators.paging import paginate
from sparkdocs.operators.postings import Postings
from sparkdocs.operators.top_hits import merge_pages, query_leaders
from sparkdocs.plans.balance import join_skewed, ensure_parallelism
from sparkdocs.plans.membership import bloom_prefilter_compact
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.schemas import ADDRESS_COLUMNS

DEFAULT_MIN_MATCH_RATIO = 0.3

_DOCUMENT_COLUMNS = ("doc_no", "index_name", "doc_type")


def required_term_count(
    num_terms: Column, min_match_ratio: Column | float = DEFAULT_MIN_MATCH_RATIO
) -> Column:
    """Return how many terms a hit must match: ``num_terms * min_match_ratio`` rounded up, and at least one."""
    # The epsilon stops floating-point error from pushing a product such as 0.28 * 25 just above an integer.
    return F.greatest(F.ceil(num_terms * min_match_ratio - 1e-9), F.lit(1)).cast("int")


def more_like(
    docs: DataFrame, requests: DataFrame, among: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return a page of hits for each row of ``like_requests``, and the requests whose example is missing.

    The example's terms are filtered by the request's bounds and stop words, then weighted by tf-idf. A hit
    is any other document that matches enough of the top terms; its score is the sum of their weights.
    ``among`` is an additional filter on hits and does not affect the weights.
    """
    request_keys, examples = _read_examples(docs, requests)
    # Fetch one extra hit because the example usually matches its own query.
    top_hits, limit = query_leaders(
        *_plan_queries(docs, examples.withColumn("depth", F.col("depth") + 1), among)
    )
    similar_docs = top_hits.where("doc_no != example_no").withColumn(
        "depth", F.col("depth") - 1
    )
    return _fan_out_to_requests(
        request_keys, merge_pages(similar_docs, ["request"], ["doc_no"], limit)
    ), _find_missing_examples(request_keys, examples)


def scroll_more_like_this(
    docs: DataFrame, requests: DataFrame, among: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`more_like`, but return all hits from one snapshot, with a ``page_no`` per ``search_size`` hits."""
    request_keys, examples = _read_examples(docs, requests)
    postings, queries = _plan_queries(docs, examples, among)
    hits = queries.per_search(
        _find_all_hits(postings, queries).select("query", "doc_no", "score")
    )
    page_size = F.coalesce(
        F.nullifzero(F.col("depth") - F.col("skip")), F.lit(DEFAULT_PAGE_SIZE)
    ).alias("size")
    similar_docs = materialize(
        hits.where("doc_no != example_no").select(
            "request", page_size, "doc_no", "score"
        )
    )
    pages = paginate(
        similar_docs, [score_desc(), "doc_no"], F.col("size"), ["request"]
    ).drop("size", "page_pos")
    return _fan_out_to_requests(request_keys, pages), _find_missing_examples(
        request_keys, examples
    )


def count_more_like_this(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``total`` number of :func:`more_like` hits per ``like_id``, or null if the example is missing."""
    request_keys, examples = _read_examples(docs, requests)
    postings, queries = _plan_queries(docs, examples, None)
    counts = queries.per_search(
        _find_all_hits(postings, queries).groupBy("query").count()
    )
    # An example contains all of its own terms, so it is a hit if and only if it is in scope.
    out_of_scope = F.expr(
        "NOT array_contains(indices, index_name) OR NOT array_contains(doc_types, example_type)"
    )
    similar_count = F.coalesce(
        F.col("hits") - F.when(out_of_scope, 0).otherwise(1), F.lit(0)
    )
    totals = examples.join(
        counts.groupBy("request").agg(F.sum("count").alias("hits")), "request", "left"
    )
    return _fan_out_to_requests(
        request_keys,
        totals.select(
            "request", F.when(F.isnotnull("example_no"), similar_count).alias("total")
        ),
    )


def _find_all_hits(postings: Postings, queries: Queries) -> DataFrame:
    leading_postings = (
        materialize(filter_leading_postings(postings, queries.probes))
        if postings.are_many
        else None
    )
    return find_hits(postings, queries.probes, offered=leading_postings)


def _fan_out_to_requests(request_keys: DataFrame, results: DataFrame) -> DataFrame:
    return join_skewed(request_keys, results, ["request"]).drop("request")


def _find_missing_examples(request_keys: DataFrame, examples: DataFrame) -> DataFrame:
    return _fan_out_to_requests(
        request_keys,
        examples.where("example_no IS NULL").select("request", *ADDRESS_COLUMNS),
    )


def _plan_queries(
    docs: DataFrame, examples: DataFrame, among: Column | None
) -> tuple[Postings, Queries]:
    """Build the queries for the examples and the postings for their selected terms."""
    analysed = materialize(
        _analyse_documents(docs, F.lit(True) if among is None else null_as_false(among))
    )
    partial_freqs = _prefilter_terms(
        _compute_partial_doc_freqs(analysed),
        examples.select(F.explode("counts.term").alias("term")),
    )
    doc_freqs = materialize(
        _explode_field_views(partial_freqs)
        .groupBy("term")
        .agg(F.sum("count").alias("doc_freq"))
    )
    queries = deduplicate_queries(_choose_terms(examples, doc_freqs, analysed.count()))
    candidate_postings = _explode_field_views(
        _prefilter_terms(_explode_terms(analysed.where("eligible")), queries.probes)
    )
    return (
        Postings.of(candidate_postings).narrowed_to(
            queries.probes.selectExpr("array(term) AS terms")
        ),
        queries,
    )


def _analyse_documents(docs: DataFrame, eligible: Column) -> DataFrame:
    """Tokenize each document and group its distinct terms by field: title only, text only or both.

    Each group is a space-delimited string, which is much cheaper to store and read than an array.
    """
    term_columns = [terms(name).alias(name) for name in ("title", "text")]
    term_groups = {
        "title": F.array_except("title", "both"),
        "text": F.array_except("text", "both"),
        "both": F.col("both"),
    }
    return (
        ensure_parallelism(docs)
        .select(*_DOCUMENT_COLUMNS, eligible.alias("eligible"), *term_columns)
        .withColumn("both", F.array_intersect("text", "title"))
        .select(
            *_DOCUMENT_COLUMNS,
            "eligible",
            *[
                F.array_join(group, " ").alias(fields)
                for fields, group in term_groups.items()
            ],
        )
    )


def _compute_partial_doc_freqs(analysed: DataFrame) -> DataFrame:
    """Return the document ``count`` per ``term`` and ``fields`` group within each Arrow batch."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fields, joined_terms in zip(batch.schema.names, batch.columns):
                unique_terms, counts = pc.value_counts(
                    pc.list_flatten(pc.split_pattern(joined_terms, " "))
                ).flatten()
                labels = pa.repeat(
                    pa.scalar(fields, unique_terms.type), len(unique_terms)
                )
                yield pa.record_batch(
                    [labels, unique_terms, counts], ["fields", "term", "count"]
                )

    return analysed.select("title", "text", "both").mapInArrow(
        count_terms, "fields string, term string, count long"
    )


def _explode_terms(analysed: DataFrame) -> DataFrame:
    """Return one row per document and ``term``, with the ``fields`` that contain the term."""
    stack_expr = (
        "stack(3, 'title', title, 'text', text, 'both', `both`) AS (fields, terms)"
    )
    unpivoted = analysed.selectExpr(*_DOCUMENT_COLUMNS, stack_expr).where("terms != ''")
    return unpivoted.selectExpr(
        *_DOCUMENT_COLUMNS, "fields", "explode_outer(split(terms, ' ')) AS term"
    )


def _prefilter_terms(df: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Bloom-filter rows against ``query_terms``, ignoring field prefixes. A few false positives may remain."""
    unprefixed_terms = materialize(
        query_terms.select(F.substring_index("term", ":", -1).alias("term")).distinct()
    )
    return bloom_prefilter_compact(df.where("term != ''"), unprefixed_terms, ["term"])


def _explode_field_views(df: DataFrame) -> DataFrame:
    """Emit ``title:term`` and ``text:term`` according to ``fields``, plus the unprefixed term for cross-field search."""
    prefixes_expr = """CASE fields WHEN 'title' THEN array('', 'title:') WHEN 'text' THEN array('', 'text:')
        ELSE array('', 'title:', 'text:') END"""
    exploded = df.selectExpr("*", f"explode({prefixes_expr}) AS label")
    return exploded.withColumn("term", F.concat("label", "term")).drop(
        "fields", "label"
    )


def _read_examples(docs: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate requests and look up their example documents.

    Return a mapping from ``like_id`` to ``request``, a key shared by identical requests, and one row per key.
    Each row has the resolved options and ``counts``, the example's term counts filtered by those options.
    """
    keyed_requests = requests.withColumn(
        "request", content_key(*requests.drop("like_id").columns)
    )
    lookup_keys = (
        keyed_requests.drop("like_id")
        .distinct()
        .withColumn("parent_id", F.lit(None).cast("string"))
    )
    lookup_results = ensure_parallelism(
        find_documents(docs, lookup_keys, ["doc_type", "title", "text"])
    )
    field_prefix = F.expr(
        "IF(like_fields IN ('title', 'text'), like_fields || ':', '')"
    )
    text = F.expr(
        """CASE like_fields WHEN 'title' THEN doc.title WHEN 'text' THEN doc.text
           ELSE concat_ws(' ', doc.title, doc.text) END"""
    )
    filtered_counts = evaluate_once(
        F.transform("stop_words", lambda word: F.lower(word)),
        lambda stop_words: F.filter(
            term_counts(terms(text)),
            lambda entry: _is_within_bounds(entry["tf"], "min_term_freq")
            & _is_within_bounds(F.length(entry["term"]), "min_word_len", "max_word_len")
            & ~null_as_false(F.array_contains(stop_words, entry["term"])),
        ),
    )

    def resolve_scope(option_col: str, default_col: str) -> Column:
        return F.when(F.col(option_col).isNull(), F.array(default_col)).otherwise(
            parse_name_list(option_col)
        )

    examples = lookup_results.select(
        "request",
        *ADDRESS_COLUMNS,
        "min_doc_freq",
        "max_doc_freq",
        F.transform(
            filtered_counts,
            lambda entry: entry.withField(
                "term", F.concat(field_prefix, entry["term"])
            ),
        ).alias("counts"),
        F.col("doc.doc_no").alias("example_no"),
        F.col("doc.doc_type").alias("example_type"),
        non_negative_or_default("max_query_terms").alias("term_limit"),
        non_negative_or_default("boost_terms", 1.0).alias("boost"),
        # Any ratio above 1 matches nothing; the cap only keeps the arithmetic finite.
        F.least(
            non_negative_or_default("percent_terms_to_match", DEFAULT_MIN_MATCH_RATIO),
            F.lit(2.0),
        ).alias("share"),
        resolve_scope("search_indices", "index_name").alias("indices"),
        resolve_scope("search_types", "doc.doc_type").alias("doc_types"),
        *page_bounds("search_from", "search_size"),
    )
    return keyed_requests.select("like_id", "request").distinct(), materialize(examples)


def _choose_terms(
    examples: DataFrame, doc_freqs: DataFrame, doc_count: int
) -> DataFrame:
    """Build a search from the top tf-idf terms of each example."""
    example_terms = examples.select(
        "request", "min_doc_freq", "max_doc_freq", "boost", F.inline("counts")
    )
    weight = tf_idf(F.col("tf"), F.col("doc_freq"), doc_count)
    sort_struct = F.struct(
        -F.rint(weight * 10**SCORE_DECIMALS),
        "term",
        build_term_struct(weight * F.col("boost")).alias("planned"),
    )
    ranked_terms = (
        join_skewed(example_terms, doc_freqs, ["term"])
        .where(_is_within_bounds(F.col("doc_freq"), "min_doc_freq", "max_doc_freq"))
        .groupBy("request")
        .agg(F.sort_array(F.collect_list(sort_struct))["planned"].alias("terms"))
    )
    return (
        examples.join(ranked_terms, "request")
        .withColumn(
            "terms",
            F.expr("sort_array(slice(terms, 1, least(term_limit, size(terms))))"),
        )
        .withColumn("required", required_term_count(F.size("terms"), F.col("share")))
        .withColumn("leading", F.expr("size(terms) - required + 1"))
        .where("leading > 0")
        .select(
            "request",
            "example_no",
            "skip",
            "depth",
            "indices",
            "doc_types",
            "terms",
            "required",
            "leading",
        )
    )


def _is_within_bounds(
    value: Column, min_col: str, max_col: str | None = None
) -> Column:
    """Check whether a value is within inclusive bounds. Null and negative bounds are ignored."""
    meets_min = value >= non_negative_or_default(min_col, 0)
    return (
        meets_min
        if max_col is None
        else meets_min & ~null_as_false(value > non_negative_or_default(max_col))
    )
