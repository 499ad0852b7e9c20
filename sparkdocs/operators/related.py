"""Find related documents for every document in a store, based on its top TF-IDF terms."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdocs.functions.columns import evaluate_once
from sparkdocs.functions.scoring import SCORE_DECIMALS, score_desc, tf_idf
from sparkdocs.functions.text import terms
from sparkdocs.operators.like import required_term_count
from sparkdocs.operators.matching import choose_join_strategy
from sparkdocs.operators.postings import compute_doc_frequencies, count_terms
from sparkdocs.operators.term_shards import search_shards
from sparkdocs.operators.vocabulary import build_vocabulary
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.graphs import connected_components
from sparkdocs.plans.ordered import add_row_numbers
from sparkdocs.plans.ranking import top_rows
from sparkdocs.plans.scratch import materialize

# The approximate search starts at this document frequency limit and raises it by this factor on each pass.
_INITIAL_DOC_FREQ_LIMIT = 64
_DOC_FREQ_GROWTH_FACTOR = 4

# Minimum fraction of postings covered from the second pass on, so the pass count does not grow with the store.
_MIN_FRACTION = 1 / 3


def find_related_documents(
    docs: DataFrame,
    within: Sequence[str] = ("index_name", "doc_type"),
    term_count: int = 10,
    max_doc_freq: int = 100,
    size: int = 10,
) -> DataFrame:
    """Return the top ``related_doc_no`` hits per ``doc_no``, among documents with the same ``within`` values.

    A related document contains at least 30% of the source document's top terms, and its ``score`` is the
    sum of the matched terms' weights. Only terms in at most ``max_doc_freq`` documents are considered,
    so the cost is linear in the size of the store.
    """
    postings = materialize(_build_shared_postings(docs, within, max_doc_freq))
    chosen = _select_top_terms(postings, docs.count(), term_count)
    hits = (
        _join_docs_by_term(
            chosen, postings.select("doc_no", *within, "term"), [*within, "term"]
        )
        .groupBy("doc_no", "related_doc_no", "required")
        .agg(F.count("*").alias("matched"), F.sum("weight").alias("score"))
    )
    return _best(hits, size).select("doc_no", "hit_rank", "related_doc_no", "score")


def find_related_documents_approx(
    docs: DataFrame, quality: float = 0.9, term_count: int = 10, size: int = 10
) -> DataFrame:
    """Approximate :func:`find_related_documents` across the whole store, with no document frequency cap.

    Every hit is a true match with an exact score, and the total score is guaranteed to be at least
    ``quality`` times the optimum; 1 gives the exact result. Rare terms are searched exhaustively. The total
    weight of the remaining terms is an upper bound on the score of any missed document. While that
    bound is too loose, documents below the quality target are searched again with more frequent terms.
    """
    doc_count = docs.count()
    postings = materialize(count_terms(docs, ["doc_no"], terms("text")).drop("dl"))
    vocabulary = _assign_shared_term_ids(postings)
    profiles = materialize(
        _build_doc_profiles(postings, vocabulary, doc_count, term_count)
    )
    empty_hits = F.array().cast("array<struct<related_doc_no: bigint, score: double>>")
    pending, completed, total_surplus = (
        profiles.drop("terms").withColumn("hits", empty_hits),
        [],
        0.0,
    )
    for doc_freq_limit, term_ids in _iter_doc_freq_bands(vocabulary):
        query_docs = pending.withColumn(
            "min_score", F.coalesce(F.get("hits.score", size - 1), F.lit(0.0))
        )
        new_hits = search_shards(
            query_docs, profiles, term_ids, doc_freq_limit, doc_count, size
        )
        merged = _merge_top_hits(pending, new_hits, size).withColumn(
            "margin", _compute_quality_margin(doc_freq_limit, size, quality)
        )
        results = materialize(
            merged.withColumn("chosen", F.expr("IF(margin < 0, chosen, NULL)"))
        )
        surplus, deficit = results.agg(
            F.expr("sum(greatest(margin, 0))"), F.expr("sum(greatest(-margin, 0))")
        ).first()
        completed.append(results.where("margin >= 0"))
        total_surplus += surplus or 0.0
        pending = results.where("margin < 0").drop("margin")
        if total_surplus >= (deficit or 0.0):
            break
    return reduce(
        DataFrame.union,
        [df.select("doc_no", F.inline("hits")) for df in (*completed, pending)],
    )


def cluster_similar_documents(
    docs: DataFrame, term_count: int = 5, max_doc_freq: int = 100
) -> DataFrame:
    """Cluster similar documents, returning ``group_no`` and ``group_size`` for each ``doc_no``.

    Clusters are the connected components of the graph that links documents sharing two top terms.
    Documents with the same term pair are each linked to their minimum ``doc_no``, rather than pairwise.
    """
    top_terms = (
        _select_top_terms(
            _build_shared_postings(docs, (), max_doc_freq), docs.count(), term_count
        )
        .groupBy("doc_no")
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
    )
    term_pairs = top_terms.select(
        "doc_no", "terms", F.posexplode("terms").alias("at", "first")
    ).select(
        "doc_no",
        "first",
        F.explode(F.slice("terms", F.col("at") + 2, term_count)).alias("second"),
    )
    # A term pair occurs in at most max_doc_freq documents, so the window partitions are small.
    min_doc_no = F.min("doc_no").over(Window.partitionBy("first", "second"))
    components = connected_components(
        term_pairs.select(F.col("doc_no").alias("node"), min_doc_no.alias("other"))
    )
    cluster_sizes = components.groupBy(F.col("component").alias("group_no")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    clustered = docs.join(components, F.col("doc_no") == F.col("node"), "left").select(
        "doc_no", F.coalesce("component", "doc_no").alias("group_no")
    )
    with_sizes = join_skewed(clustered, cluster_sizes, ["group_no"], "left").fillna(
        {"group_size": 1}
    )
    return with_sizes.select("doc_no", "group_no", "group_size")


def _build_shared_postings(
    docs: DataFrame, columns: Sequence[str], max_doc_freq: int | None = None
) -> DataFrame:
    """Build postings with ``doc_freq`` for the terms that occur in at least two documents."""
    postings = count_terms(docs, ["doc_no", *columns], terms("text")).drop("dl")
    doc_freqs = build_vocabulary(docs).where("doc_freq >= 2")
    if max_doc_freq is not None:
        doc_freqs = doc_freqs.where(F.col("doc_freq") <= max_doc_freq)
    return join_skewed(postings, materialize(doc_freqs), ["term"])


def _select_top_terms(
    postings: DataFrame, doc_count: int, term_count: int
) -> DataFrame:
    """Select each document's top postings by TF-IDF ``weight``, with the number ``required`` to match."""
    weighted = postings.withColumn(
        "weight", tf_idf(F.col("tf"), F.col("doc_freq"), doc_count)
    )
    top_terms = top_rows(
        weighted, ["doc_no"], [score_desc("weight")], ["term"], term_count
    ).drop("hit_rank", "tf")
    return top_terms.withColumn(
        "required", required_term_count(F.count("*").over(Window.partitionBy("doc_no")))
    )


def _join_docs_by_term(
    chosen: DataFrame, postings: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each ``chosen`` term to every other document containing it in ``postings``, partitioned by ``doc_no``.

    Posting lists are shuffled as arrays and exploded afterwards, so document pairs are aggregated
    within the partition that produces them.
    """
    posting_lists = postings.groupBy(*join_keys).agg(
        F.collect_list("doc_no").alias("holders")
    )
    joined = join_skewed(chosen, posting_lists, join_keys).repartition("doc_no")
    pairs = joined.select(*chosen.columns, F.explode("holders").alias("related_doc_no"))
    return pairs.where("related_doc_no != doc_no")


def _best(hits: DataFrame, size: int) -> DataFrame:
    return top_rows(
        hits.where("matched >= required"),
        ["doc_no"],
        [score_desc()],
        ["related_doc_no"],
        size,
    )


def _assign_shared_term_ids(postings: DataFrame) -> DataFrame:
    """Number the terms in two or more documents by descending frequency (``term_no``) and code point (``spelling``)."""
    shared_terms = materialize(compute_doc_frequencies(postings).where("doc_freq >= 2"))
    with_lexical_rank = add_row_numbers(shared_terms, [], ["term"], "spelling")
    return materialize(
        add_row_numbers(
            with_lexical_rank, [], [F.desc("doc_freq"), "spelling"], "term_no"
        )
    )


def _build_doc_profiles(
    postings: DataFrame, vocabulary: DataFrame, doc_count: int, term_count: int
) -> DataFrame:
    """Return each document's term IDs (``terms``), top terms (``chosen``) and minimum match count (``required``)."""

    def to_sortable(term: Column) -> Column:
        weight = tf_idf(term["tf"], term["doc_freq"], doc_count)
        weighted_term = term.dropFields("spelling").withField("weight", weight)
        return F.struct(
            -F.rint(weight * 10**SCORE_DECIMALS),
            term["spelling"],
            weighted_term.alias("kept"),
        )

    shared_postings = choose_join_strategy(
        postings.where("doc_no IS NOT NULL"), vocabulary, ["term"], ["doc_no"]
    )(vocabulary)
    doc_terms = F.collect_list(F.struct("term_no", "doc_freq", "spelling", "tf")).alias(
        "held"
    )
    top_terms = F.slice(F.sort_array(F.transform("held", to_sortable)), 1, term_count)[
        "kept"
    ]
    return (
        shared_postings.repartition("doc_no")
        .groupBy("doc_no")
        .agg(doc_terms)
        .select(
            "doc_no",
            F.sort_array("held.term_no").alias("terms"),
            F.sort_array(top_terms, False).alias("chosen"),
        )
        .withColumn("required", required_term_count(F.size("chosen")))
    )


def _iter_doc_freq_bands(vocabulary: DataFrame) -> Iterator[tuple[int, range]]:
    """Yield increasing document frequency limits, each with the term IDs it adds, until all terms are covered."""
    log2_bucket = F.length(F.bin(F.col("doc_freq") - 1))
    histogram = (
        vocabulary.groupBy(log2_bucket).agg(F.count("*"), F.sum("doc_freq")).collect()
    )
    doc_freq_limit, n_remaining = _INITIAL_DOC_FREQ_LIMIT, sum(
        n_terms for _, n_terms, _ in histogram
    )
    min_postings = _MIN_FRACTION * sum(n_postings for _, _, n_postings in histogram)
    while n_remaining:
        n_above_limit = sum(
            n_terms for bits, n_terms, _ in histogram if 2**bits > doc_freq_limit
        )
        if n_above_limit < n_remaining:
            yield doc_freq_limit, range(n_above_limit + 1, n_remaining + 1)
        doc_freq_limit, n_remaining = (
            doc_freq_limit * _DOC_FREQ_GROWTH_FACTOR,
            n_above_limit,
        )
        while (
            sum(
                n_postings
                for bits, _, n_postings in histogram
                if 2**bits <= doc_freq_limit
            )
            < min_postings
        ):
            doc_freq_limit *= 2


def _merge_top_hits(query_docs: DataFrame, new_hits: DataFrame, size: int) -> DataFrame:
    """Merge ``new_hits`` into each query document's top ``hits``, ordered by descending score.

    Each query document has at most ``size`` new hits per term and shard.
    """

    def to_sortable(hit: Column) -> Column:
        return F.struct(-F.rint(hit["score"] * 10**SCORE_DECIMALS), hit.alias("hit"))

    hit_list = F.collect_list(F.struct("related_doc_no", "score")).alias("more")
    hits_by_doc = new_hits.repartition("doc_no").groupBy("doc_no").agg(hit_list)
    top_hits = F.slice(
        F.sort_array(
            F.transform(F.coalesce(F.concat("hits", "more"), "hits"), to_sortable)
        ),
        1,
        size,
    )["hit"]
    return (
        query_docs.join(hits_by_doc, "doc_no", "left")
        .withColumn("hits", top_hits)
        .drop("more")
    )


def _compute_quality_margin(doc_freq_limit: int, size: int, quality: float) -> Column:
    """Return the total score of a document's ``hits`` minus ``quality`` times the upper bound on that total."""

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    def compute_max_gain(max_unseen_score: Column) -> Column:
        gains = F.transform(
            "hits.score", lambda score: F.greatest(max_unseen_score - score, F.lit(0.0))
        )
        return array_sum(gains) + (size - F.size("hits")) * max_unseen_score

    remaining_weights = F.filter(
        "chosen", lambda term: term["doc_freq"] > doc_freq_limit
    )["weight"]
    upper_bound = F.when(
        F.size(remaining_weights) >= F.col("required"), array_sum(remaining_weights)
    ).otherwise(0.0)
    return (1 - quality) * array_sum(F.col("hits.score")) - quality * evaluate_once(
        upper_bound, compute_max_gain
    )
