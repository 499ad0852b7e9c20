"""Explain per-term scores of search-document pairs, for any field and analyzer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdocs.functions import scoring
from sparkdocs.functions.text import Analyzer, terms
from sparkdocs.operators.matching import words
from sparkdocs.operators.postings import Corpus, build_postings
from sparkdocs.operators.search import read_searches, search_postings
from sparkdocs.plans.balance import join_skewed, prevent_broadcast


def compute_pair_term_stats(
    docs: DataFrame,
    requests: DataFrame,
    pairs: DataFrame,
    field: str = "text",
    analyzer: Analyzer = terms,
) -> tuple[DataFrame, Corpus]:
    """Return BM25 term statistics for distinct ``(search_id, doc_no)`` pairs, and the corpus statistics.

    Each pair whose search and document exist produces one row per query term, with its input columns plus
    ``require_all``, ``term``, ``tf``, ``df``, ``dl`` and ``idf``. If the search has no terms, the pair
    produces one row with a null term.
    """
    searches = requests.select("search_id", *words(analyzer=analyzer))
    postings = build_postings(docs, searches, analyzed=analyzer(field))
    query_terms = searches.select(
        "search_id", "require_all", F.explode_outer("terms").alias("term")
    ).distinct()
    query_doc_freqs = join_skewed(query_terms, postings.doc_freqs, ["term"], "left")
    term_stats = (
        join_skewed(
            join_skewed(pairs, postings.lengths, ["doc_no"]),
            query_doc_freqs,
            ["search_id"],
        )
        .join(
            prevent_broadcast(postings.rows.select("doc_no", "term", "tf")),
            ["doc_no", "term"],
            "left",
        )
        .withColumnRenamed("doc_freq", "df")
        .withColumns(
            {
                name: F.coalesce(name, F.lit(0)).cast("long")
                for name in ("tf", "df", "dl")
            }
        )
        .withColumn("idf", scoring.idf(F.col("df"), postings.corpus.doc_count))
    )
    return term_stats, postings.corpus


def term_score(corpus: Corpus, k1: float = scoring.K1, b: float = scoring.B) -> Column:
    """Return the contribution of a :func:`compute_pair_term_stats` row to its pair's BM25 score."""
    return F.col("idf") * scoring.tf_saturation(
        F.col("tf"), F.col("dl"), corpus.mean_length, k1, b
    )


def explain(
    docs: DataFrame,
    requests: DataFrame,
    pairs: DataFrame,
    field: str = "text",
    analyzer: Analyzer = terms,
) -> DataFrame:
    """Return the statistics and ``weight`` for each pair and query term, and whether the pair ``matched``."""
    term_stats, corpus = compute_pair_term_stats(
        docs, requests, pairs.select("search_id", "doc_no").distinct(), field, analyzer
    )
    pair_window = Window.partitionBy("search_id", "doc_no")
    matched = (
        F.when(F.col("require_all"), F.min("tf").over(pair_window)).otherwise(
            F.max("tf").over(pair_window)
        )
        > 0
    )
    explained = term_stats.where("term IS NOT NULL").withColumns(
        {"weight": term_score(corpus), "matched": matched}
    )
    return explained.select(
        "search_id", "doc_no", "term", "tf", "df", "dl", "idf", "weight", "matched"
    )


def explain_pages(
    docs: DataFrame,
    requests: DataFrame,
    field: str = "text",
    analyzer: Analyzer = terms,
) -> DataFrame:
    """Return each search's page of hits, with one row of statistics and ``weight`` per hit and matched term."""
    searches = read_searches(requests.where("q IS NOT NULL"), analyzer)
    postings = build_postings(docs, searches, analyzed=analyzer(field))
    query_terms = searches.select(
        "search_id", F.explode("terms").alias("term")
    ).distinct()
    query_doc_freqs = join_skewed(
        query_terms, postings.doc_freqs.withColumnRenamed("doc_freq", "df"), ["term"]
    )
    return (
        join_skewed(
            search_postings(postings, searches, ["search_id"]),
            query_doc_freqs,
            ["search_id"],
        )
        .join(prevent_broadcast(postings.rows), ["doc_no", "term"])
        .withColumns({name: F.col(name).cast("long") for name in ("tf", "dl")})
        .withColumn("idf", scoring.idf(F.col("df"), postings.corpus.doc_count))
        .withColumn("weight", term_score(postings.corpus))
        .select(
            "search_id",
            "hit_rank",
            "term",
            "doc_no",
            "score",
            "tf",
            "df",
            "dl",
            "idf",
            "weight",
        )
    )
