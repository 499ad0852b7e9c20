"""Report jobs over a directory of tables. Each is ``job(spark, input_dir)``, and most return one row per document."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdocs.llm.collocations import CollocationCriteria, mine_collocations
from sparkdocs.llm.credentials import HIGH_CONFIDENCE_KINDS, find_credentials
from sparkdocs.llm.decontamination import find_leaks
from sparkdocs.llm.jaccard_join import find_similar_groups
from sparkdocs.llm.language_model import score_texts
from sparkdocs.llm.mixing import MixConfig, plan_mix, round_robin_weights
from sparkdocs.llm.quality import evaluate_quality
from sparkdocs.llm.repeated_bytes import remove_repeated_bytes
from sparkdocs.llm.repeated_phrases import remove_repeated_phrases
from sparkdocs.llm.resampling import SamplingConfig, FeatureConfig, rank_by_importance
from sparkdocs.llm.surrogates import replace_personal_data
from sparkdocs.llm.winnowing import fingerprint_texts, locate_matches
from sparkdocs.sources.tables import read_table

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.sparkdocs.llm.surrogateSecret"

DEFAULT_MIX_CONFIG = MixConfig(round_robin_weights(1, 2, 3), share=1.0, max_repeats=3)


def repeated_phrases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 20-word sequences that occurred earlier, and report counts and a hash of each remaining text."""
    cleaned = remove_repeated_phrases(
        read_table(spark, input_dir, "documents"), window=20
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents linked, directly or transitively, by a word-trigram Jaccard similarity of at least 0.9."""
    return find_similar_groups(
        read_table(spark, input_dir, "documents"), n=3, threshold=0.9
    )


def repeated_bytes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove duplicated substrings of at least 200 bytes, and report counts and a hash of each remaining text."""
    cleaned = remove_repeated_bytes(
        read_table(spark, input_dir, "documents"), min_bytes=200
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on an 80% split of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read_table(spark, input_dir, "documents"), held_out, order=3)


def anonymised_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the documents with personal data (PII) replaced by surrogate values."""
    return anonymise(read_table(spark, input_dir, "documents"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan how many words to sample from each document, with source weights 1, 2 and 3 assigned round-robin."""
    return plan_mix(read_table(spark, input_dir, "documents"), DEFAULT_MIX_CONFIG)


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's benchmark contamination flag, maximum overlap and matched item ids."""
    leaks = find_leaks(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's secret and related credential spans, with a count for each high-confidence kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_credentials(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the thresholds learned for its language."""
    evaluated = evaluate_quality(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "labels"),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.array_join("rejected_by", ",").alias("rejected_by")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def importance_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute importance weights with the benchmark as the target, and draw a weighted 25% sample of documents."""
    docs = read_table(spark, input_dir, "documents")
    target = read_table(spark, input_dir, "benchmark")
    return rank_by_importance(
        docs,
        target,
        SamplingConfig(percent=25, min_words=20, seed=7),
        FeatureConfig(2, 10_000),
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the winnowing fingerprint of every document."""
    return fingerprint_texts(read_table(spark, input_dir, "documents")).drop("text")


def fingerprint_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find fingerprint matches between each document and earlier ones, with the position in both documents."""
    return locate_matches(read_table(spark, input_dir, "documents"))


def collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n``
    is the total word count for the language.
    """
    criteria = CollocationCriteria(
        top=2_000, min_count=30, max_words=4, nested_percent=80
    )
    top_phrases = mine_collocations(read_table(spark, input_dir, "documents"), criteria)
    return top_phrases.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )


def anonymise(docs: DataFrame) -> DataFrame:
    """Replace personal data using the session's secret key, and recompute ``n_chars`` if the column exists."""
    anonymised = replace_personal_data(docs, get_surrogate_key(docs.sparkSession))
    return (
        anonymised.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else anonymised
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's secret key for generating surrogates. If unset, warn and fall back to a public default."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set, so anyone can test guesses against the surrogates"
        )
    return (key or "for trials only").encode()
