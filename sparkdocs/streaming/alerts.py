"""Generate alerts by joining a stream of documents to the registered queries.

Each query is indexed by *anchor terms*, which serve as join keys. An AND query uses only its rarest term, so
its common terms add no join cost. An OR query uses all its terms, and only the rarest one present in a document
triggers the alert. Each matching document-query pair is therefore emitted exactly once, and everything after
the join is stateless.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.options import is_and_operator
from sparkdocs.functions.text import distinct_terms, prefix_terms
from sparkdocs.operators.percolate import extract_document_writes
from sparkdocs.operators.postings import compute_doc_frequencies
from sparkdocs.plans.balance import (
    estimate_broadcast_size,
    join_skewed,
    ensure_parallelism,
)
from sparkdocs.plans.scratch import materialize
from sparkdocs.session import PARTIAL_KEY_JOIN_SETTINGS
from sparkdocs.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS
from sparkdocs.streaming.live_table import LiveResult, append_to_table


def stream_alerts(
    changes: DataFrame,
    registered_queries: DataFrame,
    doc_freqs: DataFrame,
    output_dir: str,
) -> LiveResult:
    """Emit an alert for each incoming document and each matching query registered by the time it was sent.

    Alerts are appended to the Parquet table ``alerts`` in ``output_dir``. The ``seq`` of every document stays in
    the state store, so retries are deduplicated no matter how late they arrive. ``doc_freqs`` is the output of
    :func:`compute_index_doc_frequencies` on any representative documents; it only affects performance.
    """
    docs = extract_document_writes(changes).select(
        "seq", "sent_at", _extract_index_terms("text").alias("terms")
    )
    matches = (
        _meet(docs, materialize(anchor_queries(registered_queries, doc_freqs)))
        .where("registered_at IS NULL OR registered_at <= sent_at")
        .where(
            "size(others) = 0 OR size(array_intersect(terms, others)) = IF(require_all, size(others), 0)"
        )
    )
    return append_to_table(
        matches.select("seq", "query_id", "sent_at", "query_name"),
        output_dir,
        "alerts",
        PARTIAL_KEY_JOIN_SETTINGS,
    )


def compute_index_doc_frequencies(docs: DataFrame) -> DataFrame:
    """Return the ``doc_freq`` of each index-prefixed ``term`` that occurs in more than one document."""
    doc_terms = ensure_parallelism(docs).select(
        F.explode(_extract_index_terms("text")).alias("term")
    )
    return compute_doc_frequencies(doc_terms).where("doc_freq > 1")


def anchor_queries(registered_queries: DataFrame, doc_freqs: DataFrame) -> DataFrame:
    """Return one row per query and anchor ``term``.

    A matching document must contain all terms in ``others`` if ``require_all`` is true, and none of them otherwise.
    """
    query_columns = ["query_id", "query_name", "registered_at", "require_all"]
    query_terms = registered_queries.withColumn(
        "require_all", is_and_operator("default_op")
    ).select(*query_columns, F.explode(_extract_index_terms("q")).alias("term"))
    rarest_first = F.sort_array(
        F.collect_list(F.struct("doc_freq", -F.length("term"), "term"))
    )["term"]
    return (
        join_skewed(query_terms, doc_freqs, ["term"], "left")
        .groupBy(*query_columns)
        .agg(rarest_first.alias("wanted"))
        .selectExpr(
            "*",
            "posexplode(IF(require_all, slice(wanted, 1, 1), wanted)) AS (place, term)",
        )
        .selectExpr(
            *query_columns,
            "term",
            "IF(require_all, array_remove(wanted, term), slice(wanted, 1, place)) AS others"
        )
    )


def _extract_index_terms(text_column: str) -> Column:
    return prefix_terms(distinct_terms(text_column), "index_name")


def _extract_index_name(term: Column) -> Column:
    """Return a term's index prefix, up to the first colon. All terms of a document share this prefix."""
    return F.substring_index(term, ":", 1)


def _count_shards_per_index(anchors: DataFrame, n_shards: int) -> list[tuple[str, int]]:
    """Return (index, shard count) for indices whose anchors need multiple shards (fewer than ``n_shards`` rows)."""
    shard_count = F.ceil(F.count("*") * n_shards / anchors.count()).alias("width")
    return (
        anchors.groupBy(_extract_index_name(F.col("term")))
        .agg(shard_count)
        .where("width > 1")
        .collect()
    )


def _meet(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join each document to the anchors it contains, keeping its full ``terms`` array.

    If the anchors are too large to broadcast, they are sharded by term. Each document is then shuffled once to
    each relevant shard, and its terms are exploded only after the shuffle. To mitigate skew from hot terms,
    documents are salted and each shard's anchors are replicated across all salt values. Each index uses only
    its proportional share of the shards, so queries on other indices do not increase its document fan-out.
    """
    spark = anchors.sparkSession
    estimated_bytes = estimate_broadcast_size(anchors, ["query_name", "term", "others"])
    broadcast_limit = BROADCAST_BYTES.of(spark)
    if estimated_bytes <= broadcast_limit:
        return docs.withColumn("term", F.explode_outer("terms")).join(
            F.broadcast(anchors), "term"
        )
    n_shards = min(
        estimated_bytes // max(broadcast_limit, 1) + 1, SHUFFLE_PARTITIONS.of(spark)
    )
    n_salts = SHUFFLE_PARTITIONS.of(spark) // n_shards

    shard_counts = _count_shards_per_index(anchors, n_shards)

    def add_shard_range(df: DataFrame, term: Column) -> DataFrame:
        index = _extract_index_name(term)
        shard_count = F.coalesce(
            *[F.when(index == name, count) for name, count in shard_counts], F.lit(1)
        )
        return df.withColumns(
            {"home": F.pmod(F.hash(index), n_shards), "width": shard_count}
        )

    def compute_shard(term: Column) -> Column:
        return (F.col("home") + F.pmod(F.hash(term), "width")) % n_shards

    def repartition_by_salted_shard(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("cell", F.col("shard") * n_salts + F.col("lane"))
        return keyed_df.repartition(n_shards * n_salts, "cell")

    docs = add_shard_range(docs, F.get("terms", 0))
    anchors = add_shard_range(anchors, F.col("term"))
    shards = F.explode(F.array_distinct(F.transform("terms", compute_shard)))
    salted_docs = repartition_by_salted_shard(
        docs.withColumns({"shard": shards, "lane": F.pmod(F.hash("seq"), n_salts)})
    )
    shard_terms = F.filter("terms", lambda term: compute_shard(term) == F.col("shard"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    salted_anchors = repartition_by_salted_shard(
        anchors.withColumns({"shard": compute_shard(F.col("term")), "lane": salts})
    ).hint("shuffle_hash")
    return salted_docs.withColumn("term", F.explode(shard_terms)).join(
        salted_anchors, ["cell", "term"]
    )
