"""Statistics over streams of documents and searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.text import terms
from sparkdocs.functions.times import hour_start
from sparkdocs.operators.counts import count_hits
from sparkdocs.operators.matching import parse_scope, words
from sparkdocs.operators.postings import (
    MATCH_ALL_TERM,
    Postings,
    build_postings,
    count_terms,
)
from sparkdocs.operators.snapshots import select_index_or_delete
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.keyed import Lookup
from sparkdocs.sources.schemas import ADDRESS_COLUMNS
from sparkdocs.streaming.live_table import (
    LiveResult,
    LiveTable,
    sum_by_key,
    build_batch_writer,
    keep_last,
    filter_new_records,
)


def stream_search_stats(
    requests: DataFrame, stored_docs: DataFrame, output_dir: str
) -> LiveResult:
    """Maintain ``search_count`` and ``no_hit_count`` of distinct searches per hour and ``stats_tag``.

    Stored documents are tokenized once at startup. Searches that can match on a single term need only one
    representative posting per term, index and type. Only multi-term AND searches read the full posting lists.
    """
    group_keys = ["hour_start", "stats_tag"]
    schema = "hour_start timestamp_ntz, stats_tag string, search_count bigint, no_hit_count bigint"
    stats = LiveTable(
        stored_docs.sparkSession, f"{output_dir}/stats", schema, sum_by_key(group_keys)
    )
    seen_ids = LiveTable(
        stored_docs.sparkSession,
        f"{output_dir}/seen",
        "search_id bigint",
        sorted_by="search_id",
    )
    all_postings = build_postings(stored_docs, scored=False).rows
    first_postings = all_postings.groupBy("term", "index_name", "doc_type").agg(
        F.min("doc_no").alias("doc_no")
    )
    first_postings_lookup = Lookup.of(materialize(first_postings), ["term"])
    postings_lookup = Lookup.of(
        all_postings.where(F.col("term") != MATCH_ALL_TERM), ["term"]
    )

    def process_batch(batch_no: int, batch: DataFrame) -> None:
        new_requests = filter_new_records(
            batch, seen_ids.rows_before(batch_no), "search_id"
        )
        searches = new_requests.select(
            "search_id",
            hour_start(F.col("sent_at")).alias("hour_start"),
            F.coalesce("stats_tag", F.lit("")).alias("stats_tag"),
            *words(null_finds_all=True),
            *parse_scope(),
        )
        query_terms = searches.selectExpr(
            "explode(terms) AS term", "require_all AND size(terms) > 1 AS needs_all"
        )
        matched_postings = first_postings_lookup.at(query_terms).unionByName(
            postings_lookup.at(query_terms.where("needs_all"))
        )
        postings = Postings.of(materialize(matched_postings.distinct()))
        hit_counts = count_hits(postings, searches, ["search_id", *group_keys])
        stats.commit(
            batch_no,
            hit_counts.selectExpr(
                *group_keys, "1 AS search_count", "IF(total = 0, 1, 0) AS no_hit_count"
            ),
        )
        seen_ids.commit(batch_no, new_requests)

    return LiveResult(
        build_batch_writer(requests, output_dir, process_batch), stats.read
    )


def stream_term_dictionary(
    changes: DataFrame, stored_docs: DataFrame, output_dir: str
) -> LiveResult:
    """Maintain ``doc_freq`` and ``total_freq`` per index and term from a stream of index and delete writes.

    Frequencies for the stored documents are computed once. Each batch then tokenizes only the old and new
    text of changed documents and writes the deltas.
    """
    spark = stored_docs.sparkSession
    writes = select_index_or_delete(changes).selectExpr(
        *ADDRESS_COLUMNS, "seq", "IF(op = 'index', doc.text, NULL) AS text"
    )
    texts = LiveTable(
        spark,
        f"{output_dir}/texts",
        writes.schema,
        keep_last(ADDRESS_COLUMNS, "seq"),
        ADDRESS_COLUMNS,
    )
    snapshot_lookup = Lookup.of(
        stored_docs.select(*ADDRESS_COLUMNS, "text"),
        ADDRESS_COLUMNS,
        f"{output_dir}/start",
    )
    schema = "index_name string, term string, doc_freq bigint, total_freq bigint"
    dictionary = LiveTable(
        spark, f"{output_dir}/dictionary", schema, sum_by_key(["index_name", "term"])
    )
    dictionary.commit(0, _compute_term_deltas(stored_docs.withColumn("sign", F.lit(1))))

    def process_batch(batch_no: int, batch: DataFrame) -> None:
        incoming_writes = texts.combine(batch)
        previous_writes = texts.combine(texts.look_up(batch, batch_no))
        previous_texts = previous_writes.select(
            *ADDRESS_COLUMNS, F.struct("seq", "text").alias("written")
        )
        snapshot_texts = snapshot_lookup.at(batch).select(
            *ADDRESS_COLUMNS, F.struct("text").alias("original")
        )
        newer_writes = materialize(
            incoming_writes.join(previous_texts, list(ADDRESS_COLUMNS), "left")
            .where("written IS NULL OR seq > written.seq")
            .join(snapshot_texts, list(ADDRESS_COLUMNS), "left")
            .selectExpr(
                *ADDRESS_COLUMNS,
                "seq",
                "text",
                "IF(written IS NULL, original.text, written.text) AS old_text",
            )
        )
        changed_docs = newer_writes.where("NOT (text <=> old_text)")
        signed_texts = changed_docs.selectExpr(
            "index_name", "stack(2, 1, text, -1, old_text) AS (sign, text)"
        )
        dictionary.commit(batch_no, _compute_term_deltas(signed_texts))
        texts.commit(batch_no, newer_writes.drop("old_text"))

    return LiveResult(
        build_batch_writer(writes, output_dir, process_batch),
        lambda: dictionary.read().where("doc_freq > 0"),
    )


def _compute_term_deltas(signed_texts: DataFrame) -> DataFrame:
    """Return each text's ``doc_freq`` and ``total_freq`` deltas per term. A negative ``sign`` subtracts the counts."""
    postings = count_terms(signed_texts, ["index_name", "sign"], terms("text"))
    return postings.selectExpr(
        "index_name", "term", "sign AS doc_freq", "sign * tf AS total_freq"
    )
