"""Message board back end for a small web front end: POST upserts, DELETE removes, GET reads or lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.options import DEFAULT_PAGE_SIZE
from sparkdocs.plans.ordered import with_preceding_aggregates
from sparkdocs.plans.ranking import get_latest_per_key
from sparkdocs.plans.scratch import materialize

# Index and type of stored messages, and the default author for requests without a user.
MESSAGE_INDEX = "test-index"
MESSAGE_TYPE = "tweet"
ANONYMOUS_AUTHOR = "Unknown"


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add ``author`` and ``kind``: post, delete, get or list, or null for a no-op request."""
    kind = F.expr(
        """CASE WHEN http_method = 'GET' THEN IF(doc_id != '', 'get', 'list')
                WHEN http_method = 'DELETE' AND doc_id != '' THEN 'delete'
                WHEN http_method = 'POST' AND doc_id != '' AND text IS NOT NULL THEN 'post' END"""
    )
    author = F.coalesce(F.nullif("user_name", F.lit("")), F.lit(ANONYMOUS_AUTHOR))
    return requests.withColumns({"kind": kind, "author": author})


def find_malformed_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct posts and deletes that are missing a required id or text, with a ``reason``."""
    malformed = classify_requests(requests).where(
        "http_method IN ('POST', 'DELETE') AND kind IS NULL"
    )
    return malformed.selectExpr(
        *requests.columns, "IF(doc_id != '', 'no text', 'no id') AS reason"
    ).distinct()


def get_final_messages(requests: DataFrame) -> DataFrame:
    """Return the messages that remain after applying all requests."""
    writes = classify_requests(requests).where("kind IN ('post', 'delete')")
    latest_writes = get_latest_per_key(
        writes.drop("received_at", "http_method", "user_name"), ["doc_id"], "request_id"
    )
    return latest_writes.where("kind = 'post'").select(
        F.lit(MESSAGE_INDEX).alias("index_name"),
        F.lit(MESSAGE_TYPE).alias("doc_type"),
        "doc_id",
        "author",
        "text",
        F.col("sent_at").alias("ts"),
    )


def build_read_responses(requests: DataFrame) -> DataFrame:
    """Build the response to each GET from the state of the board as of that request.

    A read by id sees the latest preceding write to that id. A list request sees the running sum of
    the message count deltas from preceding writes.
    """
    valid_requests = (
        classify_requests(requests)
        .where("kind IS NOT NULL")
        .select("request_id", "kind", "doc_id", "author", "text")
    )
    write = F.expr("IF(kind = 'get', NULL, struct(request_id, kind, author, text))")
    by_id = materialize(
        with_preceding_aggregates(
            valid_requests.where("kind != 'list'").distinct(),
            ["doc_id"],
            ["request_id"],
            last=(F.max, write),
        )
        .withColumn("total", F.expr("IF(last.kind = 'post', 1L, 0L)"))
        .selectExpr(
            "request_id",
            "kind",
            "total",
            "IF(kind = 'get' AND total = 1, last, NULL) AS message",
        )
    )
    count_deltas = by_id.where("kind != 'get'").selectExpr(
        "request_id", "IF(kind = 'post', 1, 0) - total AS growth"
    )
    list_requests = (
        valid_requests.where("kind = 'list'")
        .selectExpr("request_id", "NULL")
        .distinct()
    )
    running_counts = with_preceding_aggregates(
        count_deltas.union(list_requests),
        [],
        ["request_id"],
        size=(F.sum, F.col("growth")),
    )
    responses = by_id.where("kind = 'get'").union(
        running_counts.where("growth IS NULL").selectExpr(
            "request_id", "'list'", "coalesce(size, 0)", "NULL"
        )
    )
    returned_count = (
        F.least("total", F.lit(DEFAULT_PAGE_SIZE)).cast("int").alias("returned")
    )
    return responses.select(
        "request_id", "kind", "total", returned_count, "message.author", "message.text"
    )
