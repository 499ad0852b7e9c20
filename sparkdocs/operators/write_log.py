"""Replay a log of index, create, update and delete requests, with scripts and version checks.

Writes are first accepted or rejected based on their versions alone. Accepted writes are then
merged by aggregation, so documents never pass through Python.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.columns import is_non_empty
from sparkdocs.operators.counters import has_overflow_risk, find_overflowing_increments
from sparkdocs.operators.snapshots import (
    FULL_DOCUMENT_FIELDS,
    ApplyResult,
    build_patch_assignments,
    reduce_edits,
    merge,
    build_rejections,
    replace_documents,
    build_document_columns,
    set_when,
)
from sparkdocs.operators.updates import (
    build_counter_edits,
    is_counter_script,
    build_partial_edits,
    build_expiry_edits,
)
from sparkdocs.operators.version_checks import ACCEPTED_RESULTS, resolve_writes
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.ordered import with_preceding_aggregates
from sparkdocs.plans.ranking import get_latest_per_key
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.schemas import ADDRESS_COLUMNS

_VERSION_COLUMNS = ("seq", *ADDRESS_COLUMNS, "op", "doc_version", "version_type")


def normalize_writes(changes: DataFrame) -> DataFrame:
    """Fill missing ids with ``auto-<seq>`` and set ``op`` to ``invalid`` for unknown ops or scripts."""
    is_valid_update = (F.col("op") == "update") & (
        F.col("script").isNull() | is_counter_script()
    )
    is_valid = F.col("op").isin("index", "create", "delete") | is_valid_update
    return changes.withColumns(
        {
            "doc_id": F.when(is_non_empty("doc_id"), F.col("doc_id")).otherwise(
                F.expr("'auto-' || seq")
            ),
            "op": F.when(is_valid, F.col("op")).otherwise("invalid"),
        }
    )


def compute_write_results(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return ``seq``, ``result`` and ``version_after`` for each distinct row from :func:`normalize_writes`.

    Increments that would overflow a counter are marked invalid.
    """
    if has_overflow_risk(
        stored.select("view_count").union(writes.select("doc.view_count"))
    ):
        overflows = find_overflowing_increments(
            stored, _convert_to_edits(writes, "op", "doc_version", "version_type")
        )
        flagged = writes.join(
            overflows.selectExpr("seq", "'invalid' AS verdict"), "seq", "left"
        )
        writes = flagged.withColumn("op", F.coalesce("verdict", "op"))
    return _resolve_distinct_writes(stored, writes)


def replay(stored: DataFrame, writes: DataFrame) -> ApplyResult:
    """Apply the output of :func:`normalize_writes` to the store in ``seq`` order."""
    outcomes = materialize(compute_write_results(stored, writes))
    is_accepted = F.col("result").isin(*ACCEPTED_RESULTS)
    edits = _convert_to_edits(writes).join(outcomes.where(is_accepted), "seq")
    patches = reduce_edits(
        edits, FULL_DOCUMENT_FIELDS, F.max_by("version_after", "seq").alias("version")
    )
    assignments = {
        **build_patch_assignments(patches, FULL_DOCUMENT_FIELDS),
        "doc_version": F.col("patch.version"),
    }
    return ApplyResult(
        merge(
            stored,
            patches,
            assignments,
            delete=F.expr("patch IS NOT NULL AND patch.version IS NULL"),
            insert=True,
        ),
        build_rejections(
            writes.join(outcomes.where(~is_accepted), "seq"), F.col("result")
        ).distinct(),
    )


def get_texts_after_updates(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return ``seq``, ``index_name``, ``percolate`` and the resulting ``text`` for each accepted update."""
    accepted = compute_write_results(stored, writes).where(
        F.col("result").isin(*ACCEPTED_RESULTS)
    )
    edits = (
        _convert_to_edits(writes, "op", "percolate")
        .select("seq", *ADDRESS_COLUMNS, "op", "percolate", "text")
        .distinct()
    )
    last_text = (F.max, F.expr("IF(text IS NULL, NULL, struct(seq, text))"))
    history = with_preceding_aggregates(
        materialize(edits.join(accepted, "seq", "left_semi")),
        ADDRESS_COLUMNS,
        ["seq"],
        last=last_text,
    )
    original_texts = stored.select(
        *ADDRESS_COLUMNS, set_when(F.lit(True), F.col("text")).alias("original")
    )
    updates = join_skewed(
        history.where("op = 'update'"), original_texts, ADDRESS_COLUMNS, "left"
    )
    return updates.selectExpr(
        "seq",
        "index_name",
        "percolate",
        "coalesce(text, last.text, original).value AS text",
    )


def replace_if_version_matches(
    stored: DataFrame, changes: DataFrame
) -> tuple[ApplyResult, DataFrame]:
    """Apply optimistic locking: accept an ``index`` only if it matches an existing document's current version.

    Also returns ``seq``, ``accepted`` and ``version_after`` for each checked write.
    """
    writes = _filter_versioned_writes(changes).where(
        "NOT (version_type <=> 'external')"
    )
    # Resolve these writes as updates, since they also require the document to exist.
    outcomes = _resolve_distinct_writes(
        stored, writes.withColumn("op", F.lit("update"))
    )
    return _replace_accepted(
        stored,
        writes,
        outcomes.withColumn("reason", F.nullif("result", F.lit("updated"))),
    )


def replace_if_version_newer(
    stored: DataFrame, changes: DataFrame
) -> tuple[ApplyResult, DataFrame]:
    """Apply external versioning: accept an ``index`` only if its version exceeds the current one (0 if absent).

    Also returns ``seq``, ``accepted`` and ``version_after`` for each checked write. The current version
    is always the highest seen so far, so a running maximum is enough and no replay is needed.
    """
    writes = _filter_versioned_writes(changes).where("version_type = 'external'")
    with_running_max = with_preceding_aggregates(
        writes.select(*_VERSION_COLUMNS).distinct(),
        ADDRESS_COLUMNS,
        ["seq"],
        highest_sent=(F.max, F.col("doc_version")),
    )
    current_version = "greatest(highest_sent, coalesce(stored_version, 0))"
    stored_versions = stored.selectExpr(
        *ADDRESS_COLUMNS, "doc_version AS stored_version"
    )
    outcomes = join_skewed(
        with_running_max, stored_versions, ADDRESS_COLUMNS, "left"
    ).selectExpr(
        "seq",
        f"IF(doc_version > {current_version}, NULL, 'conflict') AS reason",
        f"greatest(doc_version, {current_version}) AS version_after",
    )
    return _replace_accepted(stored, writes, outcomes)


def _resolve_distinct_writes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    return resolve_writes(stored, writes.select(*_VERSION_COLUMNS).distinct())


def _convert_to_edits(writes: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each write to the field edits it would apply if accepted."""
    replacement_edits = {
        name: set_when(F.lit(True), value)
        for name, value in build_document_columns().items()
    }
    cases = [
        (F.expr("op IN ('index', 'create')"), replacement_edits),
        (
            F.expr("op = 'update' AND script IS NULL"),
            build_partial_edits() | build_expiry_edits(),
        ),
        (
            F.expr("op = 'update' AND script IS NOT NULL"),
            build_counter_edits() | build_expiry_edits(),
        ),
    ]

    def build_edit_column(name: str) -> Column:
        return F.coalesce(
            *[
                F.when(condition, edits[name])
                for condition, edits in cases
                if name in edits
            ]
        ).alias(name)

    return writes.select(
        "seq",
        *ADDRESS_COLUMNS,
        *extra_columns,
        *map(build_edit_column, [*FULL_DOCUMENT_FIELDS, "views_added"]),
    )


def _filter_versioned_writes(changes: DataFrame) -> DataFrame:
    return changes.where("op = 'index' AND doc_version IS NOT NULL").where(
        is_non_empty("doc_id")
    )


def _replace_accepted(
    stored: DataFrame, writes: DataFrame, outcomes: DataFrame
) -> tuple[ApplyResult, DataFrame]:
    outcomes = materialize(outcomes.select("seq", "reason", "version_after"))
    accepted = writes.withColumns(build_document_columns()).join(
        outcomes.where("reason IS NULL"), "seq"
    )
    latest = get_latest_per_key(
        accepted.select(
            "seq", *ADDRESS_COLUMNS, *FULL_DOCUMENT_FIELDS, "version_after"
        ),
        ADDRESS_COLUMNS,
        "seq",
    )
    result = ApplyResult(
        replace_documents(stored, latest, F.col("patch.version_after")),
        build_rejections(
            writes.join(outcomes.where("reason IS NOT NULL"), "seq"), F.col("reason")
        ).distinct(),
    )
    return result, outcomes.selectExpr(
        "seq", "reason IS NULL AS accepted", "version_after"
    )
