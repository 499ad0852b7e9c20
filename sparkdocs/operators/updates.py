"""Apply partial updates to stored documents. Updates never insert a document."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.columns import fully_matches, null_as_false
from sparkdocs.operators.counters import has_overflow_risk, find_overflowing_increments
from sparkdocs.operators.percolate import get_matching_tags
from sparkdocs.operators.snapshots import (
    ApplyResult,
    build_patch_assignments,
    reduce_edits,
    merge,
    build_rejections,
    set_when,
    find_unmatched_changes,
)
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.schemas import DOC_FIELDS

_COUNTER_SCRIPT_PATTERN = "view_count *([+-]?)= *([0-9]{1,9})"


def update_fields(stored: DataFrame, changes: DataFrame) -> ApplyResult:
    """Apply non-scripted updates. Each sets the fields listed in ``set_fields``, even if the new value is null."""
    updates = changes.where("op = 'update' AND script IS NULL")
    edits = build_partial_edits() | build_expiry_edits()
    missing = build_rejections(
        find_unmatched_changes(updates, stored), F.lit("missing")
    )
    return ApplyResult(_apply_edits(stored, updates, edits), missing.distinct())


def update_counters(stored: DataFrame, changes: DataFrame) -> ApplyResult:
    """Apply updates whose script is ``view_count += n``, ``-= n`` or ``= n``, treating a null count as 0.

    An increment that would overflow 64 bits is rejected as ``overflow``; earlier and later scripts still run.
    """
    scripted = changes.where("op = 'update' AND script IS NOT NULL")
    valid = scripted.where(is_counter_script())
    invalid = build_rejections(scripted.where(~is_counter_script()), F.lit("invalid"))
    missing = build_rejections(find_unmatched_changes(valid, stored), F.lit("missing"))
    rejected = invalid.union(missing)
    if has_overflow_risk(stored):
        counter_edits = valid.withColumns(
            {**build_counter_edits(), "doc_version": F.lit(None).cast("long")}
        )
        overflows = find_overflowing_increments(stored, counter_edits)
        valid = valid.join(overflows, "seq", "left_anti")
        rejected = rejected.union(build_rejections(overflows, F.lit("overflow")))
    return ApplyResult(
        _apply_edits(stored, valid, build_counter_edits() | build_expiry_edits()),
        rejected.distinct(),
    )


def build_partial_edits() -> dict[str, Column]:
    """Build the edit columns of a non-scripted update for :func:`~sparkdocs.operators.snapshots.reduce_edits`."""
    return {
        name: set_when(F.array_contains("set_fields", name), F.col(f"doc.{name}"))
        for name in DOC_FIELDS
    }


def build_expiry_edits() -> dict[str, Column]:
    """Build the edit columns that set the timestamp or TTL when an update provides one."""
    return {name: set_when(F.isnotnull(name), F.col(name)) for name in ("ts", "ttl_ms")}


def is_counter_script() -> Column:
    return null_as_false(fully_matches("script", _COUNTER_SCRIPT_PATTERN))


def build_counter_edits() -> dict[str, Column]:
    """Parse a valid counter ``script`` into edit columns."""
    sign = F.regexp_extract("script", _COUNTER_SCRIPT_PATTERN, 1)
    amount = F.concat(
        sign, F.regexp_extract("script", _COUNTER_SCRIPT_PATTERN, 2)
    ).try_cast("long")
    return {
        "view_count": set_when(sign == "", amount),
        "views_added": F.when(sign != "", amount),
    }


def update_where(
    stored: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to the documents matching ``condition`` and increment their version."""
    values = {**assignments, "doc_version": F.col("doc_version") + 1}
    return stored.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def add_query_tags(
    stored: DataFrame, registered_queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append the tags of matching registered queries to each document, skipping tags it already has.

    Returns the new snapshot, and ``doc_no`` with ``added_tags`` for each changed document.
    """
    additions = materialize(
        get_matching_tags(stored, registered_queries)
        .join(stored, "doc_no")
        .selectExpr(
            "doc_no", "array_except(query_tags, coalesce(tags, array())) AS added_tags"
        )
        .where("size(added_tags) > 0")
    )
    tagged = update_where(
        stored.join(additions, "doc_no", "left"),
        F.col("added_tags").isNotNull(),
        {"tags": F.expr("concat(coalesce(tags, array()), added_tags)")},
    )
    return tagged.select(*stored.columns), additions


def _apply_edits(
    stored: DataFrame, updates: DataFrame, edits: dict[str, Column]
) -> DataFrame:
    fields = [name for name in edits if name in stored.columns]
    patches = reduce_edits(
        updates.withColumns(edits), fields, F.count_distinct("seq").alias("updates")
    )
    version = F.expr("doc_version + patch.updates")
    return merge(
        stored,
        patches,
        {**build_patch_assignments(patches, fields), "doc_version": version},
    )
