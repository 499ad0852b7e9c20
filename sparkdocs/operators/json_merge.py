"""Merge JSON patches into ``attrs``: objects merge key by key, and other values overwrite.

Applying patches sequentially would put all patches for a document into one task. Instead, each patch
is flattened into nodes and merged by aggregation: the latest node at each path is kept, unless a
later non-object value overwrote one of its ancestors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.json_trees import TOO_DEEP, unflatten_json, flatten_json
from sparkdocs.operators.snapshots import ApplyResult, build_rejections
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.ranking import get_latest_per_key
from sparkdocs.plans.scratch import materialize
from sparkdocs.sources.schemas import ADDRESS_COLUMNS


def merge_attrs(docs: DataFrame, changes: DataFrame) -> tuple[ApplyResult, DataFrame]:
    """Apply updates that set ``attrs`` to a JSON object. Also return the nodes of each patched document.

    Stored ``attrs`` that are not a JSON object are treated as an empty object. If the patch or stored JSON
    is nested too deeply to parse, the patch is rejected as ``too deep`` and leaves the document unchanged.
    """
    updates = changes.where(
        "op = 'update' AND script IS NULL AND array_contains(set_fields, 'attrs')"
    )
    parsed = (
        updates.select("seq", *ADDRESS_COLUMNS, "doc.attrs")
        .distinct()
        .withColumn("nodes", flatten_json(F.col("attrs")))
    )
    patches = materialize(
        join_skewed(
            parsed.drop("attrs"),
            docs.select("doc_no", *ADDRESS_COLUMNS),
            ADDRESS_COLUMNS,
            "left",
        )
    )
    target_docs = docs.join(patches.select("doc_no").distinct(), "doc_no", "left_semi")
    originals = materialize(
        target_docs.select("doc_no", flatten_json(F.col("attrs")).alias("nodes"))
    )
    too_deep = F.array_contains("nodes.kind", TOO_DEEP)
    patches = join_skewed(
        patches,
        originals.where(too_deep).selectExpr("doc_no", "true AS sealed"),
        ["doc_no"],
        "left",
    )
    reason = F.when(F.isnull("nodes"), "invalid").when(F.isnull("doc_no"), "missing")
    reason = reason.when(too_deep | F.col("sealed"), TOO_DEEP)
    accepted = patches.where(reason.isNull())
    update_counts = accepted.groupBy("doc_no").agg(F.count("*").alias("updates"))
    nodes = _merge_nodes(originals.join(update_counts, "doc_no", "left_semi"), accepted)
    # Each collected list is bounded by the size of one merged document.
    nodes_per_doc = nodes.groupBy("doc_no").agg(
        F.collect_list(F.struct("path", "kind", "text")).alias("nodes")
    )
    merged = update_counts.join(nodes_per_doc, "doc_no", "left").withColumn(
        "merged", unflatten_json(F.col("nodes"))
    )
    snapshot = docs.join(
        materialize(merged.drop("nodes")), "doc_no", "left"
    ).withColumns(
        {
            "attrs": F.coalesce("merged", "attrs"),
            "doc_version": F.expr("doc_version + coalesce(updates, 0)"),
        }
    )
    return (
        ApplyResult(
            snapshot.select(*docs.columns),
            build_rejections(patches.where(reason.isNotNull()), reason),
        ),
        nodes,
    )


def extract_leaf_values(nodes: DataFrame) -> DataFrame:
    """Return non-object nodes with a dotted ``field_path`` and their scalar value as text or a number."""
    return nodes.where("kind != 'object'").selectExpr(
        "doc_no",
        "array_join(path, '.') AS field_path",
        "IF(kind IN ('long', 'double'), 'number', kind) AS value_kind",
        "IF(kind IN ('string', 'boolean'), text, NULL) AS text_value",
        "IF(kind IN ('long', 'double'), try_cast(text AS DOUBLE), NULL) AS number_value",
    )


def _merge_nodes(originals: DataFrame, patches: DataFrame) -> DataFrame:
    """Return ``doc_no``, ``path``, ``kind`` and ``text`` for each node of the merged documents."""
    base_versions = originals.selectExpr(
        "doc_no", "struct(false AS patch, 0L AS seq) AS at", "nodes"
    )
    all_versions = patches.selectExpr(
        "doc_no", "struct(true AS patch, seq) AS at", "nodes"
    ).union(base_versions)
    latest = materialize(
        get_latest_per_key(
            all_versions.select("doc_no", "at", F.inline_outer("nodes")).where(
                "path IS NOT NULL"
            ),
            ["doc_no", "path"],
            "at",
            F.expr(
                "IF(any(kind = 'object'), max(IF(kind = 'object', NULL, at)), NULL) AS replaced_at"
            ),
        )
    )
    replaced = latest.where("replaced_at IS NOT NULL").selectExpr(
        "doc_no", "path AS above", "replaced_at"
    )
    levels = replaced.selectExpr("doc_no", "size(above) AS level").distinct()
    deeper_nodes = join_skewed(latest, levels, ["doc_no"]).where("level < size(path)")
    ancestors = deeper_nodes.selectExpr(
        "doc_no", "path", "at", "slice(path, 1, level) AS above"
    )
    stale_paths = (
        join_skewed(ancestors, replaced, ["doc_no", "above"])
        .where("at < replaced_at")
        .select("doc_no", "path")
    )
    return latest.join(stale_paths, ["doc_no", "path"], "left_anti").select(
        "doc_no", "path", "kind", "text"
    )
