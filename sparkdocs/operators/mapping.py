"""Describe a store's schema: its declared fields and the dynamic fields in the ``attrs`` JSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.json_trees import TOO_DEEP, flatten_json
from sparkdocs.plans.balance import ensure_parallelism
from sparkdocs.plans.ranking import get_latest_per_key
from sparkdocs.plans.scratch import materialize

# Spark type to mapping field type. Unlisted types keep their Spark name.
_FIELD_TYPES = {
    "bigint": "long",
    "int": "long",
    "float": "double",
    "timestamp": "date",
    "timestamp_ntz": "date",
}

# 2**14 registers give HyperLogLog a standard error of about 0.8%.
_SKETCH_BITS = 14


def profile_fields(docs: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return the field type, non-null count and approximate distinct count per index and dotted path.

    All fields are profiled in one scan, which shuffles only counters and sketches.
    """

    def build_profile(path: str, spark_type: str):
        hashed = F.when(F.col(path).isNotNull(), F.xxhash64(path))
        return F.struct(
            F.lit(path).alias("field_path"),
            F.lit(_FIELD_TYPES.get(spark_type, spark_type)).alias("field_type"),
            F.count("*").alias("doc_count"),
            F.count(path).alias("filled_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )

    profiles = [
        build_profile(path, spark_type)
        for path, (_, spark_type) in zip(paths, docs.select(*paths).dtypes)
    ]
    return (
        docs.groupBy("index_name")
        .agg(F.array(*profiles).alias("fields"))
        .select("index_name", F.inline("fields"))
    )


def infer_mapping(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Infer the dynamic field mapping per index and type. Also return each ``doc_no`` with unparseable ``attrs``.

    The lowest ``doc_no`` containing a field determines its ``field_type``. Values of other types count as conflicts.
    """
    field_keys = ["index_name", "doc_type", "field_path"]
    # Each unparseable document gets its own group, so one pass over the JSON produces both results.
    type_counts = materialize(
        _extract_leaf_fields(docs, ["doc_no", "index_name", "doc_type"])
        .groupBy(
            *field_keys,
            "value_kind",
            F.expr("IF(unreadable, doc_no, NULL) AS unreadable_no"),
        )
        .agg(F.count("*").alias("values"), F.min("doc_no").alias("first_no"))
    )
    first_seen_order = F.struct(F.bitwise_not("first_no"), "value_kind")
    valid_type_counts = type_counts.where("unreadable_no IS NULL")
    inferred_types = get_latest_per_key(
        valid_type_counts,
        field_keys,
        first_seen_order,
        F.sum("values").alias("value_count"),
    )
    return (
        inferred_types.selectExpr(
            *field_keys,
            "value_kind AS field_type",
            "value_count",
            "value_count - values AS conflict_count",
        ),
        type_counts.where("unreadable_no IS NOT NULL").selectExpr(
            "unreadable_no AS doc_no", "index_name", "doc_type"
        ),
    )


def detect_schema_drift(
    docs: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Find fields and value types in incoming documents that are absent from the index's stored documents.

    Also return the ``seq`` of each change and the ``doc_no`` of each document with unparseable ``attrs``.
    """
    incoming_docs = (
        changes.where("op IN ('index', 'create')")
        .select("seq", "index_name", "doc.attrs")
        .distinct()
    )
    field_keys = ["index_name", "field_path"]
    incoming_fields = materialize(
        _extract_leaf_fields(incoming_docs, ["seq", "index_name"])
        .groupBy(
            *field_keys,
            "value_kind",
            F.expr("IF(unreadable, seq, NULL) AS unreadable_seq"),
        )
        .agg(
            F.count_distinct("seq").alias("change_count"),
            F.min("seq").alias("first_seq"),
        )
        .withColumnRenamed("unreadable_seq", "seq")
    )
    existing_fields = materialize(
        _extract_leaf_fields(docs, ["doc_no", "index_name"])
        .groupBy(*field_keys, F.expr("IF(unreadable, doc_no, NULL) AS doc_no"))
        .agg(F.collect_set("value_kind").alias("kinds"))
    )
    drift = (
        incoming_fields.where("seq IS NULL")
        .join(existing_fields, field_keys, "left")
        .where("kinds IS NULL OR NOT array_contains(kinds, value_kind)")
        .withColumn("drift", F.expr("IF(kinds IS NULL, 'new_field', 'new_type')"))
        .select(*field_keys, "value_kind", "drift", "change_count", "first_seq")
    )
    all_fields = incoming_fields.unionByName(existing_fields, allowMissingColumns=True)
    return drift, all_fields.where("coalesce(seq, doc_no) IS NOT NULL").select(
        "seq", "doc_no", "index_name"
    )


def _extract_leaf_fields(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``field_path`` and ``value_kind`` per leaf of ``attrs``, or one ``unreadable`` row if it is not a JSON object."""
    nodes = ensure_parallelism(docs.where("attrs IS NOT NULL")).select(
        *columns, flatten_json(F.col("attrs")).alias("nodes")
    )
    return (
        nodes.selectExpr(*columns, "explode(coalesce(nodes, array(NULL))) AS node")
        .where("node IS NULL OR node.kind NOT IN ('object', 'null')")
        .selectExpr(
            *columns,
            f"node IS NULL OR node.kind = '{TOO_DEEP}' AS unreadable",
            "array_join(node.path, '.') AS field_path",
            "node.kind AS value_kind",
        )
    )
