"""Query the schemaless fields in ``attrs``, where values may have any type and the JSON may be malformed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions import json_values
from sparkdocs.functions.predicates import COMPARISONS, compare
from sparkdocs.plans.balance import join_skewed, ensure_parallelism


def extract_typed_fields(docs: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Return ``doc_no``, ``is_object`` and a column per dotted path, null where the value cannot be converted.

    ``field_types`` maps paths to string, double, long, boolean or date. Dots become underscores in column names.
    """
    json_values.allow_duplicate_keys(docs.sparkSession)

    def extract_value(path: str) -> Column:
        root_key, *nested_keys = path.split(".")
        value = F.col("members")[root_key]
        return (
            json_values.get_at_path(value, F.lit(nested_keys)) if nested_keys else value
        )

    column_names = {path: path.replace(".", "_") for path in field_types}
    values = (
        ensure_parallelism(docs)
        .select("doc_no", json_values.parse_object("attrs").alias("members"))
        .withColumns({name: extract_value(path) for path, name in column_names.items()})
    )
    return values.select(
        "doc_no",
        F.col("members").isNotNull().alias("is_object"),
        *[
            json_values.LENIENT_CONVERTERS[field_types[path]](F.col(name)).alias(name)
            for path, name in column_names.items()
        ],
    )


def count_comparisons(docs: DataFrame, saved_searches: DataFrame) -> DataFrame:
    """For each request, count the documents that satisfy ``field_name compare_op q``, and the non-numeric values.

    ``status`` is ``invalid`` if the field is missing or the operator is unknown, and ``failed`` if ``q`` or any
    value is non-numeric and the request is not ``lenient``. Values are pre-aggregated before the join to requests.
    """
    json_values.allow_duplicate_keys(docs.sparkSession)
    requests = saved_searches.select(
        "saved_id",
        "compare_op",
        "lenient",
        F.when(F.col("compare_op").isin(*COMPARISONS), F.col("field_name")).alias(
            "path"
        ),
        json_values.decimal_text(F.col("q")).alias("bound"),
    )
    keys = F.split("path", r"\.")
    paths = requests.select(
        "path", keys[0].alias("key"), F.slice(keys, 2, F.size(keys)).alias("inner")
    ).distinct()
    members = ensure_parallelism(docs).select(
        F.explode(json_values.parse_object("attrs")).alias("key", "member")
    )
    histogram = (
        join_skewed(members, paths, ["key"])
        .select(
            "path",
            F.explode(
                F.array(json_values.get_at_path(F.col("member"), F.col("inner")))
            ).alias("value"),
        )
        .where("value IS NOT NULL AND NOT is_variant_null(value)")
        .groupBy("path", json_values.lenient_double(F.col("value")).alias("number"))
        .agg(F.count("*").alias("docs"))
    )
    is_match = compare(F.col("number"), F.col("compare_op"), F.col("bound"))
    counts = (
        join_skewed(histogram, requests, ["path"])
        .groupBy("saved_id")
        .agg(
            F.sum(F.when(is_match, F.col("docs"))).alias("hits"),
            F.sum(F.when(F.isnull("number"), F.col("docs"))).alias("misfits"),
        )
    )
    status = F.expr("""CASE WHEN path IS NULL THEN 'invalid'
                WHEN lenient IS NOT TRUE AND (bound IS NULL OR misfits > 0) THEN 'failed'
                ELSE 'ok' END""")
    return (
        requests.join(counts, "saved_id", "left")
        .fillna(0, ["hits", "misfits"])
        .withColumn("status", status)
        .selectExpr(
            "saved_id",
            "status",
            "IF(status = 'ok', hits, NULL) AS total",
            "IF(status = 'invalid', NULL, misfits) AS misfit_count",
        )
    )
