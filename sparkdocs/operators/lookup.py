"""Look up documents in bulk from a DataFrame of keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.columns import null_as_false
from sparkdocs.functions.options import ALL, parse_comma_list
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.membership import join_wanted


def find_documents(
    docs: DataFrame, keys: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Add a ``doc`` struct with ``doc_no`` and ``columns`` to each key, or null if no document matches.

    A key has ``index_name``, ``doc_id``, ``doc_type`` (null or ``_all`` matches any) and ``parent_id``
    (null matches any). Multiple matches resolve to the lowest ``doc_type``. This happens once per distinct
    key, avoiding a many-to-many join when a frequently requested id exists under many types.
    Very few unrequested documents are shuffled, regardless of the number of keys.
    """
    requested_type = F.nullif(F.col("doc_type"), F.lit(ALL))
    match_flags = F.struct(
        requested_type.isNotNull().alias("by_type"),
        F.col("parent_id").isNotNull().alias("by_parent"),
    )
    distinct_lookups = keys.select(
        "index_name", "doc_id", match_flags.alias("shape")
    ).distinct()
    doc_join_key = _null_safe_join_key(
        F.expr("IF(shape.by_type, doc_type, NULL)"),
        F.expr("IF(shape.by_parent, parent_id, NULL)"),
    )
    matches = (
        join_wanted(docs, distinct_lookups, ["index_name", "doc_id"])
        .groupBy(doc_join_key.alias("_key"))
        .agg(F.min_by(F.struct("doc_no", *columns), "doc_type").alias("doc"))
    )
    keyed_requests = keys.withColumn(
        "_key", _null_safe_join_key(requested_type, F.col("parent_id"))
    )
    return join_skewed(keyed_requests, matches, ["_key"], "left").drop("_key")


def through_aliases(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve aliases in the ``index_name`` column of ``keys`` to concrete index names.

    An index name takes precedence over an alias of the same name. An alias shared by multiple indices
    is ambiguous, so it is left unresolved and matches no document.
    """
    explode_names_expr = (
        "explode(array_append(coalesce(aliases, array()), index_name)) AS name"
    )
    names = catalog.selectExpr("index_name AS meant", explode_names_expr)
    targets = names.groupBy("name").agg(
        F.min("meant").alias("_meant"), F.count_distinct("meant").alias("count")
    )
    unique_targets = targets.where("count = 1").selectExpr(
        "name AS index_name", "_meant"
    )
    resolved = join_skewed(keys, unique_targets, ["index_name"], "left")
    return resolved.withColumn("index_name", F.coalesce("_meant", "index_name")).select(
        *keys.columns
    )


def exists(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``item_id`` and a ``found`` flag for each distinct item."""
    results = find_documents(docs, items).select(
        "item_id", F.col("doc").isNotNull().alias("found")
    )
    return results.distinct()


def get_documents(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("author", "title", "text", "attrs"),
) -> DataFrame:
    """Return ``found``, metadata and ``fields`` for each distinct item. Fields are null if ``with_source`` is false."""
    results = find_documents(
        docs, items.distinct(), ["doc_type", "doc_version", *fields]
    )
    with_source = F.coalesce("with_source", F.lit(True))
    return results.select(
        "item_id",
        F.col("doc").isNotNull().alias("found"),
        "doc.doc_no",
        "doc.doc_type",
        "doc.doc_version",
        *[F.when(with_source, F.col("doc")[name]).alias(name) for name in fields],
    )


def get_sources(docs: DataFrame, items: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return one column per dotted path, named after its last segment, for each distinct item with a match.

    A value is null unless the item's ``source_include`` covers its path and ``source_exclude`` does not.
    """
    matches = find_documents(docs, items.distinct(), paths).where("doc IS NOT NULL")
    with_filters = matches.withColumns(
        {
            "included": F.when(
                F.col("source_include") != "", parse_comma_list("source_include")
            ),
            "excluded": parse_comma_list("source_exclude"),
        }
    )

    def project_field(path: str) -> Column:
        parts = path.split(".")
        path_prefixes = F.lit(
            [".".join(parts[:length]) for length in range(1, len(parts) + 1)]
        )
        is_included = F.col("included").isNull() | F.arrays_overlap(
            "included", path_prefixes
        )
        return F.when(
            is_included & ~null_as_false(F.arrays_overlap("excluded", path_prefixes)),
            F.col("doc")[parts[-1]],
        ).alias(parts[-1])

    return with_filters.select("item_id", *map(project_field, paths))


def _null_safe_join_key(doc_type: Column, parent_id: Column) -> Column:
    """Build an array join key. Nulls compare equal inside arrays, so null wildcards can be part of the key."""
    return F.array("index_name", "doc_id", doc_type, parent_id)
