"""Shred a column of JSON objects into typed columns, without a predefined schema.

Everything runs in the JVM: each string is parsed once into a variant, and ``variant_explode`` flattens objects
and arrays one level at a time. The merged schema is a DataFrame with one row per path rather than a single value,
so it scales to any number of keys.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.json_values import DUPLICATE_KEYS_CONF, as_object, parse_value
from sparkdocs.plans.balance import join_skewed, ensure_parallelism
from sparkdocs.plans.scratch import materialize
from sparkdocs.session import configured

SCALAR_TYPES = ("string", "boolean", "long", "double")

# Parquet's native variant shredding may store 1.0 as 1, which would change its inferred type.
_UNSHREDDED_VARIANT_SETTINGS = {
    **DUPLICATE_KEYS_CONF,
    "spark.sql.variant.writeShredding.enabled": "false",
    "spark.sql.variant.inferShreddingSchema": "false",
}

# Nesting levels flattened by the first pass (enough for most documents) and by each later pass.
_FIRST_LEVELS, _FURTHER_LEVELS = 4, 12

# Paths nested deeper than this are not extracted into columns.
_MAX_COLUMN_DEPTH = 16


@dataclass(frozen=True)
class Shredded:
    """A JSON column flattened into scalar values, with its inferred schema.

    A scalar's ``steps`` are the keys on its path, with null for each array level. Its ``field_path`` formats
    them as in ``a[].b``, so a key containing a dot has the same path as the equivalent nested keys.
    For duplicate keys, the last value wins. JSON nulls and empty containers produce no scalar rows.
    """

    # ``row_id`` with either the parsed ``root`` of a JSON object or, for any other input, the raw ``text``.
    parsed: DataFrame
    # ``row_id``, ``steps``, ``field_path``, ``positions``, ``kind`` and one value column per scalar type.
    scalars: DataFrame
    # ``field_path``, its merged ``field_type``, and one count per scalar type.
    schema: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, id_column: str, json_column: str) -> "Shredded":
        """Shred the non-null values of a JSON column. Rows and ids are not deduplicated."""
        json_df = ensure_parallelism(
            rows.select(
                F.col(id_column).alias("row_id"), F.col(json_column).alias("text")
            ).dropna(subset="text")
        )
        with configured(rows.sparkSession, _UNSHREDDED_VARIANT_SETTINGS):
            with_root = json_df.withColumn(
                "root", F.when(F.col("text").rlike(r"\A\s*\{"), parse_value("text"))
            )
            parsed = materialize(
                with_root.withColumn("text", F.when(F.isnull("root"), F.col("text")))
            )
            scalars = _flatten_to_scalars(parsed.where("root IS NOT NULL"))
        return cls(parsed, scalars, materialize(_merge_field_types(scalars)))

    def unreadable(self) -> DataFrame:
        """Return ``row_id`` and ``text`` for input that is not a JSON object or exceeds Spark's 1,000 nesting levels."""
        return self.parsed.where("text IS NOT NULL").select("row_id", "text")

    def values(self) -> DataFrame:
        """Return one row per scalar, with its value in the column for its ``field_type`` (its own type if mixed)."""
        typed = join_skewed(
            self.scalars, self.schema.select("field_path", "field_type"), ["field_path"]
        )
        target_type = F.expr("IF(field_type = 'mixed', kind, field_type)")
        values = [
            F.when(target_type == dtype, F.col(f"{dtype}_value")).alias(
                f"{dtype}_value"
            )
            for dtype in SCALAR_TYPES
        ]
        return typed.select("row_id", "field_path", "positions", "field_type", *values)

    def table(self, max_columns: int = 500) -> DataFrame:
        """Return one row per object, with ``row_id`` and a typed column named after each path.

        A path through arrays yields arrays of the same shape, and a mixed-type path a struct with one field per type.
        Names that collide case-insensitively get a numeric suffix. Only the ``max_columns`` most frequent paths are
        extracted; if any path is omitted, the full object is also kept in the variant column ``_source``.
        """
        path_counts = (
            self.scalars.groupBy("field_path", "steps")
            .count()
            .join(self.schema, "field_path")
        )
        fields = path_counts.orderBy(F.desc("count"), "steps").take(max_columns + 1)
        selected_fields = [
            field
            for field in fields[:max_columns]
            if len(field.steps) <= _MAX_COLUMN_DEPTH
        ]
        columns = []
        used_names = {"row_id", "_source", ""}
        for field in sorted(selected_fields, key=lambda field: field.field_path):
            name, suffix = field.field_path, 1
            while name.lower() in used_names:
                suffix += 1
                name = f"{field.field_path}#{suffix}"
            used_names.add(name.lower())
            columns.append(
                _extract_at_path(
                    F.col("members")[field.steps[0]], field.steps[1:], field.field_type
                ).alias(name)
            )
        source_columns = (
            [F.col("root").alias("_source")]
            if len(selected_fields) < len(fields)
            else []
        )
        objects = self.parsed.where("root IS NOT NULL").withColumn(
            "members", as_object(F.col("root"))
        )
        return objects.select("row_id", *columns, *source_columns)


def _flatten_to_scalars(objects: DataFrame) -> DataFrame:
    """Flatten objects until no containers remain. Each pass reads only the containers left by the previous one."""
    initial_exprs = [
        "CAST(array() AS ARRAY<STRING>) AS steps",
        "CAST(array() AS ARRAY<INT>) AS positions",
    ]
    containers = objects.selectExpr("row_id", "root AS node", *initial_exprs)
    levels = _FIRST_LEVELS
    passes = []
    while not passes or not containers.isEmpty():
        nodes = containers
        for _ in range(levels):
            nodes = _explode_containers(nodes)
        node_type, node = F.col("kind"), F.col("node")
        values = {
            f"{dtype}_value": _cast_value(node, node_type, dtype)
            for dtype in SCALAR_TYPES
        }
        typed_nodes = nodes.withColumn("kind", _infer_type(node)).withColumns(values)
        passes.append(
            materialize(
                typed_nodes.withColumn("node", F.when(node_type == "container", node))
            )
        )
        containers = (
            passes[-1]
            .where("kind = 'container' AND is_new")
            .select(*containers.columns)
        )
        levels = _FURTHER_LEVELS
    path_expr = "substring(array_join(transform(steps, step -> coalesce('.' || step, '[]')), ''), 2)"
    path_columns = {
        "field_path": F.expr(path_expr),
        "positions": F.array_join(F.col("positions").cast("array<string>"), ","),
    }
    return (
        reduce(DataFrame.union, passes)
        .where(F.col("kind").isin(*SCALAR_TYPES))
        .drop("node")
        .withColumns(path_columns)
    )


def _explode_containers(nodes: DataFrame) -> DataFrame:
    """Explode each non-empty container into its children, flagged ``is_new``, and keep all other nodes."""
    children = nodes.sparkSession.tvf.variant_explode_outer(F.col("node").outer())
    return nodes.lateralJoin(children).selectExpr(
        "row_id",
        "pos IS NOT NULL AS is_new",
        "IF(pos IS NULL, node, value) AS node",
        "IF(pos IS NULL, steps, array_append(steps, key)) AS steps",
        "IF(pos IS NULL OR key IS NOT NULL, positions, array_append(positions, pos)) AS positions",
    )


def _infer_type(node: Column) -> Column:
    """Return the node's type: one of :data:`SCALAR_TYPES`, ``container``, or null for a JSON null."""
    # Keyed by the prefix of Spark's variant type name. Spark parses 1.0 and very large integers as decimals.
    type_by_prefix = {
        "STR": "string",
        "BOO": "boolean",
        "BIG": "long",
        "DEC": "double",
        "DOU": "double",
    }
    type_by_prefix |= {"OBJ": "container", "ARR": "container"}
    return F.map_from_arrays(
        F.lit([*type_by_prefix]), F.lit([*type_by_prefix.values()])
    )[F.substring(F.schema_of_variant(node), 1, 3)]


def _cast_value(node: Column, node_type: Column, target_type: str) -> Column:
    """Cast a node to ``target_type``, or return null on a type mismatch. Only long to double is coerced."""
    return F.when(
        (
            node_type.isin("long", "double")
            if target_type == "double"
            else node_type == target_type
        ),
        node.try_cast(target_type),
    )


def _merge_field_types(scalars: DataFrame) -> DataFrame:
    counts = [
        F.count_if(F.col("kind") == dtype).alias(f"{dtype}_count")
        for dtype in SCALAR_TYPES
    ]
    seen_types = F.concat_ws(
        " ", *[F.when(F.col(f"{dtype}_count") > 0, dtype) for dtype in SCALAR_TYPES]
    )
    merged_type = (
        F.when(seen_types.isin(*SCALAR_TYPES), seen_types)
        .when(seen_types == "long double", "double")
        .otherwise("mixed")
    )
    return (
        scalars.groupBy("field_path").agg(*counts).withColumn("field_type", merged_type)
    )


def _extract_at_path(node: Column, steps: list[str | None], field_type: str) -> Column:
    """Extract the typed value at the path given by ``steps``."""
    if steps and steps[0] is None:
        return F.transform(
            node.try_cast("array<variant>"),
            lambda element: _extract_at_path(element, steps[1:], field_type),
        )
    if steps:
        return _extract_at_path(as_object(node)[steps[0]], steps[1:], field_type)
    node_type = _infer_type(node)
    if field_type != "mixed":
        return _cast_value(node, node_type, field_type)
    struct_fields = [
        F.when(node_type == dtype, node.try_cast(dtype)).alias(f"{dtype}_value")
        for dtype in SCALAR_TYPES
    ]
    return F.when(node_type.isin(*SCALAR_TYPES), F.struct(*struct_fields))
