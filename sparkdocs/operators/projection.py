"""Project documents onto a subset of their fields, preserving the nested structure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def filter_source(
    docs: DataFrame,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    keys: Sequence[str] = ("doc_no",),
) -> DataFrame:
    """Select ``keys`` and the fields that match ``include`` (all if empty) but not ``exclude``.

    A dotted path matches a field and all its nested fields; unknown paths are ignored. A null struct stays
    null. This is a plain projection, so column pruning skips the dropped fields when reading Parquet.
    """

    def matches_any(paths: Sequence[str], field_path: str) -> bool:
        return any(f"{field_path}.".startswith(f"{path}.") for path in paths)

    def project_fields(
        parent: DataFrame | Column, schema: StructType, prefix: str
    ) -> list[Column]:
        columns = []
        for field in schema:
            value = parent[field.name]
            path = prefix + field.name
            if isinstance(field.dataType, StructType):
                if nested_fields := project_fields(value, field.dataType, f"{path}."):
                    columns.append(
                        F.when(value.isNotNull(), F.struct(*nested_fields)).alias(
                            field.name
                        )
                    )
            elif (not include or matches_any(include, path)) and not matches_any(
                exclude, path
            ):
                columns.append(value.alias(field.name))
        return columns

    return docs.select(*keys, *project_fields(docs, docs.drop(*keys).schema, ""))
