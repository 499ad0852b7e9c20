"""Read tables with different schemas into a single DataFrame of documents."""

import fnmatch
import itertools
import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdocs.sources.schemas import SCHEMAS
from sparkdocs.sources.tables import read_table, list_table_names, get_table_path

_log = logging.getLogger(__name__)

COLUMNS = ("doc_type", "doc_id", "parent_id", "text", "lang", "url")

# For each collection, maps document columns to source columns where the names differ.
COLUMN_MAPPINGS = {
    "documents": {"doc_type": "source"},
    "pages": {"doc_id": "page_id"},
    "conversations": {"parent_id": "conv_id", "doc_id": "turn", "doc_type": "role"},
}


def find_collections(
    spark: SparkSession, folder: str, names: Sequence[str], ignore_missing: bool = False
) -> tuple[list[str], list[str]]:
    """Resolve table names in a folder and return ``(found, missing)``.

    Missing tables raise an error unless ``ignore_missing`` is set. A name containing ``*`` is a glob
    pattern that matches zero or more tables.
    """
    available = list_table_names(spark, folder)
    expanded = (
        fnmatch.filter(available, name) if "*" in name else [name] for name in names
    )
    requested = dict.fromkeys(itertools.chain.from_iterable(expanded))
    missing = [name for name in requested if name not in available]
    if missing and not ignore_missing:
        raise FileNotFoundError(f"no collection {', '.join(missing)} in {folder}")
    if missing:
        _log.warning("skipping missing collections: %s", ", ".join(missing))
    return [name for name in requested if name in available], missing


def read_collections(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    doc_types: Sequence[str] = (),
    column_mappings: Mapping[str, Mapping[str, str]] = COLUMN_MAPPINGS,
) -> DataFrame:
    """Union the named tables into one DataFrame with ``index_name`` and :data:`COLUMNS`, cast to strings.

    Columns missing from a collection are null. If ``doc_types`` is non-empty, only those types are kept.
    """

    def to_documents(name: str, df: DataFrame) -> DataFrame:
        source_columns = {
            column: column_mappings.get(name, {}).get(column, column)
            for column in COLUMNS
        }
        values = [
            df[source] if source in df.columns else F.lit(None)
            for source in source_columns.values()
        ]
        return df.select(F.lit(name), *[value.cast("string") for value in values]).toDF(
            "index_name", *COLUMNS
        )

    def read(name: str) -> DataFrame:
        return (
            read_table(spark, folder, name)
            if name in SCHEMAS
            else spark.read.parquet(get_table_path(folder, name))
        )

    collection_dfs = [to_documents(name, read(name)) for name in names]
    documents = reduce(
        DataFrame.union, collection_dfs or [to_documents("", spark.range(0))]
    )
    return (
        documents.where(F.col("doc_type").isin(*doc_types)) if doc_types else documents
    )
