"""Test helpers for reading and writing Parquet tables without Spark and for comparing results."""

import io
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sparkdocs.sources.schemas import SCHEMAS


class Tables:
    """A folder of Parquet tables."""

    def __init__(self, folder: Path):
        self.path = Path(folder)
        self.folder = str(folder)

    @classmethod
    def write(cls, folder: Path, **tables: list[dict]) -> "Tables":
        """Write each table using its declared schema. Columns missing from a row are written as null."""
        for name, rows in tables.items():
            write_file(Path(folder) / f"{name}.parquet", name, rows)
        return cls(folder)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.path / f"{name}.parquet").to_pylist()

    def log(self, name: str) -> list[dict]:
        """Return a table's rows, deduplicated and sorted by the first column."""
        by_id = {next(iter(row.values())): row for row in self.rows(name)}
        return [by_id[key] for key in sorted(by_id)]

    def saved(self, kind: str) -> list[dict]:
        return [row for row in self.rows("saved_searches") if row["kind"] == kind]

    def sql(self, statement: str) -> list[tuple]:
        with duckdb.connect() as connection:
            for table_path in self.path.glob("*.parquet"):
                source = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
            return connection.execute(statement).fetchall()


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    schema_ddl = (
        SCHEMAS[table_name]
        .replace("timestamp_ntz", "timestamp")
        .replace("array<string>", "string[]")
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE shape ({schema_ddl.translate(str.maketrans('<>:', '() '))})"
        )
        schema = pa.table(connection.sql("FROM shape")).schema
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_downstream_operators(plan: str, pattern: str) -> str:
    """Return the plan lines downstream of the first operator matching the pattern, in data flow order."""
    lines = plan[: re.search(pattern, plan).end()].splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    return "\n".join(
        lines[i]
        for i in reversed(range(len(lines) - 1))
        if depths[i] < min(depths[i + 1 :])
    )


@contextmanager
def unreadable(*paths: Path | str) -> Iterator[None]:
    """Temporarily overwrite files with zeros so that any attempt to load them fails."""
    contents = {Path(path): Path(path).read_bytes() for path in paths}
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, (int, float)):
        return (
            math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(value)
            and math.isnan(expected)
        )
    return value == expected or repr(value) == repr(expected)


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [round(value, 4) for value in row if isinstance(value, float)]
    )
