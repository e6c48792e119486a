"""Helpers for order-insensitive row comparison and running the reference SQL in DuckDB."""

import hashlib
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from spokehouse.statements import render_statement

DUCKDB_TO_SPARK_TYPE = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each Parquet table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def query_reference_result(
    name: str, source_dir: str, query: str = "SELECT * FROM stated"
) -> list[tuple]:
    """Run ``query`` with the named reference statement exposed as the CTE ``stated``."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(
            f"WITH stated AS ({render_statement(name)}) {query}"
        ).fetchall()


def query_admitted_trips(
    source_dir: str, columns: str, condition: str = "true"
) -> list[tuple]:
    """Select columns or aggregates from the admitted trips that match ``condition``."""
    return query_reference_result(
        "admitted_trips", source_dir, f"SELECT {columns} FROM stated WHERE {condition}"
    )


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows and duplicate counts match, ignoring order and allowing float tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_reference(result_df: DataFrame, name: str, source_dir: str) -> int:
    """Assert that the schema and rows match the named reference SQL, and return the row count."""
    with connect_duckdb(source_dir) as connection:
        relation = connection.sql(render_statement(name))
        spark_types = [DUCKDB_TO_SPARK_TYPE[str(dtype)] for dtype in relation.types]
        assert result_df.dtypes == list(zip(relation.columns, spark_types))
        expected = relation.fetchall()
    assert_same_rows(result_df, expected)
    return len(expected)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
