"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stayledger.definitions import LIBRARY, DefinitionRegistry
from stayledger.schemas import TABLE_COLUMNS

DEFINITIONS = DefinitionRegistry(LIBRARY)

_SPARK_TYPE_OF = {"varchar": "string", "integer": "int"}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each source table in the directory."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        if (path := Path(source_dir, f"{name}.parquet")).exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def run_reference_query(name: str, source_dir: str) -> duckdb.DuckDBPyRelation:
    return connect(source_dir).sql(DEFINITIONS.statement(name))


def assert_matches_reference(actual_df: DataFrame, name: str, source_dir: str) -> None:
    assert_matches(actual_df, run_reference_query(name, source_dir))


def assert_matches(actual_df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    dtypes = [str(dtype).lower() for dtype in expected.types]
    assert actual_df.dtypes == [
        (name, _SPARK_TYPE_OF.get(dtype, dtype))
        for name, dtype in zip(expected.columns, dtypes)
    ]
    assert_same_rows(
        zip(*actual_df.toArrow().to_pydict().values()), expected.fetchall()
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple[list[str], list[float]]:
    """Build a sort key that compares floats last, so rounding errors don't affect row order."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        math.inf if math.isnan(value) else round(value, 6)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
