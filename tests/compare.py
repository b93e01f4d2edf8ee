"""Helpers for comparing Spark results with reference SQL and expected rows."""

import io
import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path
from threading import Lock

import duckdb
from pyspark.sql import DataFrame

from claimlake.sources.tables import SCHEMAS

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}

_STDOUT_LOCK = Lock()


def connect(folder: str):
    """Open an in-process DuckDB connection with the folder's input tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_sql(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def to_tuples(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot misalign the compared rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 4) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that the result's column names, types and rows match those of ``sql`` run on the folder's tables."""
    with connect(folder) as connection:
        expected_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
        assert result.dtypes == [
            (name, DUCKDB_TYPES.get(dtype, dtype))
            for name, dtype, *_ in expected_schema
        ]
        assert_same_rows(result, connection.sql(sql).fetchall())


def physical_plan(result: DataFrame) -> str:
    """Return the ``explain`` output. Once the result is collected, it includes adaptive query execution changes."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(dfs: Iterable[DataFrame], column: str) -> float:
    """Execute the DataFrames and count the rows in shuffles that output ``column``, to three significant digits."""
    count = 0.0
    for df in dfs:
        df.toArrow()
        plan = physical_plan(df)
        for stage_id, row_count in re.findall(
            r"ShuffleQueryStage \((\d+)\).*rowCount=([^),]+)", plan
        ):
            if re.search(
                rf"\({stage_id}\) ShuffleQueryStage\nOutput.*\b{column}#", plan
            ):
                count += float(row_count)
    return count
