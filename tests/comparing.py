"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from newsloom.schemas import INPUT_TABLES

_SQL_TYPES = {"string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_are_close, actual_rows, expected_rows)
    ):
        assert actual_rows == expected_rows


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of ``sql`` on the tables in ``data_dir``."""
    columns = [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        assert columns == [(name, str(dtype)) for name, dtype, *_ in result.description]
        assert_rows_equal(df, result.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each data file under ``folder``."""
    return {file: file.stat().st_mtime_ns for file in folder.rglob("part-*")}


def corrupt_files(folder: Path) -> None:
    """Corrupt the data files under ``folder`` so a test can verify that they are never read."""
    files = get_data_file_mtimes(folder)
    assert files
    for file in files:
        file.write_text("spoiled on purpose")


def _sort_key(row: tuple) -> list:
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is None, value) for value in rounded]


def _rows_are_close(row: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(left, float) and right is not None
            else left == right
        )
        for left, right in zip(row, other, strict=True)
    )
