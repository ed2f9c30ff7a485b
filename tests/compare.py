"""Helpers for comparing a DataFrame's schema and rows with the result of a DuckDB query."""

import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from alluvia.sources.shop import TABLE_SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the shop tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, sorted with nulls first."""
    return _sort_rows(tuple(row) for row in df.collect())


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        rounded = (
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(rows, key=sort_key)


def _normalize_rows(rows, column_names: list[str]) -> list[tuple]:
    def normalize_value(column_name: str, value):
        is_json = column_name.endswith("_json") and value is not None
        return json.dumps(json.loads(value), sort_keys=True) if is_json else value

    return _sort_rows(tuple(map(normalize_value, column_names, row)) for row in rows)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-13)
    return one == other


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` matches the result of ``sql`` over ``data_dir``. Return the row count."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, spark_types))
        assert (
            df.dtypes == expected_dtypes
        ), f"\ngot    {df.dtypes}\nwanted {expected_dtypes}"
        expected = _normalize_rows(result.fetchall(), df.columns)
    actual = _normalize_rows(df.collect(), df.columns)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{df.columns}\ngot    {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
    return len(actual)
