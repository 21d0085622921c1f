"""Helpers for comparing Spark results against reference DuckDB SQL queries."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from martkit.sources.raw import RAW_COLUMNS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the raw tables and return its schema (as Spark types) and rows."""
    with duckdb.connect() as conn:
        for table_name in RAW_COLUMNS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(str(path)).create_view(table_name)
        result = conn.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(tuple(row) for row in df.collect())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, order, types and rows match the query, ignoring row order."""
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} should be {expected_dtypes}"
    actual = collect_sorted(df)
    for got, wanted in zip(actual, _sort_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} should be {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(rows, key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
