"""Helpers for comparing results with DuckDB and with each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "observations",
    "new_observations",
    "bronze_lines",
    "csv_lines",
    "ingest_state",
    "ingest_runs",
    "feature_rows",
    "documents",
    "pages",
)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def _normalize_timestamps(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, within floating-point tolerance."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    names = sorted(tables[0].column_names)
    assert names == sorted(tables[1].column_names)
    actual_data, expected_data = (
        [_normalize_timestamps(table[name]) for name in names] for table in tables
    )
    for name, left, right in zip(names, actual_data, expected_data, strict=True):
        assert (
            left.type.id == right.type.id
        ), f"{name} is {left.type}, expected {right.type}"
    actual_data, expected_data = (
        sorted(
            zip(*(column.to_pylist() for column in columns), strict=True), key=_sort_key
        )
        for columns in (actual_data, expected_data)
    )
    assert len(actual_data) == len(expected_data)
    for left, right in zip(actual_data, expected_data, strict=True):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(names, left, right, strict=True)
            if not _values_match(a, b)
        }
        assert (
            not mismatches
        ), f"(actual, expected) {mismatches} in {dict(zip(names, left, strict=True))}"
