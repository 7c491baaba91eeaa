"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

JSON_COLUMNS = ("raw_payload", "topic_categories")


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the tables in a snapshot directory."""
    with duckdb.connect(config={"memory_limit": "4GB"}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(statement).to_arrow_table()


def assert_same_table(
    actual_df: DataFrame, expected: pa.Table, normalize_json: bool = False
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a small floating-point tolerance."""
    actual = actual_df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    actual_rows, expected_rows = (
        _sorted_rows(table, normalize_json) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only `columns`."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table, normalize_json: bool) -> list[tuple]:
    columns = table.to_pydict()
    for name in JSON_COLUMNS:
        if normalize_json and name in columns:
            columns[name] = [_normalize_json(text) for text in columns[name]]
    non_float_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        zip(*columns.values()),
        key=lambda row: repr([row[index] for index in non_float_indices]),
    )


def _normalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _values_equal(got: object, expected: object) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-15)
    return got == expected
