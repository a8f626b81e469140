"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlake.statements import build_statement

TABLES = (
    "bus_raw_events",
    "bus_events",
    "bus_realtime_status",
    "stations",
    "route_documents",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run an in-process DuckDB query against the tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    return run_sql(build_statement(name), data_dir)


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to timezone-aware UTC datetimes."""
    rows = _to_arrow_table(result).to_pylist()
    return [
        {name: _normalize_to_utc(value) for name, value in row.items()} for row in rows
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as ``explain`` would print it."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that the result's columns, types and rows match the SQL definition ``name``."""
    actual = _to_arrow_table(result)
    expected = run_sql_definition(name, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    actual_rows = _to_sorted_tuples(actual)
    expected_rows = _to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _to_sorted_tuples(result) -> list[tuple]:
    if isinstance(result, DataFrame | pa.Table):
        result = [tuple(row.values()) for row in collect_rows(result)]

    def get_sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(result, key=get_sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted
