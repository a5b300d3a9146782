"""Compare a Spark result with its SQL definition, run by DuckDB on the same files."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.definitions import load_definitions
from tickloom.sources.tables import TABLES, table_path


@cache
def definitions() -> dict[str, str]:
    return load_definitions()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors do not affect the order."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_column_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )

    def sort_key(value) -> tuple:
        return (0,) if value is None else (2,) if value != value else (1, value)

    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in sort_column_indices]
    )


def _values_match(left, right) -> bool:
    if not (isinstance(left, float) and isinstance(right, float)):
        return left == right
    if left.is_integer() and right.is_integer() and abs(left) < 2**53:
        return left == right
    both_nan = math.isnan(left) and math.isnan(right)
    return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-10)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_tables_equal(result.toArrow(), run_sql(data_dir, sql))
