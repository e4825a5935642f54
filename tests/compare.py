"""Helpers for comparing results against DuckDB and pure Python reference implementations."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB result in column names, types and rows (in any order)."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    null_mask = [value is None for value in row]
    return (
        non_floats,
        null_mask,
        [(1, 0) if math.isnan(v) else (0, float(f"{v:.8g}")) for v in floats],
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def find_connected_components(edges: Iterable[tuple]) -> list[list]:
    """Return the connected components as a sorted list of sorted node lists."""
    component_by_node = {}
    for a, b in edges:
        component_a = component_by_node.setdefault(a, {a})
        component_b = component_by_node.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            component_by_node.update(dict.fromkeys(component_b, component_a))
    return sorted(
        sorted(nodes) for node, nodes in component_by_node.items() if node == min(nodes)
    )
