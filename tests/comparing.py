"""Helpers for comparing Spark results with expected rows from DuckDB or a test."""

from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.queries.inputs import TABLES, get_table_path

TOLERANCE = 1e-9


def connect_duckdb(
    data_dir: str, tables: Iterable[str] = TABLES
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in tables:
        connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding errors do not change the row order."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``TOLERANCE``."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            is_match = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=TOLERANCE,
                atol=TOLERANCE,
            )
        else:
            is_match = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_match
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first {actual_col[mismatches[0]]} instead of {expected_col[mismatches[0]]}"
            f" in {actual.slice(mismatches[0], 1).to_pylist()}"
        )
