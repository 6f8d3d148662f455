"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from songwire.schemas import TABLES


def open_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in TABLES:
        path = data_dir / f"{table_name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: Path) -> int:
    """Assert that ``result`` has the same columns, types and rows as ``sql`` run in DuckDB.

    Row order is ignored and floats are compared approximately. Returns the number of rows compared.
    """
    actual = _normalize_timestamps(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    expected = _normalize_timestamps(open_duckdb(data_dir).sql(sql).to_arrow_table())
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == {
            name: pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for name, value in expected_row.items()
        }
    return actual.num_rows


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    def non_float_sort_key(row: dict) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    return sorted(table.to_pylist(), key=non_float_sort_key)
