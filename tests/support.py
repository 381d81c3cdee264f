"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from dealscope.sources.schemas import SCHEMAS, column_types

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def append_parquet_file(input_dir: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Append one Parquet file to an input table. Columns missing from a row are written as null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types(table).items()}
    )
    assert {name for row in rows for name in row} <= set(schema.names)
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_inputs(input_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables and return the directory path. Unspecified tables are empty."""
    for table in SCHEMAS:
        append_parquet_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


def read_rows(input_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def run_duckdb_sql(
    sql: str, input_dir: str, tables: Iterable[str] = tuple(SCHEMAS)
) -> pa.Table:
    """Run a DuckDB query over a directory of input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(input_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if the DataFrame has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def index_rows_by_key(result: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Return the rows indexed by the key columns, asserting that each key is unique."""
    rows = collect_rows(result)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[col] for col in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sort_rows(actual.to_pylist()), _sort_rows(expected.to_pylist())
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sort_rows(rows: Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        non_float_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.7e}" for value in row.values() if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
