"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import os
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickweir.schemas import INPUT_TABLES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.read_parquet(files).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same schema and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-7, 1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def as_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of a column."""
    return sorted(row[column] for row in as_dicts(df.select(column)))


def read_data_files(directory: str) -> dict[str, bytes]:
    """Return the contents of each non-hidden data file in ``directory``, keyed by relative path."""
    paths = {
        str(path.relative_to(directory)): path
        for path in Path(directory).rglob("*part-*")
    }
    hidden_pattern = re.compile(r"(^|/)[_.]")
    return {
        name: path.read_bytes()
        for name, path in paths.items()
        if not hidden_pattern.search(name)
    }


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {name: _normalize_column(table[name]) for name in table.column_names}
    non_float_cols = {
        n: c for n, c in columns.items() if not pa.types.is_floating(c.type)
    }
    float32_cols = {
        n: c.cast(pa.float32()) for n, c in columns.items() if n not in non_float_cols
    }
    sort_keys = pa.table(non_float_cols | float32_cols)
    sort_indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(sort_indices)


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    return column.cast(pa.string()) if pa.types.is_large_string(column.type) else column
