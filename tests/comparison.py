"""Helpers for comparing Spark results with reference queries run in DuckDB."""

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwright.plans.directory import discover_queries, get_query_sql
from stockwright.sources.schemas import INPUT_SCHEMAS


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``input_dir``."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            path = f"{input_dir}/{table}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def compute_expected_result(input_dir: str, query_name: str) -> pa.Table:
    """Run a built-in query's reference SQL against the tables in ``input_dir``."""
    return run_sql(input_dir, get_query_sql(discover_queries()[query_name]))


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_columns_first = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in exact_columns_first])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if left.equals(right):
            continue
        if pa.types.is_floating(left.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-10, atol=1e-9
            )
            matches |= left.is_null().to_numpy() & right.is_null().to_numpy()
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)
                ]
            )
        index = int(np.argmin(matches))
        assert (
            matches.all()
        ), f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
