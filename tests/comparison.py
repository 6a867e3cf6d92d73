"""Helpers for comparing Spark results with DuckDB or plain Python reference results."""

from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spikesieve.queries.catalogue import expand_sql


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Only floating-point columns are compared with a tolerance. If ``expected`` is a list, it holds
    one tuple per row and uses the schema of ``actual``.
    """
    actual = _to_arrow(actual)
    if isinstance(expected, list):
        rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(rows, actual.schema)
    expected = _to_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    float_cols = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in float_cols:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            assert (
                actual.slice(index, 1).to_pylist()
                == expected.slice(index, 1).to_pylist()
            )


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def query_grouped_rows(
    statement: str, data_dir: str, *keys: str
) -> dict[tuple, list[dict]]:
    """Run SQL, expanding any shared statements, and group the rows by keys, preserving order."""
    groups = defaultdict(list)
    for row in run_sql(expand_sql(statement), data_dir).to_pylist():
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def query_flagged_series(
    data_dir: str, condition: str = "true"
) -> dict[tuple, list[dict]]:
    """Query DuckDB for the flagged readings that match a condition, grouped by series."""
    statement = f"SELECT * FROM ($shared/landed_flags) WHERE {condition} ORDER BY place"
    return query_grouped_rows(statement, data_dir, "machine_id", "channel_id")
