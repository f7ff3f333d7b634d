"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet tables."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa

# Compared with a tolerance: these are products of many doubles, so rounding depends on multiplication order.
INEXACT_COLUMNS = {"survival"}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def _strip_time_zones(table):
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_comparable_rows(table, ordered):
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    return (
        rows
        if ordered
        else sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    )


def assert_matches_sql(df, query, data_dir, check_order=True):
    """Assert that schema and values match the query. By default, also check row order if it has an ``ORDER BY``."""
    actual = _strip_time_zones(df.toArrow())
    expected = _strip_time_zones(connect_duckdb(data_dir).sql(query).to_arrow_table())
    assert list(actual.schema) == list(expected.schema)
    assert actual.num_rows == expected.num_rows
    ordered = check_order and re.search(r"^ORDER BY", query, re.MULTILINE)
    for actual_row, expected_row in zip(
        _to_comparable_rows(actual, ordered), _to_comparable_rows(expected, ordered)
    ):
        for name, left, right in zip(actual.column_names, actual_row, expected_row):
            matches = (
                math.isclose(left, right, rel_tol=1e-12)
                if name in INEXACT_COLUMNS
                else left == right
            )
            assert matches, f"{name} differs:\n{actual_row}\n{expected_row}"
