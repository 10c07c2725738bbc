"""Helpers for comparing a DataFrame with a DuckDB reference query over the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterlake.schema import INPUT_SCHEMAS


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        # As with Spark, results must not depend on the session time zone.
        connection.sql("SET TimeZone = 'Asia/Kolkata'")
        for name in INPUT_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype) and dtype.tz:
        return pa.timestamp(dtype.unit, "UTC")
    return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype


def _sort_table(table: pa.Table) -> pa.Table:
    table = table.cast(
        pa.schema((field.name, _normalize_type(field.type)) for field in table.schema)
    )
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles may differ by ``tolerance``."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- expected ---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    assert_same_table(df.toArrow(), run_sql(folder, sql))
