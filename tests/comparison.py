"""Helpers for comparing a job's output with a reference SQL query over the same input tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_columns = {
        name: table[name]
        for name in table.column_names
        if not pa.types.is_floating(table[name].type)
    }
    rounded_float_columns = {
        name: pc.round(table[name], 6)
        for name in table.column_names
        if name not in non_float_columns
    }
    sort_keys = pa.table(non_float_columns | rounded_float_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    result: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        actual_values = actual[name].drop_null().to_numpy()
        expected_values = expected[name].drop_null().to_numpy()
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
