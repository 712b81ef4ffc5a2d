"""Compare tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.plans import sql
from tickloom.sources.tables import SCHEMAS


def run_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-9
) -> None:
    """Assert that column names, types, nulls and values match; floats use `atol` and rtol=1e-9."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name], atol)


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, atol: float
) -> None:
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    assert actual.type == expected.type, name
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    actual_values = actual.drop_null().to_numpy()
    expected_values = expected.drop_null().to_numpy()
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=atol, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
