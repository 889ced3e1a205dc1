"""Helpers for comparing tabular results across engines."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with UTC timestamps."""
    table = df.select(*columns or df.columns).toArrow()
    return [tuple(row.values()) for row in _sort_table(table).to_pylist()]


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to a sorted pandas DataFrame with timezone-naive UTC timestamps."""
    return _normalise_table(result).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats are compared within `tolerance`.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    actual, expected = _normalise_table(actual), _normalise_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name], tolerance)


def _assert_same_values(name: str, actual, expected, tolerance: float) -> None:
    while pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls in {name}"
    )
    actual = actual.drop_null().to_numpy()
    expected = expected.drop_null().to_numpy()
    if actual.dtype.kind == "f":
        np.testing.assert_allclose(
            actual, expected, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected, name)


def _normalise_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return _sort_table(pa.table(columns, table.column_names))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-nested columns, with floats last so rounding does not affect the order."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
