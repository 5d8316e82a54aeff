"""Helpers for comparing Spark results with DuckDB queries or other results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pytest import approx

from fundlake.plans import cross_check


def run_named_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run a named DuckDB query against a directory of Parquet tables."""
    return run_sql(cross_check.statement(name), data_dir)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL against a directory of Parquet tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    actual, expected = (_to_sorted_table(rows) for rows in (actual, expected))
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                _estimate_abs_tolerance(expected_col),
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col.cast(actual_col.type)
            ), f"{name} differs"


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as tuples, sorted by every input column, nulls first."""
    sorted_rows = sorted(
        rows.collect(), key=lambda row: [(v is not None, v) for v in row]
    )
    return [tuple(row[name] for name in columns or rows.columns) for row in sorted_rows]


def values(rows: DataFrame, column: str) -> list:
    """Collect one column's values in the same order as :func:`tuples`."""
    return [value for (value,) in tuples(rows, column)]


def close_to(row: tuple, **tolerances: float) -> tuple:
    """Wrap an expected row's numeric values in ``pytest.approx`` with the given tolerances."""
    return tuple(
        approx(v, **tolerances) if isinstance(v, int | float) else v for v in row
    )


@contextmanager
def rows_written(folder: Path) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with row counts of new Parquet files under ``folder``."""
    existing_files = set(folder.rglob("*.parquet"))
    row_counts = []
    yield row_counts
    row_counts += [
        pq.read_metadata(path).num_rows
        for path in set(folder.rglob("*.parquet")) - existing_files
    ]


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _estimate_abs_tolerance(column: pa.ChunkedArray) -> float:
    """Estimate floating-point cancellation error near zero from the column's median magnitude."""
    median_magnitude = pc.approximate_median(pc.abs(column)).as_py() or 0
    return 1e-12 + 1e-11 * median_magnitude


def _to_sorted_table(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])
