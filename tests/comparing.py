"""Helpers for comparing Spark results against reference SQL queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(query).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip time zones and nullability constraints, then sort by all columns with floating-point columns last."""
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    normalized = table.cast(pa.schema(zip(table.column_names, dtypes)))
    sort_fields = sorted(
        normalized.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return normalized.sort_by([(field.name, "ascending") for field in sort_fields])


def _find_first_mismatch(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> int | None:
    if actual.equals(expected):
        return None
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=tolerance,
            atol=1e-12,
            equal_nan=True,
        )
        matches = is_close & (
            actual.is_null().to_numpy() == expected.is_null().to_numpy()
        )
    else:
        matches = np.array(
            [a == b for a, b in zip(actual.to_pylist(), expected.to_pylist())]
        )
    return None if matches.all() else int(matches.argmin())


def assert_same_rows(
    actual_df: DataFrame, expected_table: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only floats use the relative tolerance."""
    actual = _normalize_table(actual_df.toArrow())
    expected = _normalize_table(expected_table)
    assert (
        actual.schema == expected.schema
    ), f"got\n{actual.schema}\nwanted\n{expected.schema}"
    min_rows = min(actual.num_rows, expected.num_rows)
    mismatches = [
        _find_first_mismatch(
            actual[name][:min_rows], expected[name][:min_rows], tolerance
        )
        for name in actual.column_names
    ]
    first_mismatch = min(
        (index for index in mismatches if index is not None), default=min_rows
    )
    assert first_mismatch == actual.num_rows == expected.num_rows, (
        f"got {actual.slice(first_mismatch, 1).to_pylist()} among {actual.num_rows} rows, "
        f"wanted {expected.slice(first_mismatch, 1).to_pylist()} among {expected.num_rows}"
    )
