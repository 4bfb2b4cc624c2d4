"""Helpers for collecting and comparing results regardless of row order."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from starload.findings import Findings
from starload.schemas import TABLE_SCHEMAS


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_tuples(df, column)]


def collect_findings(findings: Findings, *columns: str) -> list[tuple]:
    """Read findings from Parquet as a sorted list of tuples."""
    return collect_tuples(SparkSession.active().read.parquet(findings.path), *columns)


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.collect()
    return row.asDict()


def run_sql(
    query: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    """Run a query in DuckDB against the ``tables`` in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def fetch_sql_tuples(query: str, data_dir: str) -> list[tuple]:
    return _arrow_to_tuples(run_sql(query, data_dir))


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> None:
    """Assert that column names, types and values match the DuckDB result, with a small tolerance for doubles only."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir, tables)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _arrow_to_tuples(actual), _arrow_to_tuples(expected), strict=True
    ):
        assert actual_row == expected_row or actual_row == tuple(
            map(_with_tolerance, expected_row)
        )


def _with_tolerance(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )
