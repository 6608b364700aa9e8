"""Helpers for comparing a DataFrame against a reference SQL query."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

SIGNIFICANT_DIGITS = 10


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def to_row_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset for order-independent comparison. Only floating-point values are rounded."""
    columns = [
        (
            [
                value and float(f"{value:.{SIGNIFICANT_DIGITS}g}")
                for value in column.to_pylist()
            ]
            if pa.types.is_floating(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return Counter(zip(*columns))


def get_column_types(table: pa.Table) -> dict[str, str]:
    """Return each column's type. Integers and decimals keep only their scale, because DuckDB widens sums."""

    def normalize_type(dtype: pa.DataType) -> str:
        is_exact = pa.types.is_integer(dtype) or pa.types.is_decimal(dtype)
        return (
            f"exact with {getattr(dtype, 'scale', 0)} places"
            if is_exact
            else str(dtype)
        )

    return {field.name: normalize_type(field.type) for field in table.schema}


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    expected = run_sql(query, data_dir)
    assert actual_df.columns == expected.column_names
    actual = actual_df.toArrow()
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} instead of {get_column_types(expected)}"
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only `columns`."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that both DataFrames have the same rows in any order, comparing only the columns of `expected_df`."""
    assert to_row_multiset(
        actual_df.select(*expected_df.columns).toArrow()
    ) == to_row_multiset(expected_df.toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
