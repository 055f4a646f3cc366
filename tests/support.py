"""Helpers to compare results with DuckDB and to inspect query plans and files."""

import math
import os
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def setting(spark, key: str, value: str):
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(key)
            if previous_value is None
            else spark.conf.set(key, previous_value)
        )


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each table in the folder registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(
    result_df, query: str, folder: str, estimated=(), ignored=()
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query, ignoring row order.

    ``estimated`` columns may differ by 5% or by 2, whichever is larger. ``ignored`` columns are absent from the query.
    """
    actual = result_df.toArrow().drop_columns(list(ignored))
    expected = run_sql(query, folder)
    assert [_get_column_signature(column) for column in actual.schema] == [
        _get_column_signature(column) for column in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual, estimated), _sorted_rows(expected, estimated), strict=True
    ):
        for name in expected_row:
            if name in estimated:
                assert abs(actual_row[name] - expected_row[name]) <= max(
                    2, 0.05 * expected_row[name]
                ), (name, actual_row, expected_row)
            else:
                assert _values_match(actual_row[name], expected_row[name]), (
                    name,
                    actual_row,
                    expected_row,
                )


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df) -> str:
    """Return the formatted physical plan as a string."""
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


def parquet_files(folder) -> list[Path]:
    """Recursively list the Parquet files in a folder, sorted by path."""
    return sorted(
        path
        for path in Path(str(folder).removeprefix("file:")).rglob("*.parquet")
        if path.is_file()
    )


def read_stored_values(files, *columns: str) -> list[tuple]:
    """Read the given columns from Parquet files, preserving the stored row order."""
    tables = (pq.ParquetFile(file).read(columns=list(columns)) for file in files)
    return [
        tuple(row[name] for name in columns)
        for table in tables
        for row in table.to_pylist()
    ]


def _get_column_signature(column: pa.Field) -> tuple[str, str]:
    if pa.types.is_list(column.type):
        return column.name, f"list of {column.type.value_type}"
    return column.name, (
        "timestamp" if pa.types.is_timestamp(column.type) else str(column.type)
    )


def _sorted_rows(table: pa.Table, non_sort_columns) -> list[dict]:
    def sort_key(row: dict) -> list:
        values = (value for name, value in row.items() if name not in non_sort_columns)
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in values
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected
