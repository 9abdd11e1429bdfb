"""Order-insensitive comparison of Spark results against DuckDB results or expected rows."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from nightledger.schemas import ENTITIES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each export in ``data_dir``."""
    connection = duckdb.connect()
    for table in (*ENTITIES, "landing_lines"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query on the exports in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert df.columns == result.columns
        assert_same_rows(df, result.fetchall())


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return (
            [isinstance(value, float) for value in row],
            exact_values,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
