"""Compare Spark results with expected rows or a reference DuckDB query."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.read_parquet(str(files)).create_view(table.stem)
    return connection


def fetch_sql_rows(statement: str, folder: Path | str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(statement).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def track_row_reads(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing ``read_counter`` each time a row is computed."""

    def count_rows(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def assert_matches_sql(actual: DataFrame, statement: str, folder: Path | str) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement)
        types = [_SPARK_TYPES[str(column_type)] for column_type in expected.types]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or row collections have the same rows, ignoring order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [repr(v) for v in row if type(v) is not float]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-6)
    return got == wanted
