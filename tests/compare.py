"""Helpers for comparing Spark, DuckDB and plain Python results, ignoring row order."""

import contextlib
import datetime
import math
import re
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from spokecast.sources.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in (*TABLE_SCHEMAS, "documents"):
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def to_rows(result) -> list[tuple]:
    """Convert a Spark, Arrow or DuckDB table or a list to tuples, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    elif isinstance(result, duckdb.DuckDBPyRelation):
        result = result.fetchall()
    return [_normalize_value(row) for row in result]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows, including duplicates, within floating-point tolerance."""
    actual, expected = (
        sorted(to_rows(result), key=_row_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, query: str, data_dir, at_least: int = 0
) -> None:
    """Assert that a job's result has the same columns and rows as the reference query on the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert result.schema.names == expected.columns
        expected = to_rows(expected)
    assert len(expected) >= at_least
    assert_same_rows(result, expected)


def run_jobs_concurrently(run_job, jobs) -> dict[object, Future]:
    """Run jobs concurrently and return their completed futures. On small tables, one job leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(plan: str) -> list[str]:
    """Return a plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@contextlib.contextmanager
def recorded_plans():
    """Yield a list that captures the physical plan of every DataFrame checkpointed or written, in any thread."""
    plans = []

    def patch_method(cls, method_name: str, get_df):
        original = getattr(cls, method_name)

        def record_plan(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        return mock.patch.object(cls, method_name, record_plan)

    with (
        patch_method(ClassicDataFrame, "checkpoint", lambda df: df),
        patch_method(DataFrameWriter, "parquet", lambda writer: writer._df),
        patch_method(DataFrameWriter, "csv", lambda writer: writer._df),
    ):
        yield plans


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding error cannot pair up the wrong rows."""
    values = list(_flatten(row))
    exact_values = [
        (value is None, value) for value in values if not isinstance(value, float)
    ]
    return repr(exact_values), [value for value in values if isinstance(value, float)]


def _flatten(value):
    if isinstance(value, tuple):
        for item in value:
            yield from _flatten(item)
    else:
        yield value


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
