"""Test helpers for reading tables without Spark and comparing results."""

import io
import math
import re
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from threadwarden.plans.catalog import all_queries


@cache
def table(folder: str, name: str) -> list[dict]:
    """Read all rows of a Parquet table in a data or model directory."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with each table in the directory registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def run_queries_concurrently(
    spark: SparkSession, folder: str, query_names: Iterable[str]
) -> dict[str, Future]:
    """Run queries to completion concurrently, since small queries leave most cores idle.

    Each future holds the result table or the exception raised, e.g. by :func:`check_plan`.
    """

    def run_query(name: str) -> pa.Table:
        return check_plan(all_queries()[name](spark, folder)).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


def check_plan(df: DataFrame) -> DataFrame:
    """Assert the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = (
        df._jdf.queryExecution().executedPlan().treeString(False, False, 0, True, False)
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    return df


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a DataFrame or Arrow table as a list of dicts."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to tuples, with timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(map(_normalize_value, row)) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring row order."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-15, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
