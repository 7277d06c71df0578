"""Test helpers for reading outputs without Spark, injecting failures and comparing results."""

import math
import os
import tracemalloc
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from fitloom import cli
from fitloom.sources.tables import SCHEMAS, table_path

TABLES = ("claims_train", "claims_test", *SCHEMAS)


def read_arrow_table(data_dir: str, name: str) -> pa.Table:
    """Read a Parquet table from ``data_dir`` with PyArrow."""
    return pq.read_table(table_path(str(data_dir), name))


def csv_lines(csv_dir: str | Path) -> list[str]:
    """Read the lines of all CSV part files in filename order, keeping only the first header."""
    parts = [
        part.read_text().splitlines() for part in sorted(Path(csv_dir).glob("part-*"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def run(command: str, *flags: str, **options) -> None:
    """Run a job through the CLI."""
    cli.main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


class Stop(Exception):
    """Raised to simulate the application being killed."""


def crash_on_call(target: object, name: str, call: int = 1):
    """Patch ``target.name`` so that invocation number ``call`` raises ``Stop`` instead of running."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop(f"stopped at {name}")
        return original(*args, **kwargs)

    return mock.patch.object(target, name, wrapper)


def measure_peak_memory(func: Callable[[], object]) -> tuple:
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame, including each operator's input columns."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written as Parquet, CSV or text within the block."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    with ExitStack() as stack:
        for name in ("parquet", "csv", "text"):
            stack.enter_context(
                mock.patch.object(
                    DataFrameWriter,
                    name,
                    with_plan_capture(getattr(DataFrameWriter, name)),
                )
            )
        yield plans


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = table_path(str(data_dir), name)
            if os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.10g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            a == b or _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return left == right


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows in a deterministic order, using float and list columns only as tiebreakers."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [
        tuple(
            value.timestamp() if isinstance(value, datetime) else value for value in row
        )
        for row in result
    ]
    inexact_indices = {
        i
        for row in rows
        for i, value in enumerate(row)
        if isinstance(value, float | list)
    }
    sort_keys = [
        _sort_key([value for i, value in enumerate(row) if i not in inexact_indices])
        for row in rows
    ]
    if len(set(map(repr, sort_keys))) < len(rows):
        sort_keys = [(key, _sort_key(row)) for key, row in zip(sort_keys, rows)]
    return [rows[i] for i in sorted(range(len(rows)), key=sort_keys.__getitem__)]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows in any order, comparing floats with a relative tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if not _is_close(actual_row, expected_row, tolerance):
            diffs = [
                pair
                for pair in zip(actual_row, expected_row, strict=True)
                if not _is_close(*pair, tolerance)
            ]
            raise AssertionError(f"row {str(actual_row)[:100]}: {str(diffs)[:600]}")
    assert len(actual) == len(expected)
