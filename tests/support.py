"""Test helpers for comparing results and simulating crashes."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from mailscope.plans.registry import build_result_sql
from mailscope.scaling.heavy_hitters import HOT_KEY_ROWS_SETTING
from mailscope.schemas import INPUT_TABLE_SCHEMAS

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "2",
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


@contextmanager
def interrupted_at(owner: type, method: str, after_calls: int = 0) -> Iterator[None]:
    """Patch ``method`` to crash after ``after_calls`` completed calls, or on entry by default."""
    original_method = getattr(owner, method)
    results = []

    def call_or_crash(*args: object, **kwargs: object) -> object:
        if after_calls:
            results.append(original_method(*args, **kwargs))
        if len(results) == after_calls:
            raise SimulatedCrash("stopped on purpose")
        return results[-1]

    with mock.patch.object(owner, method, call_or_crash):
        yield


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the input tables in ``data_dir`` as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    return database(data_dir).sql(build_result_sql(name)).to_arrow_table()


def load_indicator_domains(data_dir: str) -> set[str]:
    return set(run_reference_sql("load_indicators", data_dir)["indicator"].to_pylist())


def matches_indicator(host: str, indicators: set[str]) -> bool:
    normalized_host = "." + host.lower().rstrip(".")
    return any(normalized_host.endswith("." + indicator) for indicator in indicators)


def evaluate_column_function(
    spark: SparkSession, column_func: Callable[[Column], Column], texts: Iterable[str]
) -> dict[str, object]:
    """Apply a column function to each text and return the results keyed by input."""
    df = spark.createDataFrame(pa.table({"text": list(texts)}))
    return dict(df.select("text", column_func(df.text)).collect())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, in any row order. Doubles must match to nine significant digits."""
    assert _get_schema_string(actual) == _get_schema_string(expected)
    actual_counts = _bag(actual)
    expected_counts = _bag(expected)
    surplus = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:4]}\nmissing: {missing[:4]}"


def assert_matches_sql(actual_df: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(actual_df.toArrow(), run_reference_sql(name, data_dir))


def _get_schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _bag(table: pa.Table) -> Counter:
    def normalize_value(value: object) -> object:
        if isinstance(value, float):
            return f"{value:.9g}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        zip(*(map(normalize_value, column.to_pylist()) for column in table.columns))
    )
