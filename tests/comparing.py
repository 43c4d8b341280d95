"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import datetime
import importlib
import math
import os

import duckdb
import pyarrow as pa

from reviewscope.operators.joins import BROADCAST_LIMIT_SETTING
from reviewscope.schemas import TABLES

# Disable broadcasting so that every join uses the same strategy as it would on large inputs.
NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_reference_sql(query) -> str | None:
    """Return the DuckDB reference SQL for a named query, or ``None`` if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert_rows(_to_tuples(actual), _to_tuples(expected))


def assert_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and floating-point error. Either argument may be a DataFrame."""
    actual, expected = (
        sorted(map(tuple, _rows(data)), key=_sort_key) for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _same(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(data):
    return data.collect() if hasattr(data, "collect") else data


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime.datetime) else value


def _sort_key(row: tuple):
    exact_values = [
        "" if isinstance(value, (float, list)) else repr(_normalize_value(value))
        for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, (float, list))]


def _same(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_same, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return _normalize_value(got) == _normalize_value(wanted)
