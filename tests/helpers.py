"""Assertion helpers and utilities for building test data."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import schemas


def day(offset: int) -> date:
    """Return the date `offset` days from a Monday shortly before a DST change and year end."""
    return date(2021, 10, 4) + timedelta(offset)


def make_sales_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a sales DataFrame from (day offset, shop, item, sale) rows."""
    dated_rows = [
        (None if offset is None else day(offset), *rest) for offset, *rest in rows
    ]
    return make_df(spark, dated_rows, schemas.SALES)


def make_df(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


def to_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table if isinstance(table, list) else list(zip(*table.to_pydict().values()))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return to_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns) or None)
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Floats may differ by `tolerance` or rounding error."""
    actual, expected = (
        sorted(to_rows(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_slow_operators(*plans: str) -> None:
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert not any(operator in plan for plan in plans), operator


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> list:
    return [
        (value is None, value) for value in row if not isinstance(value, float | list)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=tolerance)
    return actual == expected
