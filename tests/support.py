"""Helpers for building small tables and comparing results."""

from collections.abc import Callable, Iterable, Mapping
from contextlib import AbstractContextManager
from datetime import UTC, date, datetime, timedelta
from math import isclose, isnan
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from vacanta.queries.sql import statement
from vacanta.session import overridden
from vacanta.sources.tables import TABLES, table_path


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 1 January 2025."""
    return date(2024, 12, 31) + timedelta(day_number)


def utc_timestamp(day_number: int = 1, **offset: float) -> datetime:
    """Return midnight UTC on ``day(day_number)`` plus the given ``timedelta`` offset."""
    return datetime(2024, 12, 31, tzinfo=UTC) + timedelta(day_number, **offset)


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), TABLES[name])


def create_df(spark: SparkSession, rows: Iterable[tuple], *columns: str) -> DataFrame:
    """Create a DataFrame from tuples, inferring column types from the values."""
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows), strict=True))))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given input tables as Parquet and return the data directory."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), table_path(str(folder), name))
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    values = [tuple(row.values()) for row in collect_dicts(selected_df)]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(
    spark: SparkSession, expression: Column, **inputs: pa.Array | list
) -> list:
    """Evaluate an expression on the given input columns and return the results in row order."""
    df = spark.createDataFrame(pa.table(inputs))
    return df.select(expression.alias("result")).toArrow()["result"].to_pylist()


def check_cases(
    spark: SparkSession, function: Callable[[Column], Column], cases: Mapping
) -> None:
    """Assert that the column function maps each key in ``cases`` to its expected value."""
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, function(F.col("input")), input=list(cases)),
            )
        )
        == cases
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def simulate_crash(
    target_class: type, method_name: str, after: bool = False
) -> AbstractContextManager:
    """Patch a method to raise ``SimulatedCrash``. If ``after`` is set, call the original first."""
    original = getattr(target_class, method_name)

    def crash(*args: object, **kwargs: object) -> None:
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    return patch.object(target_class, method_name, crash)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node: object) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the named SQL query's result."""
    expected = run_sql(statement(query_name), data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order and small floating-point differences."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        mismatches = {
            name: value
            for name, value in actual_row.items()
            if not _values_equal(value, expected_row[name])
        }
        assert not mismatches, f"got {mismatches} where {expected_row} was expected"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> list[str]:
    def format_value(value: object) -> str:
        if isinstance(value, datetime):
            return value.astimezone(UTC).isoformat()
        return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)

    return [format_value(value) for value in row.values()]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=1e-11) or (
            isnan(actual) and isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
