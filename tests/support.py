"""Test helpers for comparing results and reading a data directory without Spark."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallygate.operators import joins, key_screen, ordered
from tallygate.queries import sql
from tallygate.queries.dataset import TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Return a statement's rows, first prepending any shared steps on its ``-- uses:`` line."""
    return collect_tuples(run_sql(sql.prepend_shared_steps(statement), data_dir))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, with a small tolerance for floats."""

    def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
        def sort_key(row: tuple) -> tuple[str, str]:
            return repr([value for value in row if not isinstance(value, float)]), repr(
                row
            )

        return sorted(map(tuple, rows), key=sort_key)

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-9)
        return left == right

    actual_rows = sort_rows(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a standalone SQL statement."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names, expected.column_names
    assert actual.schema.types == expected.schema.types, expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def assert_binomial(count: int, trials: int, probability: float) -> None:
    """Assert that a count is within ``5 * stddev + 5`` of the binomial mean."""
    assert (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 5
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def as_if_vast(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths: no auto-broadcast, with salting, key prefiltering and slicing."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "32k",
    }
    with settings(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SALT", 5)
        patch.setattr(joins, "KEY_SAMPLE_FRACTION", 0.5)
        patch.setattr(key_screen, "FEW_KEYS", 0)
        patch.setattr(ordered, "SMALLEST_SLICE", 3)
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the query and count the records written by shuffles that include the given column."""

    def count_shuffle_records(node) -> int:
        children = node.children()
        count = sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            count += node.metrics().apply("shuffleRecordsWritten").value()
        return count

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return count_shuffle_records(plan)
