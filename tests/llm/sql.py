from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.llm.corpus import COLUMNS
from tests.support import assert_same_rows, collect_tuples


def assert_matches_sql(result_df: DataFrame, statement: str, folder: str) -> None:
    """Assert that the result's leading columns match DuckDB's output in names, types and rows."""
    with duckdb.connect() as connection:
        for name, columns in COLUMNS.items():
            connection.register(
                name, pq.read_table(f"{folder}/{name}.parquet", columns=[*columns])
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = result_df.toArrow().select(range(expected.num_columns))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
