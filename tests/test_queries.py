"""Tests each query against its reference SQL on typical, edge-case, all-null and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tallygate.queries import sql
from tallygate.queries.catalogue import catalogue
from tests.support import as_if_vast, assert_matches_sql, get_physical_plan

QUERIES = catalogue()
STATEMENTS = sql.load_statements()

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def check(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], folder)
    else:
        # Queries without reference SQL have their results verified in their own test modules.
        result_df.toArrow()


@pytest.fixture(
    scope="module", params=["usual", "awkward", "awkward-as-if-vast", "blank", "empty"]
)
def checks(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected checks on one dataset concurrently, as each small query uses one core."""
    dataset_name, _, scale = request.param.partition("-")
    folder = request.getfixturevalue(f"{dataset_name}_data")
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query"
        and item.callspec.params["checks"] == request.param
    ]
    with as_if_vast(spark) if scale else nullcontext(), ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(check, spark, name, folder) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()


def test_every_sql_statement_has_matching_query():
    assert set(STATEMENTS) <= set(QUERIES)


def test_sql_comparison_detects_one_cent_difference(spark, usual_data):
    altered_expr = "(change + if(sequence_no = 1, 0.01, 0))::"
    altered_sql = STATEMENTS["signed_amount"].replace("change::", altered_expr)
    with pytest.raises(AssertionError):
        assert_matches_sql(
            QUERIES["signed_amount"](spark, usual_data), altered_sql, usual_data
        )
