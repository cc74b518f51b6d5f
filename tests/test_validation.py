"""Test validation rules against hand-written expected results. All invalid values are synthetic."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallygate.functions.parsing import MISSING_TOKENS
from tallygate.functions.reasons import reasons_to_list
from tallygate.functions.times import time_literal
from tallygate.operators import rules
from tallygate.operators.conform import select_valid_rows, parsed_value
from tallygate.operators.validation import Limits, tag_unknown_accounts, validate
from tallygate.schemas import TRANSACTIONS
from tests.rows import (
    NOW,
    account,
    account_feed,
    collect_by_key,
    column,
    transaction_feed,
    txn,
)

NULL = "null_critical_field"
REPEAT = "duplicate_transaction_id"
TYPE = "invalid_transaction_type"
NEGATIVE = "negative_amount"
FUTURE = "future_dated"
LARGE = "amount_over_1000000_threshold"
OLD = "transaction_older_than_5_years"

BUSINESS_CASES = [
    (txn("T01", amount="25.50"), []),
    (txn("T02", amount="0.00"), []),
    (txn("T03", amount="1000000.00", transaction_type="CREDIT"), []),
    (txn("T04", "2024-02-01 00:00:00"), []),
    (txn("T05", "2019-02-02 00:00:00"), []),
    (txn("T06", account_id="A9"), []),
    (txn("T01", "2024-01-09 09:00:00"), [REPEAT]),
    (txn("T08", account_id=None), [NULL]),
    (txn("T09", transaction_type=None), [NULL, TYPE]),
    (txn("T10", transaction_type="debit"), [TYPE]),
    (txn("T11", amount="-0.01"), [NEGATIVE]),
    (txn("T11"), [REPEAT]),
    (txn("T13", amount="1000000.01"), [LARGE]),
    (txn("T14", amount="-1000000.01"), [NEGATIVE, LARGE]),
    (txn("T15", "2024-02-01 00:00:01"), [FUTURE]),
    (txn("T16", "2019-02-01 23:59:59"), [OLD]),
    (txn(None), [NULL]),
    (txn("NA"), [NULL, REPEAT]),
    (txn("T19", None), [NULL]),
    (txn("T20", amount=None), [NULL]),
    (txn("T21", amount="-0.004"), [NEGATIVE]),
    (
        txn(
            "T02",
            "2025-01-01",
            account_id=None,
            amount="-2000000",
            transaction_type="REFUND",
        ),
        [NULL, REPEAT, TYPE, NEGATIVE, FUTURE, LARGE],
    ),
]

STORAGE_CASES = [
    (txn("1", amount="12d"), ["unparseable_amount"]),
    (txn("2", amount="5\n"), ["unparseable_amount"]),
    (txn("3", "2024-02-30 00:00:00"), ["unparseable_transaction_date"]),
    (txn("4", "2024-01-10 09:00:00+10:00"), ["unparseable_transaction_date"]),
    (txn("5", "2024-01-10T09:00:00.25"), []),
    (txn("6", bsb=""), ["null_required_bsb"]),
    (txn("7", merchant_state="NSWX"), ["too_long_merchant_state"]),
    (txn("8", merchant_state="NULL"), []),
    (txn("9", merchant_state="😀😀😀"), []),
    (txn("10", amount="10000000000"), [LARGE, "numeric_overflow_amount"]),
    (txn("11", balance_after="-9999999999.994"), []),
    (txn("12", balance_after="-9999999999.995"), ["numeric_overflow_balance_after"]),
    (
        txn("x" * 37, "2024", account_number=None, balance_after="1e3"),
        [
            "unparseable_transaction_date",
            "unparseable_balance_after",
            "null_required_account_number",
            "too_long_transaction_id",
        ],
    ),
]


def collect_failure_reasons(tagged_df) -> list[list[str]]:
    reasons_df = tagged_df.withColumn("reasons", reasons_to_list(F.col(rules.REASONS)))
    return [
        reasons
        for _, reasons in sorted(
            collect_by_key(reasons_df, "line_id", "reasons").items()
        )
    ]


@pytest.mark.parametrize(
    "cases", [BUSINESS_CASES, STORAGE_CASES], ids=["business", "storage"]
)
def test_tags_each_row_with_all_failure_reasons_in_rule_order(
    spark, either_scale, cases
):
    feed_df = transaction_feed(spark, *[row for row, _ in cases]).repartition(3)
    assert collect_failure_reasons(validate(feed_df, time_literal(NOW))) == [
        expected for _, expected in cases
    ]


def test_splits_batch_into_valid_and_invalid_rows(spark):
    feed_df = transaction_feed(spark, *[row for row, _ in BUSINESS_CASES])
    tagged_df = validate(feed_df, time_literal(NOW))
    valid_df, invalid_df = rules.split(tagged_df)
    assert column(valid_df, "line_id") == [1, 2, 3, 4, 5, 6]
    assert column(invalid_df, "line_id") == list(range(7, 23))
    assert rules.REASONS not in valid_df.columns
    assert tuple(tagged_df.agg(*rules.outcome_counts()).first()) == (22, 6, 16)


def test_reason_codes_include_limits_and_extra_rules_come_last(spark):
    feed_df = transaction_feed(
        spark, txn("1", "2023-01-31", amount="50.01"), txn("2", "2023-02-01")
    )
    has_cents = rules.Rule(
        "has_cents", parsed_value("amount") != F.floor(parsed_value("amount"))
    )
    tagged_df = validate(
        feed_df, time_literal(NOW), Limits(amount=50, age_years=1), [has_cents]
    )
    assert collect_failure_reasons(tagged_df) == [
        ["amount_over_50_threshold", "transaction_older_than_1_years", "has_cents"],
        [],
    ]


def test_tags_only_non_null_unmatched_account_ids_as_unknown(spark, either_scale):
    account_ids = ["A1", "A1 ", "a1", None, "N/A"]
    feed_df = transaction_feed(
        spark, *[txn(str(i), account_id=a) for i, a in enumerate(account_ids)]
    )
    tagged_df = validate(feed_df, time_literal(NOW))
    reasons = collect_failure_reasons(
        tag_unknown_accounts(tagged_df, account_feed(spark, account("A1")))
    )
    assert reasons == [
        [],
        ["unknown_account_id"],
        ["unknown_account_id"],
        [NULL],
        [NULL],
    ]


def test_converts_missing_tokens_to_null_without_trimming(spark):
    descriptions = [*MISSING_TOKENS, " NA", "none"]
    feed_df = transaction_feed(
        spark, *[txn("1", description=text) for text in descriptions]
    )
    actual = column(select_valid_rows(feed_df, TRANSACTIONS), "description")
    assert actual == [" NA", "none"] + [None] * len(MISSING_TOKENS)


def test_rounds_half_cents_away_from_zero(spark):
    feed_df = transaction_feed(spark, txn("1", amount="0.005", balance_after="-2.675"))
    row = select_valid_rows(feed_df, TRANSACTIONS).first()
    assert (row.amount, row.balance_after) == (Decimal("0.01"), Decimal("-2.68"))


def test_default_applies_to_missing_column_but_not_missing_value(spark):
    feed_df = transaction_feed(spark, txn("1", status=""))
    assert column(select_valid_rows(feed_df, TRANSACTIONS), "status") == [None]
    assert column(
        select_valid_rows(feed_df.drop("status"), TRANSACTIONS), "status"
    ) == ["SETTLED"]


def test_rejects_reason_code_containing_delimiter(spark):
    with pytest.raises(ValueError, match="reason code"):
        rules.Rule("a;b", F.lit(True))


def test_rejects_timezone_aware_run_time(spark):
    with pytest.raises(ValueError, match="no zone"):
        time_literal(datetime(2024, 2, 1, tzinfo=timezone.utc))
