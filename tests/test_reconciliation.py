"""Tests for reconciling a feed against stored transactions."""

from __future__ import annotations

from tallygate.operators.conform import select_valid_rows
from tallygate.reports import reconciliation
from tallygate.schemas import TRANSACTIONS
from tallygate.sources.workspace import materialize
from tests.rows import collect_by_key, transaction_feed, txn
from tests.support import as_if_vast, count_shuffled_rows


def test_reconciliation_shuffles_only_resent_rows(spark, monkeypatch):
    previous_feed_df = transaction_feed(spark, *[txn(f"T{n}") for n in range(500)])
    stored_df = materialize(select_valid_rows(previous_feed_df, TRANSACTIONS))
    feed_df = transaction_feed(
        spark, *[txn(f"T{n}", status="PENDING") for n in range(495, 1000)]
    )
    shuffle_counts = []

    def materialize_spy(df):
        shuffle_counts.append(
            count_shuffled_rows(df, "description") + count_shuffled_rows(df, "stored")
        )
        return materialize(df)

    monkeypatch.setattr(reconciliation, "materialize", materialize_spy)
    with as_if_vast(spark):
        changes_df = reconciliation.resent_changes(feed_df, stored_df)
        assert (
            5 <= sum(shuffle_counts) < 20
            and 5 <= count_shuffled_rows(changes_df, "description") < 20
        )
        changed_columns = collect_by_key(
            changes_df, "transaction_id", "changed_columns"
        )
    assert changed_columns == {f"T{n}": "status" for n in range(495, 500)}
