"""What became of delivered rows, and what insert-only loading behind a mark loses or ignores."""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.reasons import join_codes
from tallygate.operators.conform import to_storage_types, select_valid_rows
from tallygate.operators.joins import skew_join
from tallygate.operators.key_screen import filter_possible_matches
from tallygate.operators.merge import (
    exclude_existing_keys,
    high_water,
    is_after_high_water_mark,
)
from tallygate.operators.projection import with_columns_computed_once
from tallygate.operators.rules import is_good, split
from tallygate.operators.validation import (
    DEFAULT_LIMITS,
    Limits,
    validate,
    validate_each_day,
)
from tallygate.schemas import TRANSACTIONS
from tallygate.sources.workspace import materialize

KEY = TRANSACTIONS.key


def feed_outcomes(
    feed: DataFrame, stored: DataFrame, now: Column, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """The rows and amounts of a batch, per delivery day and what a load would do with them."""
    outcome = (
        F.when(~is_good(), "quarantined")
        .when(F.col("is_stored"), "already_stored")
        .when(is_after_high_water_mark(high_water(stored).scalar()), "loaded")
        .otherwise("late")
    )
    return (
        to_storage_types(validate(feed, now, limits, stored=stored), TRANSACTIONS)
        .withColumn("outcome", outcome)
        .groupBy("batch_date", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum("amount")).alias("amount_total"),
            F.count_if(F.col("amount").isNull()).alias("rows_without_amount"),
        )
    )


def lost_behind_the_mark(
    feed: DataFrame, stored: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """The good rows whose id would still be absent after one run per delivery day.

    Nothing is loaded to find out: the feed is validated once, and the marks follow from that.
    """
    good, _ = split(validate_each_day(feed, limits))
    day = F.col("batch_date").cast("string")
    columns = ["line_id", "batch_date", KEY, "account_id", "transaction_date"]
    stored_ids = filter_possible_matches(stored.select(KEY), feed, KEY)
    new = exclude_existing_keys(
        to_storage_types(good, TRANSACTIONS).select(*columns), stored_ids, KEY
    )
    # An id is good at most once a day, so its list of copies is short.
    copies = F.collect_list(F.struct(day.alias("day"), "transaction_date"))
    listed = new.withColumn("copies", copies.over(Window.partitionBy(KEY)))
    several = F.when(F.size("copies") > 1, F.col("copies"))
    candidates = materialize(listed.withColumn("copies", several))

    marks = _to_map_literal(
        _daily_high_water_marks(candidates, high_water(stored).first()[0])
    )
    mark = marks[day]
    lost = candidates.filter(
        ~is_after_high_water_mark(mark) & ~_any_duplicate_loads(marks)
    )
    return lost.select(*columns, mark.alias("high_water"))


def _daily_high_water_marks(
    candidates: DataFrame, mark: datetime
) -> dict[date, datetime]:
    """The mark that each day's run starts from.

    A day moves the mark to its latest row, unless an earlier copy of that row's id was loaded.
    Only when the latest row has copies is a job needed to tell.
    """
    moment = F.col("transaction_date")
    has_copies = F.col("copies").isNotNull()
    days = candidates.groupBy("batch_date").agg(
        F.max(F.when(~has_copies, moment)), F.max(F.when(has_copies, moment))
    )
    marks: dict[date, datetime] = {}
    for day, latest_single, latest_copy in sorted(days.collect()):
        reached = max(mark, latest_single or mark)
        if latest_copy is not None and latest_copy > reached:
            doubtful = candidates.filter(
                has_copies & (F.col("batch_date") == day.isoformat())
            )
            loading = doubtful.filter(~_any_duplicate_loads(_to_map_literal(marks)))
            reached = max(reached, loading.agg(F.max(moment)).first()[0] or mark)
        marks[day], mark = mark, reached
    return marks


def _to_map_literal(marks: dict[date, datetime]) -> Column:
    text = json.dumps(
        {day.isoformat(): mark.isoformat() for day, mark in marks.items()}
    )
    return F.from_json(F.lit(text), "map<string,string>").cast(
        "map<string,timestamp_ntz>"
    )


def _any_duplicate_loads(marks: Column) -> Column:
    """Whether some copy of the row's id is past the mark on one of the days in ``marks``."""
    loads = F.exists(
        "copies", lambda copy: copy["transaction_date"] > marks[copy["day"]]
    )
    return F.coalesce(loads, F.lit(False))


def resent_changes(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """The fitting feed rows that differ from the stored row of their id, and in which fields.

    The resent ids are found from the id columns alone, so only their rows are parsed and compared,
    and hardly any others are shuffled.
    """
    others = TRANSACTIONS.names[1:]
    stored_ids = filter_possible_matches(stored.select(KEY), feed, KEY)
    resent = materialize(stored_ids.join(feed.select(KEY).distinct(), KEY, "left_semi"))
    old, new = (filter_possible_matches(rows, resent, KEY) for rows in (stored, feed))
    kept = old.join(resent, KEY, "left_semi").select(
        KEY, F.struct(*others).alias("stored")
    )
    joined = skew_join(
        new, materialize(kept), [KEY], "inner", spread_by="line_id", source=feed
    )
    pairs = select_valid_rows(joined, TRANSACTIONS)
    before = F.col("stored")
    changed = join_codes(*[F.when(~F.col(n).eqNullSafe(before[n]), n) for n in others])
    return (
        with_columns_computed_once(pairs, changed_columns=changed)
        .filter(F.col("changed_columns") != "")
        .select(
            "line_id",
            KEY,
            "changed_columns",
            before["status"].alias("stored_status"),
            F.col("status").alias("feed_status"),
            (F.col("amount") - before["amount"]).alias("amount_change"),
        )
    )
