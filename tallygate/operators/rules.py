"""Row-level validation rules, each pairing a reason code with a failure condition.

Rules are plain column expressions, so any number of them run in a single pass. A condition that
evaluates to null does not count as a failure.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.parsing import is_full_match
from tallygate.functions.reasons import SEPARATOR, join_codes
from tallygate.functions.times import subtract_days
from tallygate.operators.projection import with_columns_computed_once

REASONS = "failure_reasons"
DAYS_PER_YEAR = 365


@dataclass(frozen=True, eq=False)
class Rule:
    """Validation rule that assigns the reason ``code`` to rows where ``broken`` is true."""

    code: str
    broken: Column

    def __post_init__(self) -> None:
        if not self.code or SEPARATOR in self.code:
            raise ValueError(
                f"a reason code must be non-empty and free of '{SEPARATOR}'"
            )

    @cached_property
    def reason(self) -> Column:
        """The reason code if the rule fails, otherwise null."""
        return F.when(self.broken, self.code)


def required(code: str, *values: Column) -> Rule:
    """Build a single rule that fails if any of the values is null."""
    return Rule(code, reduce(or_, [value.isNull() for value in values]))


def allowed_values(code: str, value: Column, allowed: Sequence[str]) -> Rule:
    """Build a rule that fails if the value is null or does not exactly match an allowed value."""
    return Rule(code, value.isNull() | ~value.isin(*allowed))


def has_format(code: str, value: Column, pattern: str) -> Rule:
    """Build a rule that fails if the value is null or does not fully match the regex."""
    return Rule(code, value.isNull() | ~is_full_match(value, pattern))


def non_negative(amount: Column) -> Rule:
    """Build a rule that fails if the amount is negative."""
    return Rule("negative_amount", amount < 0)


def max_magnitude(amount: Column, limit: int) -> Rule:
    """Build a rule that fails if the amount's absolute value exceeds ``limit``."""
    return Rule(f"amount_over_{limit}_threshold", ~amount.between(-limit, limit))


def not_future(timestamp: Column, now: Column) -> Rule:
    """Build a rule that fails if the timestamp is after ``now``."""
    return Rule("future_dated", timestamp > now)


def max_age(timestamp: Column, now: Column, years: int) -> Rule:
    """Build a rule that fails if the timestamp is over ``years`` 365-day years before ``now``."""
    cutoff = subtract_days(now, DAYS_PER_YEAR * years)
    return Rule(f"transaction_older_than_{years}_years", timestamp < cutoff)


def build_failure_reasons(rules: Iterable[Rule]) -> Column:
    """Concatenate the codes of failed rules in rule order, giving an empty string if none fail."""
    return join_codes(*[rule.reason for rule in rules])


def combine_reasons(*reasons: Column) -> Column:
    """Concatenate failure reason strings, skipping any that are empty or null."""
    return join_codes(*[F.when(reason != "", reason) for reason in reasons])


def tag(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Evaluate all rules on each row and record the failures in ``failure_reasons``."""
    return with_columns_computed_once(
        df.drop(REASONS), **{REASONS: build_failure_reasons(rules)}
    )


def is_good() -> Column:
    """Check if a tagged row passed every rule."""
    return F.col(REASONS) == ""


def split(tagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tagged rows into valid and rejected rows. Only rejected rows keep their reasons."""
    return tagged_df.filter(is_good()).drop(REASONS), tagged_df.filter(~is_good())


def outcome_counts() -> list[Column]:
    """Return ``total_count``, ``good_count`` and ``bad_count`` aggregates for tagged rows."""
    return [
        F.count("*").alias("total_count"),
        F.count_if(is_good()).alias("good_count"),
        F.count_if(~is_good()).alias("bad_count"),
    ]
