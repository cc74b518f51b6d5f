"""Queries that apply the validation rules, together or individually, and report on rejections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.parsing import read_money, read_text, read_time
from tallygate.functions.reasons import join_codes, reasons_to_list
from tallygate.functions.times import time_literal
from tallygate.operators import rules, validation
from tallygate.operators.keys import find_conflicting_keys, flag_key_conflicts
from tallygate.operators.rules import REASONS, Rule
from tallygate.plans import loads
from tallygate.plans.split_files import read_split, split_to_files
from tallygate.queries.dataset import AS_OF, BATCH_RUN, Dataset
from tallygate.reports import quality
from tallygate.schemas import ACCOUNTS, TRANSACTIONS
from tallygate.sources.workspace import new_folder

AUDIT_AMOUNT_LIMIT = 10_000
SWEPT_AMOUNT_LIMITS = (1_000, 10_000, 100_000, 1_000_000)
SWEPT_AGE_LIMITS = (1, 3, 5)


def validate_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid and invalid files and read back every row with its reasons."""
    output_dir = new_folder(spark, "split")
    split_to_files(_read_feed(spark, data_dir), output_dir, AS_OF)
    valid_rows, invalid_rows = read_split(spark, output_dir)
    return valid_rows.unionByName(invalid_rows, allowMissingColumns=True).select(
        "line_id", _transaction_id(), F.col(REASONS).isNull().alias("is_good"), REASONS
    )


def tag_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode rejected rows into one row per failure reason, numbered in rule order."""
    _, invalid_rows = rules.split(_validate_feed(spark, data_dir))
    reasons = F.posexplode(reasons_to_list(F.col(REASONS))).alias("position", "reason")
    return invalid_rows.select("line_id", reasons).withColumn(
        "position", F.col("position") + 1
    )


def split_good_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feed row ``good`` or ``bad`` according to its validation result."""
    label = F.when(rules.is_good(), "good").otherwise("bad").alias("side")
    return _validate_feed(spark, data_dir).select("line_id", _transaction_id(), label)


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, valid and invalid row counts and the rejection rate per batch date."""
    return quality.daily_validation_counts(_read_feed(spark, data_dir))


def rejection_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rejection rates by branch code and channel, with subtotals."""
    return quality.rejection_breakdown(_validate_feed(spark, data_dir))


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejections that stricter amount and age thresholds would produce."""
    feed = _read_feed(spark, data_dir)
    now = time_literal(AS_OF)
    return quality.threshold_sweep(feed, now, SWEPT_AMOUNT_LIMITS, SWEPT_AGE_LIMITS)


def validate_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored transactions that exceed a stricter amount limit or contain an unknown code."""
    stored = Dataset(spark, data_dir)["stored_transactions"]
    violations = quality.audit_rows(stored, quality.domain_rules(AUDIT_AMOUNT_LIMIT))
    return violations.select("transaction_id", REASONS, "reason_count")


def rule_parseable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable dates and numbers in both feeds."""
    violations = _find_field_violations(Dataset(spark, data_dir), "unparseable")
    reason = F.concat_ws("_", "violation", "column_name").alias("reason")
    return violations.select("feed", "line_id", "column_name", "raw_value", reason)


def rule_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in both feeds that violate a not-null, length or precision constraint."""
    violations = _find_field_violations(
        Dataset(spark, data_dir), "null_required", "too_long", "numeric_overflow"
    )
    length = F.length(read_text(F.col("raw_value"))).alias("value_length")
    return violations.select("feed", "line_id", "column_name", "violation", length)


def rule_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rows whose account is still unknown after the account upsert."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("accounts")
    run_id = BATCH_RUN.run_id
    now = time_literal(AS_OF)
    loads.upsert_accounts(warehouse, data["account_feed"], run_id, now)
    unvalidated = rules.tag(data["transaction_feed"], [])
    _, orphans = rules.split(
        validation.tag_unknown_accounts(unvalidated, warehouse.accounts.read())
    )
    loads.load_quarantine(warehouse.quarantine, orphans, run_id, now)
    reason = join_codes(F.col(REASONS)).alias("reason")
    return warehouse.quarantine.read().select(
        "line_id", _transaction_id(), "account_id", reason
    )


def rule_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are missing a required field."""
    return _find_rule_violations(
        _read_feed(spark, data_dir), validation.critical_fields_rule(), "transaction_id"
    )


def rule_unique_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a duplicate ID, excluding the first occurrence."""
    feed = _read_feed(spark, data_dir)
    key = validation.duplicate_key()
    flagged = flag_key_conflicts(
        feed, key, "line_id", find_conflicting_keys(feed, key, "line_id")
    )
    return _find_rule_violations(
        flagged, Rule(validation.DUPLICATE_ID, F.col("is_repeat")), "transaction_id"
    )


def rule_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose transaction type is neither debit nor credit."""
    return _find_rule_violations(
        _read_feed(spark, data_dir),
        validation.transaction_type_rule(),
        "transaction_type",
    )


def rule_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a negative amount."""
    rule = rules.non_negative(read_money(F.col("amount")))
    return _find_rule_violations(_read_feed(spark, data_dir), rule, "amount")


def rule_max_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose absolute amount exceeds the default limit."""
    rule = rules.max_magnitude(
        read_money(F.col("amount")), validation.DEFAULT_LIMITS.amount
    )
    return _find_rule_violations(_read_feed(spark, data_dir), rule, "amount")


def rule_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows dated after the run timestamp."""
    rule = rules.not_future(read_time(F.col("transaction_date")), time_literal(AS_OF))
    return _find_rule_violations(_read_feed(spark, data_dir), rule, "transaction_date")


def rule_max_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows older than the default age limit."""
    timestamp = read_time(F.col("transaction_date"))
    years = validation.DEFAULT_LIMITS.age_years
    rule = rules.max_age(timestamp, time_literal(AS_OF), years)
    return _find_rule_violations(_read_feed(spark, data_dir), rule, "transaction_date")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["transaction_feed"]


def _validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate(_read_feed(spark, data_dir), time_literal(AS_OF))


def _transaction_id() -> Column:
    return read_text(F.col("transaction_id")).alias("transaction_id")


def _find_rule_violations(feed: DataFrame, rule: Rule, value_col: str) -> DataFrame:
    """Return the rows that violate ``rule``, with the raw value of ``value_col``."""
    return feed.filter(rule.broken).select(
        "line_id", value_col, F.lit(rule.code).alias("reason")
    )


def _find_field_violations(data: Dataset, *violation_types: str) -> DataFrame:
    transaction_violations, account_violations = (
        quality.field_violations(data[feed], layout, violation_types).withColumn(
            "feed", F.lit(feed)
        )
        for feed, layout in [
            ("transaction_feed", TRANSACTIONS),
            ("account_feed", ACCOUNTS),
        ]
    )
    return transaction_violations.union(account_violations)
