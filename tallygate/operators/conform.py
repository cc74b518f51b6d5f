"""From text rows to the typed columns of a layout, and the rules for what does not fit.

``parse`` adds the value of each field beside its text. The text stays as it was received, because
that is what the quarantine keeps.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.parsing import (
    is_missing,
    is_money_overflow,
    parse_as,
    round_to_cents,
)
from tallygate.operators.projection import with_columns_computed_once
from tallygate.operators.rules import REASONS, Rule, is_good, split, tag
from tallygate.operators.sizing import repartition_small_scan
from tallygate.schemas import MONEY, TEXT, Field, Layout

VIOLATIONS = ("unparseable", "null_required", "too_long", "numeric_overflow")


def _parsed_column_name(name: str) -> str:
    return f"_{name}_value"


def parsed_value(name: str) -> Column:
    """A field of parsed rows: null if it is missing or unreadable. Money is not yet rounded."""
    return F.col(_parsed_column_name(name))


@cache
def _parse_expressions(layout: Layout, checked: bool) -> dict[str, Column]:
    return {
        _parsed_column_name(field.name): parse_as(F.col(field.name), field.type)
        for field in layout.fields
        if field.has_limits == checked
    }


def parse(rows: DataFrame, layout: Layout) -> DataFrame:
    """Read the layout's fields, for ``value_of``. Absent columns take their default."""
    absent = {
        field.name: F.lit(field.default).cast(TEXT)
        for field in layout.fields
        if field.name not in rows.columns
    }
    if "line_id" in rows.columns:
        rows = repartition_small_scan(rows, "line_id")
    parsed = with_columns_computed_once(
        rows.withColumns(absent) if absent else rows, **_parse_expressions(layout, True)
    )
    # Free text needs no checking, so it is read from disk only if a caller asks for it.
    return parsed.withColumns(_parse_expressions(layout, False))


def violations(field: Field) -> dict[str, Column]:
    """The ways in which a field of parsed rows can fail to fit its stored column."""
    text = F.col(field.name)
    value = parsed_value(field.name)
    found = {}
    if field.type != TEXT:
        found["unparseable"] = value.isNull() & ~is_missing(text)
    if field.required:
        found["null_required"] = (
            value.isNull() if field.type == TEXT else is_missing(text)
        )
    if field.width is not None:
        # Code points are counted only where there are enough bytes for too many of them.
        found["too_long"] = (F.octet_length(value) > field.width) & (
            F.length(value) > field.width
        )
    if field.type == MONEY:
        found["numeric_overflow"] = is_money_overflow(value)
    return found


@cache
def layout_rules(layout: Layout) -> tuple[Rule, ...]:
    """A rule ``<violation>_<field>`` for every limit of the layout, by violation, then field."""
    by_field = {field.name: violations(field) for field in layout.fields}
    return tuple(
        Rule(f"{violation}_{name}", found[violation])
        for violation in VIOLATIONS
        for name, found in by_field.items()
        if violation in found
    )


def corrupt_record_rules(rows: DataFrame) -> list[Rule]:
    """The rule that rejects records a file reader flagged as damaged, if it flags any."""
    flagged = "is_malformed" in rows.columns
    return [Rule("malformed_record", F.col("is_malformed"))] if flagged else []


def validate_constraints(rows: DataFrame, layout: Layout) -> DataFrame:
    """Parse text rows and tag them with every limit of the layout that they break."""
    return tag(
        parse(rows, layout), [*layout_rules(layout), *corrupt_record_rules(rows)]
    )


@cache
def _stored_values(layout: Layout) -> dict[str, Column]:
    return {
        field.name: (
            round_to_cents(parsed_value(field.name))
            if field.type == MONEY
            else parsed_value(field.name)
        )
        for field in layout.fields
    }


def to_storage_types(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Replace the text of parsed rows by what would be stored. Other columns pass through."""
    return parsed.withColumns(_stored_values(layout)).drop(
        *map(_parsed_column_name, layout.names)
    )


def conform_to_layout(rows: DataFrame, layout: Layout) -> DataFrame:
    """All text rows as they would be stored, with null for what cannot be read or held."""
    within_width = {
        field.name: F.when(F.length(field.name) <= field.width, F.col(field.name))
        for field in layout.fields
        if field.width is not None
    }
    return to_storage_types(parse(rows, layout), layout).withColumns(within_width)


def select_valid_rows(rows: DataFrame, layout: Layout) -> DataFrame:
    """The text rows that fit the layout, as they would be stored."""
    fit, _ = split(validate_constraints(rows, layout))
    return to_storage_types(fit, layout)


def prepare_for_staging(tagged: DataFrame, layout: Layout) -> DataFrame:
    """Good and bad rows in one shape, so that a single pass can write both.

    All are as they would be stored. A bad row also has its text and reasons in ``rejected``.
    """
    received = F.when(~is_good(), F.struct(*layout.names, REASONS))
    return to_storage_types(tagged.withColumn("rejected", received), layout).drop(
        REASONS
    )


def split_staged(staged: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Take ``for_staging`` rows apart: the good ones typed, the bad ones as tagged text."""
    is_bad = F.col(f"rejected.{REASONS}").isNotNull()
    others = staged.drop("rejected", *layout.names).columns
    bad = staged.filter(is_bad).select(*others, "rejected.*")
    return staged.filter(~is_bad).drop("rejected"), bad
