"""Canonical formats for account, customer, branch and transaction identifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IdentifierFormat:
    """A fixed-width numeric identifier format, with an optional prefix or inner hyphen."""

    digits: int
    prefix: str = ""
    hyphen_after: int | None = None

    @property
    def capacity(self) -> int:
        """The number of distinct identifiers this format can represent."""
        return 10**self.digits

    def render(self, number: Column) -> Column:
        """Format a number or digit string as an identifier. Longer values are never truncated."""
        text = number.cast("string")
        padded = F.lpad(text, F.greatest(F.length(text), F.lit(self.digits)), "0")
        if self.hyphen_after is not None:
            padded = F.overlay(padded, F.lit("-"), self.hyphen_after + 1, 0)
        return F.concat(F.lit(self.prefix), padded)

    def restore(self, text: Column) -> Column:
        """Rebuild an identifier from its ASCII digits; null if there are none or too many."""
        digits = F.regexp_replace(text, "[^0-9]+", "")
        return F.when(F.length(digits).between(1, self.digits), self.render(digits))


IDENTIFIER_FORMATS = {
    "account_id": IdentifierFormat(7, prefix="ACC"),
    "customer_id": IdentifierFormat(8, prefix="CUS"),
    "bsb": IdentifierFormat(6, hyphen_after=3),
    "account_number": IdentifierFormat(10),
}


def deterministic_uuid(name: Column) -> Column:
    """Return the MD5 hash of ``name``, formatted like a UUID."""
    digest = F.md5(name)
    groups = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return F.concat_ws(
        "-", *[F.substring(digest, start, length) for start, length in groups]
    )
