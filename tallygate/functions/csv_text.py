"""Strict validation and parsing of CSV records.

A field is either fully double-quoted, with inner quotes escaped by doubling, or contains no quote,
comma or line break. Spark's CSV parser silently repairs anything else; these expressions detect it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygate.functions.parsing import is_full_match

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD = r'[^",\r\n]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_FIELD_CONTENT = f'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?+,'


def is_valid_record(text: Column) -> Column:
    """Check whether the text is a single complete record with valid quoting."""
    return is_full_match(text, f"{_FIELD}(?:,{_FIELD})*+")


def split_fields(record: Column) -> Column:
    """Split a record into fields, leaving inner quotes escaped; null if quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_CONTENT), 1
    )
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    return F.when(is_plain, F.split(record, ",")).when(is_valid_record(record), fields)


def undouble_quotes(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def has_unpaired_quote(line: Column) -> Column:
    """Check whether a line has an odd number of quotes, which toggles the in-quotes state."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def opens_record(line: Column) -> Column:
    """Check whether a line could start a multiline record, ending inside a quoted field."""
    return is_full_match(line, f'(?:{_FIELD},)*+"{_QUOTED_CONTENT}')


def closes_record(line: Column) -> Column:
    """Check whether a line could end a multiline record, starting inside a quoted field."""
    return is_full_match(line, rf'{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?')
