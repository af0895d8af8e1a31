"""Strict string parsers that return null for invalid input.

Spark's built-in casts are much more permissive ('2024-3', '1e3', tabs around a number), so every
parser validates the format before casting.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
INTEGER = r"-?[0-9]+"
TWO_DECIMAL_AMOUNT_PATTERN = r"-?[0-9]+(\.[0-9]{1,2})?"
AMOUNT_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"

# One RFC 4180 field. Possessive quantifiers keep matching linear on long or malformed lines.
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date_strict(text: Column) -> Column:
    """Parse a valid date in exact YYYY-MM-DD format, returning null otherwise."""
    return when(full_match(text, DATE_PATTERN), text.try_cast("date"))


def build_csv_line_pattern(field_patterns: Iterable[str | None]) -> str:
    """Build a regex for a CSV line in which each field is empty or matches its pattern. None allows any text."""
    return ",".join(
        f'(?:{pattern}|"(?:{pattern})?")?+' if pattern else CSV_FIELD_PATTERN
        for pattern in field_patterns
    )


def split_csv_line(line: Column, num_fields: int) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null unless there are exactly `num_fields`."""
    is_well_formed = full_match(line, build_csv_line_pattern([None] * num_fields))
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({CSV_FIELD_PATTERN}),"), 1
    )
    return when(
        is_well_formed,
        when(line.contains('"'), quoted_fields).otherwise(split(line, ",")),
    )


def csv_value(field: Column) -> Column:
    """Unquote a field from `split_csv_line`. Empty fields become null, whether quoted or not."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
