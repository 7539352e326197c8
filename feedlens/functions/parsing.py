"""Expressions for parsing delimited text fields without failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (controls and the space), stripped from field ends
# the way a Java `String.trim()` does.
CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"
# Spaces and tabs around labels and list items.
BLANK_EDGES = r"^[ \t]+|[ \t]+$"
# An integer: optional sign, digits, leading zeros allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal numeral: optional sign, digits, optional fraction; no NaN,
# infinity or exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Remove characters U+0000-U+0020 from both ends of a string."""
    return F.regexp_replace(_col(c), CONTROL_EDGES, "")


def strip_blanks(c: Column | str) -> Column:
    """Remove spaces and tabs from both ends of a string."""
    return F.regexp_replace(_col(c), BLANK_EDGES, "")


def is_integer_text(c: Column | str) -> Column:
    """True when the string is an optionally signed run of digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column | str) -> Column:
    """True when the string is a plain decimal numeral."""
    return _col(c).rlike(DECIMAL_PATTERN)


def to_bigint(c: Column | str) -> Column:
    """Integer text to bigint; NULL instead of an error when it does not fit."""
    return _col(c).try_cast("bigint")
