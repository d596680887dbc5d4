"""Parsing fields out of raw delimited lines.

Listing files are CSV with a free-text ``name`` that may be quoted and hold
commas.  The price is found by counting fields from the right, so commas in
earlier fields never shift it; quoting is deliberately ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s is exactly ASCII whitespace: space, tab, LF, VT, FF and CR.
# \z is the very end: $ would also match before a final line terminator.
_OUTER_ASCII_SPACE = r"\A\s+|\s+\z"
_SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"
_UNSIGNED_INTEGER = r"\A[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

PRICE_FROM_RIGHT = 7
ROOM_TYPE_FROM_RIGHT = 8


def strip_ascii_space(line: Column) -> Column:
    """Remove leading and trailing ASCII whitespace; inner text is untouched.

    ``trim`` only removes spaces, so tabs and carriage returns need a regex.
    """
    return F.regexp_replace(line, _OUTER_ASCII_SPACE, "")


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split on every separator (quotes ignored), keeping empty trailing fields."""
    return F.split(line, sep, -1)


def field_from_right(fields: Column, position: int) -> Column:
    """The ``position``-th field counted from the right, trimmed of spaces.

    Null when the line has fewer fields.
    """
    return F.trim(F.try_element_at(fields, F.lit(-position)))


def parse_signed_integer(text: Column) -> Column:
    """An optional sign followed by ASCII digits as bigint, else null.

    Decimal, currency and empty texts are rejected rather than rounded.
    """
    return F.when(text.rlike(_SIGNED_INTEGER), text.try_cast("bigint"))


def parse_unsigned_integer(text: Column) -> Column:
    return F.when(text.rlike(_UNSIGNED_INTEGER), text.try_cast("bigint"))


def parse_finite_double(text: Column) -> Column:
    """A finite decimal number, else null.

    NaN, infinities, junk and type suffixes (``1.0d``), which a cast accepts, are rejected.
    """
    value = F.when(F.trim(text).rlike(_DECIMAL), F.trim(text).try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parse_plain_double(text: Column) -> Column:
    """An optional sign and ASCII digits with an optional point among or after them, else null."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\.?[0-9]*\z"), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """An existing day written as yyyy-mm-dd, else null."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def price_field(line: Column, position: int = PRICE_FROM_RIGHT, sep: str = ",") -> Column:
    """Integer price of a raw listing line, or null when it cannot be parsed."""
    fields = split_fields(strip_ascii_space(line), sep)
    return parse_signed_integer(field_from_right(fields, position))
