"""Price extraction and validation for raw rental-listing lines.

A line is valid when, after removing outer ASCII whitespace and splitting on
every comma (quotes ignored), it has at least 7 fields and the 7th field from
the right, trimmed of spaces, is an optional sign and ASCII digits.  That
integer is the price; zero and negatives count.  Headers, blank and truncated
lines and prices such as ``12.50`` or ``$120`` are malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.fields import (
    PRICE_FROM_RIGHT,
    ROOM_TYPE_FROM_RIGHT,
    field_from_right,
    parse_date,
    parse_plain_double,
    parse_signed_integer,
    split_fields,
    strip_ascii_space,
)

TOO_FEW_FIELDS = "too_few_fields"
BAD_PRICE = "bad_price"

#: Types of the fields after the name, in the order of the header.
AFTER_NAME = {
    "host_id": "bigint", "host_name": "string", "area_group": "string", "area": "string",
    "latitude": "double", "longitude": "double", "room_type": "string", "price": "bigint",
    "minimum_nights": "bigint", "number_of_reviews": "bigint", "last_review": "date",
    "reviews_per_month": "double", "host_listings_count": "bigint", "availability_365": "bigint",
}
_PARSERS = {"bigint": parse_signed_integer, "double": parse_plain_double, "date": parse_date, "string": lambda text: text}


def _fields(value: Column) -> Column:
    return split_fields(strip_ascii_space(value))


def with_price(lines: DataFrame, value: str = "value", out: str = "price") -> DataFrame:
    """Add the parsed price (null when the line cannot yield one)."""
    fields = _fields(F.col(value))
    return lines.withColumn(out, parse_signed_integer(field_from_right(fields, PRICE_FROM_RIGHT)))


def with_price_and_room_type(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the price and the room type (8th field from the right, case kept)."""
    fields = _fields(F.col(value))
    return lines.select(
        "*",
        parse_signed_integer(field_from_right(fields, PRICE_FROM_RIGHT)).alias("price"),
        field_from_right(fields, ROOM_TYPE_FROM_RIGHT).alias("room_type"),
    )


def valid_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines whose price parses, with the parsed ``price``; repeats are kept."""
    return with_price(lines, value).where(F.col("price").isNotNull())


def rejection_reason(value: Column) -> Column:
    """Why a line cannot yield a price, or null for a valid line."""
    fields = _fields(value)
    price = parse_signed_integer(field_from_right(fields, PRICE_FROM_RIGHT))
    return (F.when(F.size(fields) < PRICE_FROM_RIGHT, F.lit(TOO_FEW_FIELDS))
            .when(price.isNull(), F.lit(BAD_PRICE)))


def rejected_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every malformed line with its reason; the original text is kept."""
    return (lines.withColumn("reason", rejection_reason(F.col(value)))
            .where(F.col("reason").isNotNull()))


def typed_listings(lines: DataFrame, value: str = "value") -> DataFrame:
    """All 16 fields of each line with their types, and ``valid``.

    The first field is the id and the last 14 are known by their place; the
    name is all text between them, commas kept, without one enclosing pair of
    double quotes.  A line is valid with at least 16 fields and an integer id,
    host id and price; any other field that doesn't parse is null.
    """
    split = lines.withColumn("_fields", _fields(F.col(value)))
    name = F.trim(F.array_join(F.slice("_fields", 2, F.greatest(F.size("_fields") - 15, F.lit(0))), ","))
    quoted = (F.char_length(name) >= 2) & name.startswith('"') & name.endswith('"')
    after = [_PARSERS[kind](field_from_right(F.col("_fields"), len(AFTER_NAME) - i)).alias(field)
             for i, (field, kind) in enumerate(AFTER_NAME.items())]
    typed = split.select(
        *lines.columns, (F.size("_fields") >= len(AFTER_NAME) + 2).alias("_whole"),
        parse_signed_integer(F.trim(F.col("_fields")[0])).alias("id"),
        F.when(quoted, name.substr(F.lit(2), F.char_length(name) - 2)).otherwise(name).alias("name"), *after)
    valid = F.col("_whole") & F.col("id").isNotNull() & F.col("host_id").isNotNull() & F.col("price").isNotNull()
    return typed.withColumn("valid", valid).drop("_whole")
