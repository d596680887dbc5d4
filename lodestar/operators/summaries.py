"""Parsing summary lines emitted by map tasks.

A summary line is ``<key>TAB<count>TAB<mean>TAB<variance>`` with numbers that
may be padded with spaces.  After removing outer ASCII whitespace it must have
exactly four tab-separated fields, a non-negative integer count and finite
mean and variance; anything else (header-like lines, missing fields, ``nan``)
is malformed and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.fields import (
    parse_finite_double,
    parse_unsigned_integer,
    split_fields,
    strip_ascii_space,
)


def parse_summaries(rows: DataFrame, value: str = "value") -> DataFrame:
    """Valid summary rows as ``(n, mean, variance)``, repeats kept."""
    fields = split_fields(strip_ascii_space(F.col(value)), "\t")
    parsed = rows.select(
        F.size(fields).alias("_k"),
        parse_unsigned_integer(F.trim(F.try_element_at(fields, F.lit(2)))).alias("n"),
        parse_finite_double(F.try_element_at(fields, F.lit(3))).alias("mean"),
        parse_finite_double(F.try_element_at(fields, F.lit(4))).alias("variance"),
    )
    return (parsed.where((F.col("_k") == 4) & F.col("n").isNotNull()
                         & F.col("mean").isNotNull() & F.col("variance").isNotNull())
            .drop("_k"))
