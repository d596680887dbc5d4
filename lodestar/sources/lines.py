"""Raw text lines: reading them and removing outer whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.fields import strip_ascii_space


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read newline-delimited text files as ``(file_name, line)``.

    ``path`` is a file or a folder of files.  Only LF ends a line.  Every line is kept, blank ones and headers included; only leading and
    trailing ASCII whitespace is removed.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.input_file_name().alias("file_name"),
                      strip_ascii_space(F.col("value")).alias("line"))


def strip_lines(lines: DataFrame, value: str = "value", out: str = "line") -> DataFrame:
    """Replace a raw line column by its whitespace-stripped form."""
    keep = [c for c in lines.columns if c != value]
    return lines.select(*keep, strip_ascii_space(F.col(value)).alias(out))
