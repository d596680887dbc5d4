"""CSV writers and readers that round-trip text exactly.

Free text holds quotes, commas, CR/LF, tabs and outer spaces.  Fields are
quoted with RFC 4180 doubled quotes, outer whitespace is never trimmed, null
is written as an empty unquoted field and the empty string as ``""``, and
timestamps keep microseconds.  Files holding such text must be read with
``multiLine``; multi-line files are not split, so the reader only turns it
on where the data needs it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
}


# Rows per written CSV file.  Files holding multi-line text are read whole by
# one task, so their size is bounded when they are written.
ROWS_PER_CSV_FILE = 100_000


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False,
              mode: str = "errorifexists", rows_per_file: int = ROWS_PER_CSV_FILE,
              partition_by: Sequence[str] = ()) -> None:
    """Write comma-separated text with a header row.

    Output is one or more files per partition, each with at most
    ``rows_per_file`` rows; ``single_file`` funnels all rows through one task
    into one file and is only meant for small results.  ``partition_by`` columns
    name folders instead of fields.  An existing path
    makes the write fail unless another ``mode`` is asked for.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.partitionBy(*partition_by).mode(mode).options(**_COMMON).option("header", str(header).lower()).option("lineSep", "\n")
    if not single_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.csv(path)


# The reader maps an unquoted empty field to null and a quoted one to this
# marker, which is then turned back into the empty string.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: str | None = None, header: bool = True,
             multiline: bool = False, failfast: bool = True) -> DataFrame:
    """Read CSV with a declared schema; malformed records fail the job.

    ``multiline`` is for texts that hold line breaks; each file is then read
    whole by one task, while other files are split.

    Null and the empty string stay distinct: ``a,,b`` holds a null and
    ``a,"",b`` an empty string.  Without ``schema`` the column types are
    inferred, which costs an extra pass over the files - declare the schema
    for production reads.
    """
    reader = (spark.read.options(**_COMMON).option("header", str(header).lower())
              .option("multiLine", str(multiline).lower())
              .option("mode", "FAILFAST" if failfast else "PERMISSIVE")
              .option("emptyValue", _EMPTY_MARK))
    raw = reader.schema(schema).csv(path) if schema else reader.option("inferSchema", "true").csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in raw.schema.fields])


def read_numeric_csv(spark: SparkSession, path: str, columns: list[str],
                     integer_columns: list[str] = (), header: bool = True) -> DataFrame:
    """Read CSV whose fields are all numbers: ``integer_columns`` as bigint, the rest double.

    The header line is skipped.  An empty field reads as null; any other
    unparsable field makes the job fail instead of producing rows.
    """
    schema = ", ".join(f"`{c}` {'bigint' if c in integer_columns else 'double'}" for c in columns)
    return (spark.read.option("header", str(header).lower()).option("mode", "FAILFAST")
            .option("nullValue", "").schema(schema).csv(path))


# Lines per written file of ``write_column``, so that ``read_column`` can read
# every file whole.
LINES_PER_FILE = 1_000_000
_PART_ORDER = r"part-(\d+)-.*?-c(\d+)"


def write_column(df: DataFrame, column: str, order_by: str, path: str) -> None:
    """Write one headerless column in ``order_by`` order (null as an empty line).

    Rows are range-partitioned by ``order_by`` and sorted, so part files hold
    consecutive ranges and their names give the order; no single task sees
    all rows, and no file exceeds ``LINES_PER_FILE`` lines.
    """
    line = F.coalesce(F.col(column).cast("string"), F.lit(""))
    ordered = df.select(order_by, line.alias("value")).orderBy(order_by).select("value")
    # A one-column CSV is plain lines; the text writer also keeps empty (null) lines,
    # which the CSV writer would drop.
    ordered.write.option("maxRecordsPerFile", LINES_PER_FILE).text(path)


def read_column(spark: SparkSession, path: str, column: str, data_type: str = "double",
                pos_col: str = "pos") -> DataFrame:
    """Read a file set written by ``write_column`` with each line's 0-based position.

    Each file is read whole and split into numbered lines, so empty lines
    (nulls) are kept and line order never depends on how files are packed
    into tasks.  Per-file line counts (one row per file) give each file's
    offset in part-name order.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.input_file_name().alias("_file"),
                     F.when(F.col("value") == "", F.array().cast("array<string>"))
                     .otherwise(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)).alias("_lines")))
    sizes = files.select("_file", F.size("_lines").alias("_n"),
                         F.regexp_extract("_file", _PART_ORDER, 1).cast("bigint").alias("_part"),
                         F.regexp_extract("_file", _PART_ORDER, 2).cast("bigint").alias("_chunk"))
    offsets, total = [], 0
    for r in sizes.orderBy("_part", "_chunk").collect():
        offsets.append((r["_file"], total))
        total += r["_n"]
    # One row per file: a size bound by the file count.
    table = spark.createDataFrame(offsets, "_file string, _offset bigint")
    lines = files.select("_file", F.posexplode("_lines").alias("_i", "_text"))
    value = F.when(F.col("_text") == "", F.lit(None)).otherwise(F.col("_text")).cast(data_type)
    numbered = lines.join(F.broadcast(table), "_file")
    return numbered.select((F.col("_offset") + F.col("_i")).cast("bigint").alias(pos_col), value.alias(column))

