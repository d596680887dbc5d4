"""Jobs over raw rental-listing lines and map-task summaries.

Each job takes the session and the folder holding the tables and returns a
DataFrame.  The SQL constants state the same results for DuckDB over the same
tables (registered as views under their table names); the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.listings import (
    rejected_lines,
    typed_listings,
    valid_lines,
    with_price,
    with_price_and_room_type,
)
from lodestar.operators.moments import merge_moments, moments, pooled
from lodestar.operators.quantiles import merged_quantiles, summary
from lodestar.operators.summaries import parse_summaries
from lodestar.operators.store import commit_version, merge_by_key, next_version, read_current, read_version
from lodestar.session import work_path
from lodestar.sources.lines import read_lines, strip_lines
from lodestar.sources.tables import read_table

#: Ranks of the reported price quantiles.
PRICE_RANKS = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)

# --- jobs -------------------------------------------------------------------


def scan_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with outer ASCII whitespace removed (blank lines give '')."""
    lines = read_table(spark, data_dir, "listing_lines")
    return strip_lines(lines.select("file_name", "line_no", "value"))


def extract_price_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer price of every line, null when it cannot be parsed."""
    lines = read_table(spark, data_dir, "listing_lines")
    return with_price(lines).select("file_name", "line_no", "price")


def drop_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the lines that yield a price, with the price; repeats kept."""
    lines = read_table(spark, data_dir, "listing_lines")
    return valid_lines(lines).select("file_name", "line_no", "value", "price")


def listing_line_quarantine(spark: SparkSession, data_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """Write every line that cannot yield a price, with its reason, to a table.

    The quarantine table is Parquet under the shared work folder (or
    ``out_path``); the returned DataFrame reads it back.
    """
    lines = read_table(spark, data_dir, "listing_lines")
    bad = rejected_lines(lines).select("file_name", "line_no", "value", "reason")
    path = out_path or work_path(spark, "listing_line_quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def file_summaries(lines: DataFrame) -> DataFrame:
    """Per-file price summary, including files without a valid line (n = 0)."""
    return moments(with_price(lines), "price", by=["file_name"])


def chunk_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file count, mean and population variance of valid prices."""
    return file_summaries(read_table(spark, data_dir, "listing_lines"))


def listing_price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global price moments, computed as per-file summaries that are then merged."""
    return merge_moments(chunk_moments(spark, data_dir))


def text_file_moments(spark: SparkSession, path: str) -> DataFrame:
    """Global price moments of the listing lines in all text files at ``path``."""
    return moments(with_price(read_lines(spark, path), "line"), "price")


def merge_chunk_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid map-task summary lines into one global summary."""
    rows = read_table(spark, data_dir, "chunk_summaries")
    return merge_moments(parse_summaries(rows))


def all_price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global moments over summaries of raw lines and ready-made task summaries."""
    from_lines = chunk_moments(spark, data_dir)
    from_tasks = parse_summaries(read_table(spark, data_dir, "chunk_summaries"))
    return pooled([from_lines, from_tasks])


def price_moments_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price moments per room type (8th field from the right; null if absent)."""
    lines = with_price_and_room_type(read_table(spark, data_dir, "listing_lines"))
    return moments(lines.where(F.col("price").isNotNull()), "price", by=["room_type"])


def upsert_file_summaries(spark: SparkSession, store: str, lines: DataFrame,
                          version: int | None = None) -> int:
    """Replace the stored summary of every file present in ``lines``.

    ``lines`` must hold whole files (a file's lines may repeat).  Files not
    in the batch keep their stored row, so loading a file again replaces its
    summary instead of adding to it.  Returns the committed version.
    """
    version = version if version is not None else next_version(spark, store)
    merge_by_key(spark, store, file_summaries(lines), ["file_name"], version)
    return version


def listing_moments_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load all listing files into the stored per-file summary table and return it."""
    store = store or work_path(spark, "listing_moments_upsert")
    version = upsert_file_summaries(spark, store, read_table(spark, data_dir, "listing_lines"))
    return read_version(spark, store, version).select("file_name", "n", "mean", "variance")


def upsert_price_sketches(spark: SparkSession, store: str, lines: DataFrame, version: int | None = None) -> int:
    """Replace the stored price summary of every file in ``lines``, which must hold whole files."""
    version = version if version is not None else next_version(spark, store)
    sketches = with_price(lines).groupBy("file_name").agg(summary(F.col("price")).alias("prices"))
    merge_by_key(spark, store, sketches, ["file_name"], version)
    return version


def listing_price_quantiles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Price quantiles over all files, from one stored summary per file."""
    store = store or work_path(spark, "listing_price_quantiles")
    version = upsert_price_sketches(spark, store, read_table(spark, data_dir, "listing_lines"))
    found = merged_quantiles(read_version(spark, store, version), "prices", PRICE_RANKS)
    return found.withColumnRenamed("value", "price")


def listing_table_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load raw lines into the stored table of typed listings and return it.

    Invalid lines go to a table beside it with their file and line number.
    Each delivered line counts once, however often it is loaded.
    """
    store = store or work_path(spark, "listing_table_load")
    key = ["file_name", "line_no"]
    typed = typed_listings(read_table(spark, data_dir, "listing_lines").select(*key, "value"))
    for name, rows in (("listings", typed.where("valid").drop("valid", "value")),
                       ("rejected", typed.where("not valid").select(*key, "value"))):
        path = f"{store}/{name}"
        commit_version(rows.dropDuplicates(key), path, next_version(spark, path), complete=False)
    return read_current(spark, f"{store}/listings").dropDuplicates(key)


def lineitem_price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended-price moments per return flag of the line-item table."""
    items = read_table(spark, data_dir, "lineitem")
    return moments(items, "l_extendedprice", by=["l_returnflag"])


# --- reference SQL (DuckDB) --------------------------------------------------

_PRICED_LINES_SQL = r"""
parsed AS (
  SELECT file_name, line_no, value,
         string_split(regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), ',') AS f
  FROM listing_lines
), priced AS (
  SELECT file_name, line_no, value, len(f) AS k,
         CASE WHEN len(f) >= 7 AND regexp_full_match(trim(f[-7]), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[-7]) AS BIGINT) END AS price,
         CASE WHEN len(f) >= 8 THEN trim(f[-8]) END AS room_type
  FROM parsed
)"""

SCAN_LISTING_LINES_SQL = r"""
SELECT file_name, line_no,
       regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS line
FROM listing_lines"""

EXTRACT_PRICE_FIELD_SQL = f"WITH {_PRICED_LINES_SQL} SELECT file_name, line_no, price FROM priced"

DROP_MALFORMED_LINES_SQL = (f"WITH {_PRICED_LINES_SQL} SELECT file_name, line_no, value, price "
                            "FROM priced WHERE price IS NOT NULL")

LISTING_LINE_QUARANTINE_SQL = f"""WITH {_PRICED_LINES_SQL}
SELECT file_name, line_no, value,
       CASE WHEN k < 7 THEN 'too_few_fields' ELSE 'bad_price' END AS reason
FROM priced WHERE price IS NULL"""

CHUNK_MOMENTS_SQL = f"""WITH {_PRICED_LINES_SQL}
SELECT file_name, count(price) AS n, avg(price::DOUBLE) AS mean, var_pop(price::DOUBLE) AS variance
FROM priced GROUP BY file_name"""

LISTING_PRICE_MOMENTS_SQL = f"""WITH {_PRICED_LINES_SQL}
SELECT count(price) AS n, avg(price::DOUBLE) AS mean, var_pop(price::DOUBLE) AS variance
FROM priced"""

_TASK_SUMMARIES_SQL = r"""
tf AS (
  SELECT string_split(regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), chr(9)) AS f
  FROM chunk_summaries
), tparsed AS (
  SELECT CASE WHEN regexp_full_match(trim(f[2]), '[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS c,
         TRY_CAST(trim(f[3]) AS DOUBLE) AS m, TRY_CAST(trim(f[4]) AS DOUBLE) AS v
  FROM tf WHERE len(f) = 4
), tvalid AS (
  SELECT c, m, v FROM tparsed
  WHERE c IS NOT NULL AND c > 0 AND isfinite(m) AND isfinite(v)
)"""

MERGE_CHUNK_SUMMARIES_SQL = f"""WITH {_TASK_SUMMARIES_SQL},
mu AS (SELECT sum(c * m) / sum(c) AS mu FROM tvalid)
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS n,
       sum(c * m) / sum(c) AS mean,
       sum(c * (v + (m - (SELECT mu FROM mu)) ^ 2)) / sum(c) AS variance
FROM tvalid"""

ALL_PRICE_MOMENTS_SQL = f"""WITH {_PRICED_LINES_SQL}, {_TASK_SUMMARIES_SQL},
fsum AS (
  SELECT count(price) AS c, avg(price::DOUBLE) AS m, var_pop(price::DOUBLE) AS v
  FROM priced GROUP BY file_name
), allsum AS (
  SELECT c, m, v FROM fsum WHERE c > 0 UNION ALL SELECT c, m, v FROM tvalid
), mu AS (SELECT sum(c * m) / sum(c) AS mu FROM allsum)
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS n,
       sum(c * m) / sum(c) AS mean,
       sum(c * (v + (m - (SELECT mu FROM mu)) ^ 2)) / sum(c) AS variance
FROM allsum"""

PRICE_MOMENTS_BY_ROOM_TYPE_SQL = f"""WITH {_PRICED_LINES_SQL}
SELECT room_type, count(price) AS n, avg(price::DOUBLE) AS mean, var_pop(price::DOUBLE) AS variance
FROM priced WHERE price IS NOT NULL GROUP BY room_type"""

LINEITEM_PRICE_MOMENTS_SQL = """
SELECT l_returnflag, count(l_extendedprice) AS n, avg(l_extendedprice) AS mean,
       var_pop(l_extendedprice) AS variance
FROM lineitem GROUP BY l_returnflag"""
