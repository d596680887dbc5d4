"""How far the sources of a language differ in their use of words.

Each language keeps the terms found in at least ``min_documents`` of its
documents.  A term's share in a group of documents is the exact integer
``1 + 10^9 (count + 5) div (N + 5 V)``, for N occurrences of V kept terms.
Two sources diverge by the sum of ``abs(p - q)`` over all kept terms.

Most terms are rare, so most counts are small and equal.  The vocabulary is
therefore reordered until equal counts lie together, and each source's counts
become runs.  Two sources are compared run by run: where their run boundaries
meet, one difference counts for the whole length.  The vocabulary is cut into
blocks of terms for that, which Spark compares side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.arrow import text_slices
from lodestar.llm.terms import count_terms

#: Pairs of source and term in a block of the vocabulary at most (8 bytes each in a task).
BLOCK_CELLS = 500_000


def source_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and the documents that hold it.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls are read as empty.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = count_terms(batch.column("text"), digits=False)
            lang, source = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
            sources, size = len(source.dictionary), max(1, len(found.terms))
            group = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
            key, at = np.unique(group[found.text] * size + found.term, return_inverse=True)
            take = lambda column, index: column.dictionary.take(pa.array(index))
            yield pa.RecordBatch.from_arrays(
                [take(lang, key // size // sources), take(source, key // size % sources),
                 found.terms.take(pa.array(key % size)),
                 pa.array(np.bincount(at, found.count, len(key)).astype(np.int64)),
                 pa.array(np.bincount(at, minlength=len(key)))],
                names=["lang", "source", "term", "n", "docs"])

    rows = docs.select(*_group(), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def source_divergence(docs: DataFrame, work_dir: str, min_documents: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks all other sources of the language by divergence.  Part
    ``term`` ranks the ``top`` terms that the source uses more than its language
    does, by the difference of their shares.  Ranks start at 1, highest value
    first, equal values by item.  Sources without terms take part as well; with
    no kept term in a language all its divergences are 0.  An empty table gives
    no rows.  Counts are kept in the new folder ``work_dir``.
    """
    spark = docs.sparkSession
    of_term = Window.partitionBy("lang", "term")
    counts = source_terms(docs).withColumn("lang_docs", F.sum("docs").over(of_term))
    counts.where(F.col("lang_docs") >= min_documents).select(
        "lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n")).write.parquet(work_dir)
    kept = spark.read.parquet(work_dir)

    terms = kept.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(*_group()).distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    cells = F.count(F.lit(1)).over(Window.partitionBy("lang")) * F.col("terms")
    groups = groups.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                           F.coalesce("terms", F.lit(0)).alias("terms"), "lang_total",
                           (1 + F.floor(F.coalesce(cells, F.lit(0)) / BLOCK_CELLS)).cast("int").alias("blocks"))
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))

    own = shares.withColumn("value", F.col("p") - _share("lang_n", "lang_total")).where("value > 0")
    own = _ranked(own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    return _ranked(_pairs(groups, shares)).unionByName(own.where(F.col("rank") <= top))


def _group() -> list[Column]:
    return [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")]


def _share(count: str, total: str) -> Column:
    """The share of a term, exact for counts of any size (0 without kept terms)."""
    return F.when(F.col("terms") > 0, F.expr(
        f"cast(1 + (1000000000BD * ({count} + 5)) div ({total} + 5 * terms) as bigint)")).otherwise(F.lit(0))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), F.asc("item"))
    return rows.withColumn("rank", F.row_number().over(order))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The divergence of each two sources of a language, seen from both of them."""
    # every block of terms also needs each source's share of the terms that it never uses
    unused = groups.withColumn("n", F.lit(0)).select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
        F.lit(None).cast("string").alias("term"), _share("n", "total").alias("p"))
    used = shares.select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "p")

    sums = unused.unionByName(used).groupBy("lang", "block").applyInArrow(
        compare_sources, "lang string, source string, item string, value bigint").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))
    sides = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"),
                                                                  F.col("source").alias("item"))))
    return sums.select("lang", sides.alias("_s"), "value").select(
        "lang", "_s.source", F.lit("pair").alias("part"), "_s.item", "value")


def compare_sources(table: pa.Table) -> pa.Table:
    """``lang, source, item, value`` of each two sources in one block of terms, ``source`` the smaller name.

    The rows may have any order: every block names a pair the same way, so its values can be added up.
    """
    lang, names = table["lang"][0].as_py(), pc.unique(table["source"])
    names = names.take(pc.sort_indices(names))
    source, p = pc.index_in(table["source"], value_set=names).to_numpy(), table["p"].to_numpy()
    unused = pc.is_null(table["term"]).to_numpy()
    terms = table["term"].filter(pa.array(~unused)).combine_chunks().dictionary_encode()
    columns = np.zeros((len(names), len(terms.dictionary)), np.int64)
    columns[source[unused]] = p[unused][:, None]
    columns[source[~unused], terms.indices.to_numpy()] = p[~unused]
    first, second, value = compare_runs([run_lengths(column) for column in cluster_equal(columns)], columns.shape[1])
    return pa.table({"lang": pa.array([lang] * len(value), pa.string()), "source": names.take(pa.array(first)),
                     "item": names.take(pa.array(second)), "value": value})


def cluster_equal(columns: np.ndarray) -> np.ndarray:
    """The same columns (one row per source) with their terms reordered so that equal values lie together."""
    return columns[:, np.lexsort(columns[::-1])] if len(columns) else columns


def run_lengths(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and value of each run of equal values."""
    if not len(column):
        return np.zeros(0, np.int64), column
    start = np.append(0, np.flatnonzero(column[1:] != column[:-1]) + 1)
    return start, column[start]


def compare_runs(runs: list[tuple[np.ndarray, np.ndarray]], length: int) -> tuple[np.ndarray, ...]:
    """For each two columns given as runs: their numbers and the sum of absolute differences."""
    first, second = np.triu_indices(len(runs), 1)
    value = np.zeros(len(first), np.int64)
    for at, (a, b) in enumerate(zip(first, second) if length else ()):
        (start_a, value_a), (start_b, value_b) = runs[a], runs[b]
        start = np.union1d(start_a, start_b)
        difference = np.abs(value_a[np.searchsorted(start_a, start, "right") - 1]
                            - value_b[np.searchsorted(start_b, start, "right") - 1])
        value[at] = difference @ np.diff(np.append(start, length))
    return first, second, value


#: The same result from a table of all sources, terms and counts.
DIVERGING_SOURCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (SELECT d, lang, source, unnest(regexp_extract_all(text, '[a-z\x{80}-\x{10FFFF}]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 30),
used AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
sizes AS (SELECT lang, count(*) AS v, sum(lang_n) AS lang_total FROM kept GROUP BY ALL),
totals AS (SELECT lang, source, sum(n) AS total FROM used GROUP BY ALL),
shares AS (
    SELECT lang, source, term, coalesce(n, 0) AS n,
           (1 + (1000000000 * (coalesce(n, 0) + 5)::HUGEINT) // (coalesce(total, 0) + 5 * v))::BIGINT AS p,
           (1 + (1000000000 * (lang_n + 5)::HUGEINT) // (lang_total + 5 * v))::BIGINT AS q
    FROM sources JOIN kept USING (lang) JOIN sizes USING (lang)
    LEFT JOIN totals USING (lang, source) LEFT JOIN used USING (lang, source, term)),
results AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y USING (lang, term)
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0)::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM results QUALIFY part = 'pair' OR rank <= 50
"""
