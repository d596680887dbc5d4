"""Token ids as Parquet files that can be read selectively.

One row per document holds its ids as a list column.  Ids are dictionary
encoded (a vocabulary is small next to a row group); document ids, starts and
counts ascend or stay small and are delta encoded.  Row groups have a fixed
byte size and pages are small, so with the page indexes that the writer adds,
a reader that wants some documents, or only the counts, skips all other pages.

Rows lie in ascending ``doc_id`` order over the files.  ``part`` numbers the
files in that order and ``part_start`` counts the ids of earlier rows in the
same file, so no job needs a running total over all documents to write them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.arrow import text_slices
from lodestar.llm.words import word_tokenizer

TOKEN_SCHEMA = "doc_id bigint, source string, part int, part_start bigint, n_tokens bigint, tokens "


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = 2,
                     count_by_source: bool = False, as_bytes: bool = False) -> DataFrame:
    """Ids of every whole text of ``docs`` (``doc_id``, ``text``, optionally ``source``).

    A null or empty text has the end id alone.  ``part`` is the number of the
    task that encoded the row and ``part_start`` the ids before it in that
    task, of the same source if ``count_by_source``.  Other columns are dropped.
    ``as_bytes`` gives the ids as the bytes of int32, which Spark moves with less
    memory than lists (``list_of_bytes`` turns them back).
    """
    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), source.alias("source"),
                       F.col("text").cast("string").alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = None, TaskContext.get().partitionId(), {}
        for batch in text_slices(batches):
            words = words or word_tokenizer(tokenizer, end_id)
            ids = words.encode(batch.column("text"))
            counts = np.diff(ids.offsets.to_numpy()).astype(np.int64)
            keys = batch.column("source").to_pylist() if count_by_source else [None] * len(counts)
            before = np.zeros(len(counts), np.int64)
            for i, (key, n) in enumerate(zip(keys, counts.tolist())):
                before[i] = seen.get(key, 0)
                seen[key] = before[i] + n
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"),
                 pa.array(np.full(len(counts), part, np.int32)), pa.array(before), pa.array(counts),
                 bytes_of_list(ids) if as_bytes else ids],
                names=["doc_id", "source", "part", "part_start", "n_tokens", "tokens"])

    return rows.mapInArrow(encode, TOKEN_SCHEMA + ("binary" if as_bytes else "array<int>"))


def bytes_of_list(ids: pa.ListArray) -> pa.BinaryArray:
    """Lists of int32 as their bytes."""
    return pa.Array.from_buffers(pa.binary(), len(ids), [
        None, pa.py_buffer(ids.offsets.to_numpy() * np.int32(4)), pa.py_buffer(ids.values.to_numpy())])


def list_of_bytes(data: pa.BinaryArray) -> pa.ListArray:
    """Lists of int32 from their bytes."""
    _, offsets, values = data.buffers()
    ends = np.frombuffer(offsets, np.int32)[data.offset:data.offset + len(data) + 1] // 4
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(values, np.int32, ends[-1])))


def write_tokens(tokens: DataFrame, path: str, row_group_bytes: int = 64 << 20,
                 page_bytes: int = 256 << 10) -> None:
    """Write encoded documents to the new folder ``path``.

    ``row_group_bytes`` bounds a row group in memory and ``page_bytes`` the
    stretch of a column that a selective read has to decode at least.
    """
    writer = tokens.write.option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
    writer = writer.option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
    writer = writer.option("parquet.enable.dictionary", "true")
    for column in ("doc_id", "part_start", "n_tokens"):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``docs`` and write the ids in ascending ``doc_id`` order (null ids first).

    Rows that repeat a ``doc_id`` stay separate rows, ordered by their text.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_tokens(encode_documents(ordered, tokenizer, end_id).drop("source"), path)


def read_tokens(spark: SparkSession, path: str, where: Column | None = None,
                columns: tuple[str, ...] = ("doc_id", "n_tokens", "tokens")) -> DataFrame:
    """Chosen columns of the documents that ``where`` admits; the scan skips the rest."""
    rows = spark.read.parquet(path)
    return (rows if where is None else rows.where(where)).select(*columns)


def part_offsets(spark: SparkSession, path: str) -> DataFrame:
    """``part`` and ``offset``, the ids in all earlier files: one row per file.

    Only the counts are read.
    """
    totals = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("_total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("offset"))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    Everything comes from the files at ``path``; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """
    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, counts = list_checksums(batch.column("tokens"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("part_start"),
                 pa.array(counts), pa.array(sums)],
                names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    rows = spark.read.parquet(path).select("doc_id", "part", "part_start", "tokens").mapInArrow(
        check, "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(part_offsets(spark, path), "part").select(
        "doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def list_checksums(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 and length of each list of ids."""
    import zlib

    offsets = ids.offsets.to_numpy().astype(np.int64)
    raw = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)).cast("B")
    sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return np.array(sums, np.int64), np.diff(offsets)
