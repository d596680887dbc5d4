"""Ranked term search over an index of bit-sliced signatures.

The index has one row per block of documents.  A document's signature is a
Bloom filter of its terms, with more entries for terms that occur at least 2,
4 and 8 times.  Signatures are stored in slices: one bitmap over the block's
documents per signature bit.  The bitmaps of a term's bits, combined, show
every document that may hold the term so often, and perhaps a few more.  Sums
of these bitmaps, weighted by the terms, are upper bounds of the scores.

A search keeps the best documents found so far for each query.  In each block
it scores the most promising documents exactly, and then all others whose
bound reaches the last of the best; the rest can't be among the best.

Weights and scores are integers, so results are the same on any cluster:
a term's weight is ``floor(1000 ln((2 N + 2) / (2 df + 1)))`` and it adds
``weight * (10^9 tf div (1000 tf + 20 m))`` with ``m = 50 + 50 n N div L`` to
the score of a document of n terms, for N documents with L terms in all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.arrow import text_slices
from lodestar.llm.terms import TermCounts, count_terms, distinct_terms
from lodestar.llm.vectors import keep_best
from lodestar.session import ensure_checkpoint_dir

INDEX_SCHEMA = ("doc_ids array<bigint>, sizes array<bigint>, terms array<string>, document_frequency array<bigint>, "
                "slices binary, docs binary, codes binary, counts binary")
#: Text of a block of documents.
BLOCK_BYTES = 4 << 20
#: Occurrences from which a term has one more entry in the signature.
LEVELS = (1, 2, 4, 8)
#: Signature bits of each entry, and bits for each entry of an average document.
HASHES, ROOM = 3, 8
#: Pairs of query and term that are searched for at once (about 100 MB in a task).
BLOCK_QUERY_TERMS = 500_000


def build_index(docs: DataFrame, path: str) -> None:
    """Index the whole texts of ``docs`` (``doc_id``, ``text``) in the new folder ``path``.

    Null texts have no terms.  Documents without an id count in the statistics
    but are never found.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=BLOCK_BYTES):
            yield index_block(batch.column("doc_id"), batch.column("text"))

    # blocks are large rows, so the writer has to look at its memory after each one
    rows.mapInArrow(index, INDEX_SCHEMA).write.option("compression", "zstd").option(
        "parquet.page.size.row.check.min", 1).option("parquet.block.size", 64 << 20).parquet(path)


def index_block(ids: pa.Array, texts: pa.StringArray) -> pa.RecordBatch:
    """The index row of a block of documents."""
    found = count_terms(texts, digits=True)
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    raw = lambda values: pa.array([values.tobytes()], pa.binary())
    sizes = np.bincount(found.text, found.count, len(texts)).astype(np.int64)
    frequency = np.bincount(found.term, minlength=len(found.terms))
    return pa.RecordBatch.from_arrays(
        [one(ids), one(pa.array(sizes)), one(found.terms), one(pa.array(frequency)),
         raw(signature_slices(found, len(texts))),
         *[raw(values.astype("<i4")) for values in (found.text, found.term, found.count)]],
        names=["doc_ids", "sizes", "terms", "document_frequency", "slices", "docs", "codes", "counts"])


def signature_slices(found: TermCounts, documents: int) -> np.ndarray:
    """One row per signature bit, with one bit for each of the ``documents``."""
    entries = sum(np.count_nonzero(found.count >= level) for level in LEVELS)
    width = 64
    while width < ROOM * entries / max(1, documents):
        width *= 2
    bits = np.zeros((width, documents), bool)
    own = term_hashes(found.terms)
    for number, level in enumerate(LEVELS):
        often = found.count >= level
        for places in signature_bits(own, number, width):
            bits[places[found.term[often]], found.text[often]] = True
    return np.packbits(bits, axis=1)


def term_hashes(terms: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each term that is the same in every process."""
    from pandas.util import hash_array

    return hash_array(np.array(terms.to_pylist(), object), categorize=False)


def signature_bits(hashes: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """For each of the ``HASHES`` bits of an entry, its place in signatures of ``width`` bits."""
    mixed = (hashes + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    start, step = mixed >> np.uint64(32), (mixed & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return [((start + np.uint64(i) * step) & np.uint64(width - 1)).astype(np.int64) for i in range(HASHES)]


def search_index(spark: SparkSession, path: str, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score`` of the ``k`` best documents for each item.

    ``items`` has ``item_id`` and ``text``; rows that share an id are one item
    with all their terms, and an item counts each term once.  Only scores above
    0 are returned, equal scores by ascending ``doc_id``; a repeated document
    with the same score counts once.  Items without a term in the index have
    no row.
    """
    index = spark.read.parquet(path)
    totals = index.select(F.explode("sizes").alias("n")).where("n > 0").agg(
        F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    wanted = items.select(F.col("item_id").cast("bigint").alias("item_id"),
                          F.explode(distinct_terms(F.col("text").cast("string"))).alias("term")).distinct()
    frequency = index.select(F.explode(F.arrays_zip("terms", "document_frequency")).alias("_t")).select(
        F.col("_t.terms").alias("term"), F.col("_t.document_frequency").alias("df"))
    frequency = frequency.join(wanted.select("term").distinct(), "term").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(totals[0]) + 2).cast("double") / (2 * F.col("df") + 1)))
    weighted = wanted.join(frequency, "term").select("item_id", "term", weight.cast("bigint").alias("weight"))

    ensure_checkpoint_dir(spark)
    weighted = weighted.checkpoint()
    blocks = -(-weighted.count() // BLOCK_QUERY_TERMS)
    found = [spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")]
    for block in range(blocks):
        queries = Queries(weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow(), *totals, k)
        found.append(index.select("doc_ids", "sizes", "terms", "slices", "docs", "codes", "counts").mapInArrow(
            queries.search, "item_id bigint, doc_id bigint, score bigint"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return pairs.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


class Queries:
    """A block of weighted queries, and the search for their best documents in index blocks."""

    def __init__(self, weighted: pa.Table, documents: int, occurrences: int, k: int):
        weighted = weighted.sort_by("item_id")
        terms = weighted["term"].combine_chunks().dictionary_encode()
        items, first = np.unique(weighted["item_id"].to_pandas().to_numpy(), return_index=True)
        self.terms = terms.dictionary
        self.items = items
        self.query_terms = np.split(terms.indices.to_numpy(), first[1:])
        self.weights = np.split(weighted["weight"].to_numpy(), first[1:])
        self.documents, self.occurrences, self.k = documents, occurrences, k

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of each query in the blocks of one task."""
        hashes = term_hashes(self.terms)
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(self.items)
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(batch.slice(row, 1), self, hashes)
                best = [self._improve(block, *query) for query in zip(self.query_terms, self.weights, best)]
        counts = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.items, counts), pa.int64()), pa.array(np.concatenate([b[0] for b in best])),
             pa.array(np.concatenate([b[1] for b in best]))], names=["item_id", "doc_id", "score"])

    def _improve(self, block: Block, terms: np.ndarray, weights: np.ndarray, best: tuple) -> tuple:
        bound = block.bounds(terms, weights)
        left = np.flatnonzero(bound > 0)
        if len(left) > self.k:  # the most promising ones first, to know what the others must reach
            first = np.argpartition(-bound[left], self.k - 1)[:self.k]
            best = self._merged(block, left[first], terms, weights, best)
            left = np.delete(left, first)
        if len(best[1]) == self.k:
            left = left[bound[left] >= best[1][-1]]
        return self._merged(block, left, terms, weights, best) if len(left) else best

    def _merged(self, block: Block, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: tuple) -> tuple:
        score = block.scores(docs, terms, weights)
        ids = np.append(best[0], block.ids[docs][score > 0])
        scores = np.append(best[1], score[score > 0])
        kept = keep_best(np.zeros(len(ids), np.int8), ids, scores, self.k)
        return ids[kept], scores[kept]


class Block:
    """One row of the index, prepared for a block of queries."""

    def __init__(self, batch: pa.RecordBatch, queries: Queries, hashes: np.ndarray):
        row = {name: batch.column(name)[0] for name in batch.schema.names}
        numbers = lambda name: np.frombuffer(row[name].as_buffer(), "<i4")
        ids = row["doc_ids"].values
        self.ids = pc.fill_null(ids, 0).to_numpy()
        self.named = pc.is_valid(ids).to_numpy(zero_copy_only=False)
        sizes = row["sizes"].values.to_numpy()
        self.room = 50 + np.array([50 * n * queries.documents // max(1, queries.occurrences)
                                   for n in sizes.tolist()], np.int64)
        self.size = max(1, len(row["terms"].values))
        self.pairs = numbers("docs").astype(np.int64) * self.size + numbers("codes")
        self.counts = numbers("counts")
        self.code = pc.fill_null(pc.index_in(queries.terms, value_set=row["terms"].values), -1).to_numpy()

        slices = np.frombuffer(row["slices"].as_buffer(), np.uint8).reshape(-1, -(-len(sizes) // 8))
        self.levels, before = [], np.zeros(len(sizes), np.int64)
        for number, after in enumerate((*LEVELS[1:], None)):
            places = signature_bits(hashes, number, len(slices))
            maps = slices[places[0]]
            for more in places[1:]:
                maps &= slices[more]
            most = self._part(np.minimum(sizes, after - 1) if after else sizes)
            self.levels.append((maps, (most - before).astype(float)))
            before = most

    def _part(self, count: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to each document's score if it occurs ``count`` times."""
        count = count.astype(np.int64)
        return 1_000_000_000 * count // (1000 * count + 20 * self.room)

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """No document's score is higher than this."""
        total = np.zeros(len(self.ids))
        for maps, added in self.levels:
            some = maps[terms]
            held = some.any(axis=1)
            if held.any():
                total += added * (weights[held].astype(float)
                                  @ np.unpackbits(some[held], axis=1, count=len(total)).astype(float))
        return total * self.named

    def scores(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents."""
        code = self.code[terms]
        weights, code = weights[code >= 0], code[code >= 0]
        wanted = docs[:, None] * self.size + code
        at = np.minimum(np.searchsorted(self.pairs, wanted), max(0, len(self.pairs) - 1))
        count = np.where(self.pairs[at] == wanted, self.counts[at], 0).astype(np.int64) if len(self.pairs) else 0 * wanted
        return (weights * (1_000_000_000 * count // (1000 * count + 20 * self.room[docs][:, None]))).sum(axis=1)


#: The 50 best documents of each benchmark item, by scoring all of them.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM documents),
wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM benchmark),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY ALL),
totals AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS occurrences FROM sizes),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, totals GROUP BY term, docs),
scores AS (
    SELECT item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // occurrences))))::BIGINT AS score
    FROM wanted JOIN weights USING (term) JOIN counts USING (term) JOIN sizes USING (doc_id), totals
    GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
