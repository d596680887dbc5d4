"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A fingerprint's bits are the majority bits of the hashes of all word shingles,
so texts that share most shingles differ in few bits.

To find all fingerprints within d bits, the 64 bits are cut into d + 2 blocks.
Two fingerprints that close agree on at least two blocks, so they meet in at
least one bucket of the tables keyed by a pair of blocks.

In a bucket, fingerprints are sorted by Gray rank, which puts codes that differ
in few bits side by side.  Ranges of this order are the nodes of a hierarchy; a
node knows the bits that all its members share.  Two nodes are compared by
those bits: if more than d shared bits differ, the whole groups are apart; if
at most d bits can differ at all, the whole groups are linked; else their
halves are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.arrow import text_slices
from lodestar.llm.components import connected_components
from lodestar.session import ensure_checkpoint_dir

#: Fingerprints of a bucket that are compared in one task.
BUCKET = 60_000
#: Pairs of nodes compared at once.
PAIRS = 1 << 18


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (a long holding 64 bits) of every whole text.

    A-Z become lower case; words are what ASCII white space separates.  A text
    shorter than a shingle is one shingle; without words (or null) it has the
    fingerprint zero.
    """
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            codes = [fingerprint(text, shingle, seed) for text in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.array(codes, np.uint64).view(np.int64))],
                names=["doc_id", "text_hash", "fingerprint"])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInArrow(compute, "doc_id bigint, text_hash bigint, fingerprint bigint")


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42, block: int = 1 << 16) -> int:
    """SimHash of one UTF-8 text: bits set in over half of the shingles' XXH64 hashes."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    ends = ends[min(shingle, len(words)) - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), block):
        hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in
                           zip(starts[at:at + block].tolist(), ends[at:at + block].tolist())], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > len(ends)).tolist())


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id``, ``text_hash`` and ``stands`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links.
    One document ``stands`` for each component: the row with that id, and with
    the smallest ``text_hash`` (XXH64 of the text) if the id has several texts.
    Repeated rows stay; a null ``doc_id`` names no component; an empty table
    gives no rows; columns other than ``doc_id`` and ``text`` play no part.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle, seed).checkpoint()
    # exact copies, however many, are one code from here on
    named_text = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    codes = marked.groupBy("fingerprint").agg(F.min(named_text).alias("first"))
    roots = connected_components(close_codes(codes.select("fingerprint"), distance))
    grouped = codes.join(roots, codes.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("smallest"))
    named = grouped.join(smallest, "root").select("fingerprint", "smallest")
    return marked.join(named, "fingerprint").select(
        "doc_id", "fingerprint", F.col("smallest.doc_id").alias("component_id"), "text_hash",
        F.coalesce(named_text == F.col("smallest"), F.lit(False)).alias("stands"))


def close_codes(codes: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``codes`` within ``distance`` bits.

    Not every close pair is returned, but each is connected over returned links.
    """
    edges = np.linspace(0, 64, distance + 3).astype(int).tolist()
    blocks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    masks = F.array(*[F.lit(signed(a | b)) for a, b in combinations(blocks, 2)])
    keyed = codes.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    sizes = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # a large bucket is dealt into parts, and each pair of parts is searched
    parts = F.greatest(F.ceil(2 * F.col("size") / BUCKET), F.lit(2)).cast("int")
    shared = keyed.join(sizes, ["table", "key"]).select(
        "fingerprint", "table", "key", parts.alias("parts"),
        F.pmod(F.xxhash64("fingerprint"), parts).cast("int").alias("part"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))
    cells = shared.select("fingerprint", "table", "key", "part", F.explode(others).alias("other")).select(
        "fingerprint", F.xxhash64("table", "key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _linker(distance), "a bigint, b bigint")


def _linker(distance: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, codes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            cells = np.concatenate([cells, batch.column("cell").to_numpy()])
            codes = np.concatenate([codes, batch.column("fingerprint").to_numpy()])
            # the last cell may go on in the next batch
            whole = int(np.searchsorted(cells, cells[-1], "left")) if len(cells) else 0
            if whole > BUCKET:
                yield found(cells[:whole], codes[:whole])
                cells, codes = cells[whole:], codes[whole:]
        if len(cells):
            yield found(cells, codes)

    def found(cells: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        order, root = link_close(cells, codes.view(np.uint64), distance)
        linked = np.flatnonzero(root != np.arange(len(root)))
        codes = codes[order]
        return pa.RecordBatch.from_arrays([pa.array(codes[linked]), pa.array(codes[root[linked]])], names=["a", "b"])

    return link


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def link_close(cells: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Order by cell and Gray rank, and for each place in it the first place it is linked to.

    Links join codes of the same cell that differ in at most ``distance`` bits.
    """
    order = np.lexsort((gray_rank(codes), cells))
    cells, codes = cells[order], codes[order]
    shared = _Shared(codes)
    root = np.arange(len(codes))
    first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    last = np.append(first[1:], len(cells))
    waiting = [(first, last, first, last)]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        if len(a0) > PAIRS:
            half = len(a0) // 2
            waiting += [(a0[:half], a1[:half], b0[:half], b1[:half]), (a0[half:], a1[half:], b0[half:], b1[half:])]
            continue
        (a_all, a_any), (b_all, b_any) = shared.bits(a0, a1), shared.bits(b0, b1)
        apart = np.bitwise_count((a_all & ~b_any) | (b_all & ~a_any)) > distance
        joined = np.bitwise_count((a_any | b_any) & ~(a_all & b_all)) <= distance
        root = _join(root, a0[joined], a1[joined], b0[joined], b1[joined])
        rest = ~apart & ~joined
        a0, a1, b0, b1 = a0[rest], a1[rest], b0[rest], b1[rest]
        if len(a0):
            waiting.append(_halves(a0, a1, b0, b1))
    return order, root


def _halves(a0, a1, b0, b1):
    """The pairs of halves of each pair of nodes; a node paired with itself has three."""
    a, b = (a0 + a1 + 1) // 2, (b0 + b1 + 1) // 2
    pairs = [(a0, a, b0, b), (a0, a, b, b1), (a, a1, b0, b), (a, a1, b, b1)]
    a_from, a_to, b_from, b_to = (np.concatenate(column) for column in zip(*pairs))
    mirrored = np.zeros(len(a_from), bool)
    mirrored[2 * len(a0):3 * len(a0)] = a0 == b0
    kept = (a_from < a_to) & (b_from < b_to) & ~mirrored
    return a_from[kept], a_to[kept], b_from[kept], b_to[kept]


class _Shared:
    """Bits set in all and in any codes of a range, from ranges of 1, 2, 4, ... codes."""

    def __init__(self, codes: np.ndarray):
        self.all, self.any = [codes], [codes]
        while 2 << (len(self.all) - 1) <= len(codes):
            step = 1 << (len(self.all) - 1)
            self.all.append(self.all[-1][:-step] & self.all[-1][step:])
            self.any.append(self.any[-1][:-step] | self.any[-1][step:])

    def bits(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        everywhere, anywhere = np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint64)
        for k in np.unique(level):
            at = level == k
            one, two = start[at], end[at] - (1 << int(k))
            everywhere[at] = self.all[k][one] & self.all[k][two]
            anywhere[at] = self.any[k][one] | self.any[k][two]
        return everywhere, anywhere


def _join(root: np.ndarray, a0, a1, b0, b1) -> np.ndarray:
    """Link all places of [a0, a1) and [b0, b1) with each other, for each pair of ranges."""
    if not len(a0):
        return root
    steps = np.zeros(len(root) + 1, np.int64)  # where a place is linked to the next one
    for start, end in ((a0, a1), (b0, b1)):
        np.add.at(steps, start, 1)
        np.add.at(steps, end - 1, -1)
    next_to = np.flatnonzero(np.cumsum(steps)[:-1] > 0)
    a, b = np.concatenate([a0, next_to]), np.concatenate([b0, next_to + 1])
    while True:
        x, y = root[a], root[b]
        open_ = x != y
        if not open_.any():
            return root
        a, b = a[open_], b[open_]
        np.minimum.at(root, np.maximum(x, y)[open_], np.minimum(x, y)[open_])
        while (root[root] != root).any():
            root = root[root]
