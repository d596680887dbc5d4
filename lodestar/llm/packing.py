"""Packing documents into fixed windows that keep a mixture of sources.

Each source is a queue of tokens.  Deficit round-robin serves the queues: with
every token sent, a source's deficit grows by its share of the mixture, and
when it reaches one quantum the source sends its next quantum.  Windows are
filled in that order, so at any point of the output every source is within a
quantum of its target, and deficits carry over from window to window.

The turn of a source's j-th quantum can be computed from the shares alone: it
comes due at (j + 1) / share, and its place in the output is the number of
quanta of all sources due before it.  So no task has to follow another: each
task finds the windows of its own documents, and the deficits at the edge of a
partition are those that its neighbours compute as well.

Of many sources, the small ones share a queue, which the same round-robin fills
from groups of sources, and groups of groups.

What a source holds beyond whole quanta follows at the end.  Only the last
window can stay short; it is cut into lengths that are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.arrow import ranges
from lodestar.llm.token_files import encode_documents, list_checksums, list_of_bytes

#: Queues of a schedule at most; all sources smaller than the largest 255 share the last queue.
QUEUES = 256
#: Shares are whole parts of this number, so that turns are exact integers.
SHARE_UNITS = 1 << 20
#: Pairs of file and source up to which their places are sent to all executors (about 50 MB).
SENT_PLACES = 1_000_000


@dataclass(frozen=True)
class Schedule:
    """Places of every queue's tokens: queue lengths, integer shares, quantum and window."""

    lengths: tuple[int, ...]
    shares: tuple[int, ...]
    quantum: int = 512
    window: int = 4096

    def quantum_place(self, queue: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Quanta sent before quantum ``turn`` of ``queue`` (both arrays)."""
        own = np.array(self.shares, np.int64)[queue]
        place = np.zeros(len(turn), np.int64)
        for other, (length, share) in enumerate(zip(self.lengths, self.shares)):
            due = (turn + 1) * share
            # ties go to the queue with the smaller number
            before = np.where(other < queue, due // own, -(-due // own) - 1)
            place += np.where(other == queue, turn, np.minimum(before, length // self.quantum))
        return place

    def places(self, queue: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut stretches of queue tokens into pieces that stay together: row, tokens skipped, length, place."""
        q = self.quantum
        row, skip, size = _cut(start, length, lambda x: x // q, lambda k: k * q)
        turn, within = (start[row] + skip) // q, (start[row] + skip) % q
        lengths = np.array(self.lengths, np.int64)
        whole, rest = lengths // q, lengths % q
        tail_at = whole.sum() * q + np.cumsum(rest) - rest
        place = np.where(turn < whole[queue[row]], self.quantum_place(queue[row], turn) * q,
                         tail_at[queue[row]]) + within
        # quanta of one document that follow each other stay together
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + size[:-1])
        first = np.flatnonzero(new)
        size = np.add.reduceat(size, first) if len(first) else size
        return row[first], skip[first], size, place[first]

    def segments(self, queue: np.ndarray, start: np.ndarray, length: np.ndarray) -> dict[str, np.ndarray]:
        """Cut stretches of queue tokens into pieces that each lie in one sequence.

        Returns ``row`` (index of the stretch), ``skip`` (tokens of the stretch
        before the piece), ``length``, ``sequence`` and ``offset``.
        """
        row, skip, size, place = self.places(queue, start, length)
        edges, full = self._edges()
        short = full * self.window
        sequence_of = lambda x: np.where(x < short, x // self.window, full + np.searchsorted(edges, x, "right") - 1)
        start_of = lambda k: np.where(k < full, k * self.window, edges[np.clip(k - full, 0, len(edges) - 1)])
        part, more, size = _cut(place, size, sequence_of, start_of)
        at = place[part] + more
        sequence = sequence_of(at)
        return {"row": row[part], "skip": skip[part] + more, "length": size,
                "sequence": sequence, "offset": at - start_of(sequence)}

    def _edges(self) -> tuple[np.ndarray, int]:
        """Starts of the sequences that hold the last, short window, and the number of full ones."""
        full, left = divmod(sum(self.lengths), self.window)
        edges = [full * self.window]
        for bit in reversed(range(left.bit_length())):
            if left >> bit & 1:
                edges.append(edges[-1] + (1 << bit))
        return np.array(edges, np.int64), full


@dataclass(frozen=True)
class Mixture:
    """A schedule of any number of sources, numbered from the largest one.

    ``levels`` fill the last queue of ``top``: schedules of the small sources
    in groups, then of these groups, until one is left.
    """

    top: Schedule
    levels: tuple[tuple[Schedule, ...], ...]

    def segments(self, source: np.ndarray, start: np.ndarray, length: np.ndarray) -> dict[str, np.ndarray]:
        """As in ``Schedule``, for stretches of source tokens."""
        row, skip = np.arange(len(source)), np.zeros(len(source), np.int64)
        own = len(self.top.lengths) - bool(self.levels)
        for level in self.levels:
            group = np.where(source < own, -1, (source - own) // QUEUES)
            parts = []
            for g in np.unique(group):
                at = np.flatnonzero(group == g)
                if g < 0:
                    parts.append((row[at], skip[at], length[at], start[at], source[at]))
                else:
                    piece, more, size, place = level[g].places((source[at] - own) % QUEUES, start[at], length[at])
                    parts.append((row[at][piece], skip[at][piece] + more, size, place, np.full(len(piece), own + g)))
            if parts:
                row, skip, length, start, source = map(np.concatenate, zip(*parts))
        order = np.lexsort((skip, row))
        row, skip = row[order], skip[order]
        found = self.top.segments(source[order], start[order], length[order])
        return found | {"row": row[found["row"]], "skip": skip[found["row"]] + found["skip"]}


def _cut(start, length, index_of, start_of):
    """Split [start, start + length) where ``index_of`` changes: row, tokens skipped, length."""
    first, last = index_of(start), index_of(start + length - 1)
    count = last - first + 1
    row = np.repeat(np.arange(len(start)), count)
    index = first[row] + ranges(count)
    begin = np.maximum(start[row], start_of(index))
    end = np.minimum((start + length)[row], np.where(index == last[row], np.iinfo(np.int64).max, start_of(index + 1)))
    return row, begin - start[row], end - begin


def pack_documents(docs: DataFrame, work_dir: str, tokenizer: str, end_id: int = 2,
                   shares: Mapping[str, float] | None = None, window: int = 4096, quantum: int = 512,
                   payload: str = "tokens") -> DataFrame:
    """Pack the ids of all ``docs`` (``doc_id``, ``text``, ``source``) into sequences.

    Returns one row per piece of a document: ``doc_id``, ``source``, ``start``
    (ids of the document before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and the piece's ``tokens`` or,
    with ``payload="ids_crc32"``, their checksum.

    ``shares`` gives the target proportion of each source (default: what the
    source holds, which uses up all queues together).  A source without a given
    share gets the smallest one.  When a queue runs dry the others keep their
    proportions.  Null sources are a source of their own; null and empty texts
    hold the end id alone; repeated rows are packed as often as they occur; an
    empty table gives no rows.  Ids are kept in the new folder ``work_dir``.
    """
    spark = docs.sparkSession
    columns = ["doc_id", "text", "source"] if "source" in docs.columns else ["doc_id", "text"]
    encode_documents(docs.select(*columns), tokenizer, end_id, count_by_source=True, as_bytes=True).write.option(
        "compression", "zstd").parquet(work_dir)
    rows = spark.read.parquet(work_dir)

    # one row per file and source, then one per source: neither grows with the rows of a file
    held = rows.groupBy("part", "source").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    sources = held.groupBy("source").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"))
    by_size = Window.orderBy(F.desc("n"), F.asc("source"))
    sources = sources.withColumn("queue", F.row_number().over(by_size) - 1)
    sizes = sources.select("queue", "n", "files", *["source"] * bool(shares)).toArrow().sort_by("queue")
    lengths = sizes["n"].to_pylist()
    wanted = [float(shares.get(source, 0)) for source in sizes["source"].to_pylist()] if shares else lengths
    schedule = mixture(lengths, wanted, window, quantum)

    places = held.alias("h").join(sources.alias("s"), F.col("h.source").eqNullSafe(F.col("s.source"))).select(
        "h.part", F.col("h.source").alias("_source"), "queue", F.col("before").alias("place_start"))
    if sum(sizes["files"].to_pylist()) <= SENT_PLACES:
        places = F.broadcast(places)  # so the ids need not be shuffled
    placed = rows.join(places, (rows.part == places.part) & rows.source.eqNullSafe(places._source)).select(
        "doc_id", rows.source, "queue", (F.col("place_start") + F.col("part_start")).alias("queue_start"),
        "n_tokens", "tokens")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1_000) for whole in batches for at in range(0, whole.num_rows, 1_000)):
            number = lambda name: batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)
            counts = number("n_tokens")
            found = schedule.segments(number("queue"), number("queue_start"), counts)
            row, skip, length = found["row"], found["skip"], found["length"]
            pieces = _pieces(list_of_bytes(batch.column("tokens")), row, skip, length)
            last = pieces if payload == "tokens" else pa.array(list_checksums(pieces)[0])
            index = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(index), batch.column("source").take(index), pa.array(skip),
                 pa.array(length), pa.array(counts[row]), pa.array(found["sequence"]),
                 pa.array(found["offset"]), last],
                names=["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", payload])

    return placed.mapInArrow(cut, "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
                             "sequence_id bigint, offset bigint, "
                             + ("tokens array<int>" if payload == "tokens" else "ids_crc32 bigint"))


def mixture(lengths: list[int], wanted: list[float], window: int = 4096, quantum: int = 512) -> Mixture:
    """The schedule of sources of these lengths, largest first, in the ``wanted`` proportions."""
    def schedule(lengths: list[int], wanted: list[float]) -> Schedule:
        total = sum(wanted) or 1
        return Schedule(tuple(map(int, lengths)), tuple(max(1, round(SHARE_UNITS * w / total)) for w in wanted),
                        quantum, window)

    own = len(lengths) if len(lengths) <= QUEUES else QUEUES - 1
    small, shares, levels = lengths[own:], wanted[own:], []
    while len(small) > 1:
        groups = [slice(at, at + QUEUES) for at in range(0, len(small), QUEUES)]
        levels.append(tuple(schedule(small[g], shares[g]) for g in groups))
        small, shares = [sum(small[g]) for g in groups], [sum(shares[g]) for g in groups]
    return Mixture(schedule(lengths[:own] + small, wanted[:own] + shares), tuple(levels))


def _pieces(tokens: pa.ListArray, row: np.ndarray, skip: np.ndarray, length: np.ndarray) -> pa.ListArray:
    """The stretch [skip, skip + length) of each row's list; stretches of a row come in order without gaps."""
    first = tokens.offsets.to_numpy().astype(np.int64)
    begin = first[row] + skip
    values = tokens.values.slice(int(first[0]), int(first[-1] - first[0]))
    return pa.ListArray.from_arrays(
        pa.array(np.append(begin - first[0], first[-1] - first[0]).astype(np.int32)), values)
