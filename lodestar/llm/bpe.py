"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one BPE encoding, so it has exactly
one last token.  That token is the one that ends at the prefix's end and may
follow the last token of the prefix before it.  A table of last tokens
therefore holds the encodings of all prefixes at once: appending bytes only
extends it, and after an edit it is recomputed from the edit until it agrees
with the old table again.

Two tokens may stand side by side if no merge across their boundary would have
come before the merges that made them.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.arrow import byte_strings, packed_lists, raw_text, text_slices

#: How GPT-2 style vocabularies split text; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Remembered answers at most, of each kind; the memory starts anew beyond it.
REMEMBERED = 400_000
NEVER = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def learn_merges(ranks: dict[bytes, int]) -> dict[int, tuple[int, int]]:
    """The two tokens that each longer token was merged from."""
    encoder, splits = PrefixEncoder(ranks, {}), {}
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut], NEVER), ranks.get(token[cut:], NEVER)
            if left < rank and right < rank and encoder.fit(left, right):
                splits[rank] = (left, right)
                encoder.add_merge(rank, left, right)
                break
    return splits


class PrefixEncoder:
    """Encodes byte strings with the tokens ``ranks`` and the merges ``splits``."""

    def __init__(self, ranks: dict[bytes, int], splits: dict[int, tuple[int, int]]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=0)
        self.merges: dict[tuple[int, int], int] = {}
        # tokens at a token's left and right edge, each with the rank of the merge that uses it up
        self.left = {rank: ((rank, NEVER),) for rank in ranks.values()}
        self.right = dict(self.left)
        self.known: dict[tuple[int, int], bool] = {}
        for rank in sorted(splits):
            self.add_merge(rank, *splits[rank])

    def add_merge(self, rank: int, left: int, right: int) -> None:
        self.merges[left, right] = rank
        self.left[rank] = ((rank, NEVER), (left, rank), *self.left[left][1:])
        self.right[rank] = ((rank, NEVER), (right, rank), *self.right[right][1:])

    def fit(self, one: int, two: int) -> bool:
        """Whether the encoding of both tokens' bytes is just these two tokens."""
        merges = self.merges
        for a, a_used in self.right[one]:
            for b, b_used in self.left[two]:
                rank = merges.get((a, b), NEVER)
                # of merges of equal rank the left one comes first
                if rank < a_used and rank <= b_used and rank != NEVER:
                    return False
        return True

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Append to ``last`` the last tokens of all prefixes of ``data`` that it lacks."""
        ranks, known = self.ranks, self.known
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = ranks.get(data[start:end])
                if token is None:
                    continue
                if start:
                    pair = (last[start - 1], token)
                    fits = known.get(pair)
                    if fits is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        fits = known[pair] = self.fit(*pair)
                    if not fits:
                        continue
                last.append(token)
                break
        return last

    def edit(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:end]`` by ``new``; only tokens near the edit are found anew."""
        text = data[:start] + new + data[end:]
        table, shift, same = last[:start], len(text) - len(data), 0
        while len(table) < len(text) and same < self.longest:
            at = len(table) + 1
            self.extend(text[:at], table)
            same = same + 1 if at > start + len(new) and table[-1] == last[at - 1 - shift] else 0
        return text, table + last[len(table) - shift:]

    def tokens(self, last: list[int], lengths: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= lengths[last[end - 1]]
        return found[::-1]


class TextEncoder:
    """Encodes and decodes columns of texts; each distinct part of them once."""

    def __init__(self, ranks: dict[bytes, int], splits: dict[int, tuple[int, int]], pattern: str = SPLIT_PATTERN):
        self.prefixes = PrefixEncoder(ranks, splits)
        self.pattern = regex.compile(pattern)
        self.words = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.words[rank] = token
        self.lengths = list(map(len, self.words))
        self.vocabulary = pa.array(self.words, pa.binary())
        self.pieces: dict[str, bytes] = {}

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one match of the pattern, as the bytes of int32."""
        ids = self.pieces.get(piece)
        if ids is None:
            data = piece.encode()
            whole = self.prefixes.ranks.get(data)
            found = [whole] if whole is not None else self.prefixes.tokens(self.prefixes.extend(data, []), self.lengths)
            ids = array("i", found).tobytes()
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """One list of int32 ids for each text (none of them null)."""
        data, bounds = raw_text(texts)
        starts = _safe_cuts(data)
        starts[bounds[:-1][bounds[:-1] < len(data)]] = True
        first = np.flatnonzero(starts)
        through = np.searchsorted(first, bounds)
        parts = byte_strings(data, first).dictionary_encode()
        encode = self.encode_piece
        table = packed_lists(b"".join(map(encode, self.pattern.findall(part)))
                             for part in parts.dictionary.cast(pa.string()).to_pylist())
        ids = table.take(parts.indices)
        return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[through]), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for."""
        return join_values(self.vocabulary, ids)


def join_values(table: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    """For each list, the values of ``table`` at its ids, one after the other."""
    found = table.take(ids.flatten())
    ends = np.frombuffer(found.buffers()[1], np.int32)[:len(found) + 1] if len(found) else np.zeros(1, np.int32)
    offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    return pa.Array.from_buffers(pa.binary(), len(ids), [
        None, pa.py_buffer(np.ascontiguousarray(ends[offsets])), found.buffers()[2] or pa.py_buffer(b"")])


def _safe_cuts(data: np.ndarray) -> np.ndarray:
    """Where text may be cut without changing how the pattern splits it.

    That is before ASCII white space that follows something else, and before
    ASCII punctuation that follows an ASCII letter.  Behind characters that
    may be white space beyond ASCII there is no cut.
    """
    starts = np.zeros(len(data), bool)
    if len(data):
        starts[0] = True
        space = (data == 32) | ((data >= 9) & (data <= 13))
        letter = ((data | 32) >= 97) & ((data | 32) <= 122)
        mark = (data > 32) & (data < 127) & ~letter & ~((data >= 48) & (data <= 57))
        solid = (data > 32) & (data != 127)
        solid[1:] &= ~((data[1:] >= 128) & (data[:-1] == 0xC2))
        solid[2:] &= ~((data[2:] >= 128) & (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3))
        starts[1:] = (space[1:] & solid[:-1]) | (mark[1:] & letter[:-1])
    return starts


def decimal_words(size: int) -> pa.BinaryArray:
    """Each id below ``size`` in decimal, with a space after it."""
    return pc.binary_join_element_wise(pa.array(range(size)).cast(pa.string()), "", " ").cast(pa.binary())


def encode_documents(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN,
                     payload: str = "tokens") -> DataFrame:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) with a rank file.

    Returns ``doc_id``, ``n_tokens`` and ``tokens``.  With ``payload="digests"``
    the ids are decoded again and two SHA-256 digests take their place:
    ``ids_sha256`` of the decimal ids joined by spaces, ``decoded_sha256`` of
    the decoded bytes.  A null text is an empty one and has no ids; repeated
    rows stay; other columns are dropped.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in text_slices(batches):
            if encoder is None:
                known = read_ranks(ranks)
                encoder = TextEncoder(known, learn_merges(known), pattern)
                numbers = decimal_words(len(encoder.words))
            ids = encoder.encode(batch.column("text"))
            counts = pa.array(np.diff(ids.offsets.to_numpy()).astype(np.int64))
            last = [ids] if payload == "tokens" else [
                _digests(join_values(numbers, ids), 1), _digests(encoder.decode(ids), 0)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, *last], names=names)

    last = {"tokens": "array<int>"} if payload == "tokens" else {"ids_sha256": "string", "decoded_sha256": "string"}
    names = ["doc_id", "n_tokens", *last]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id bigint, n_tokens bigint, " + ", ".join(map(" ".join, last.items())))


def _digests(values: pa.BinaryArray, dropped: int) -> pa.StringArray:
    """SHA-256 of each value without its last ``dropped`` bytes."""
    ends = np.frombuffer(values.buffers()[1], np.int32)[:len(values) + 1].tolist()
    data = memoryview(values.buffers()[2])
    return pa.array([sha256(data[a:max(a, b - dropped)]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())
