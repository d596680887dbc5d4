"""Small helpers for Arrow batches inside tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DataType, StructField, StructType

#: Text handled at once in a task; keeps a worker within a few hundred MB.
SLICE_BYTES = 6 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds about ``limit`` bytes.

    Null texts become empty ones.  A single text longer than the limit stays
    whole in a slice of its own.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
            part = batch.slice(start, stop - start)
            yield part.set_column(at, column, pc.fill_null(part.column(at).cast(pa.string()), ""))
            start = stop


def with_fields(schema: StructType, added: dict[str, DataType]) -> StructType:
    """``schema`` with more nullable fields at its end."""
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in added.items())])


def raw_text(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n + 1 offsets of the texts in them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets.astype(np.int64) - offsets[0]


def byte_strings(data: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """``data`` cut at ``starts`` (ascending, the first one 0) into binary values."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def packed_lists(lists: Iterable[bytes]) -> pa.ListArray:
    """Lists of int32 from their bytes."""
    lists = list(lists)
    ends = np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists))) // 4
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)),
                                    pa.array(np.frombuffer(b"".join(lists), np.int32)))


def ranges(counts: np.ndarray) -> np.ndarray:
    """0..c-1 for each count c, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
