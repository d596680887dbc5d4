"""Token ids of whole texts from a tokenizer that never joins across white space.

The vocabulary drops white space and splits letters from punctuation before it
merges anything, so a text's ids are the ids of its parts.  Each distinct part
is therefore tokenized once, and the documents' ids are gathered from that table.
"""

from __future__ import annotations

import os
import sys
from array import array
from types import ModuleType

import numpy as np
import pyarrow as pa

from lodestar.llm.arrow import byte_strings, packed_lists, raw_text

#: Parts handed to the tokenizer at once (its results take about 1 KB each).
PARTS = 20_000
#: Parts whose ids are remembered from slice to slice, before the memory starts anew.
REMEMBERED = 400_000


def word_tokenizer(path: str, end_id: int = 2) -> WordTokenizer:
    """The tokenizer of this process for a file, loaded by the first task that asks for it.

    Spark reuses its Python workers, but each task brings its own copy of this
    package; what must outlive a task is kept in a module of its own.
    """
    # every task has one core, and threads would each hold on to memory
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    kept = vars(sys.modules.setdefault("lodestar_tokenizers", ModuleType("lodestar_tokenizers")))
    key = f"{path}:{end_id}"
    if key not in kept:
        kept[key] = WordTokenizer(path, end_id)
    return kept[key]


class WordTokenizer:
    """Encodes columns of texts with a ``tokenizers`` file of that kind.

    ``end_id`` is appended to every text.  Strings of special tokens inside a
    text are ordinary text.
    """

    def __init__(self, path: str, end_id: int = 2):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.units = _byte_units()
        self.known: dict[str, bytes] = {}
        self.end_id = end_id

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """One list of int32 ids for each text (none of them null)."""
        data, bounds = raw_text(texts)
        kind = _byte_kinds()[data]
        starts = np.ones(len(data), bool)
        # a part starts after white space, at a text's start, and at ASCII punctuation after a letter
        starts[1:] = (kind[:-1] == 1) | ((kind[:-1] == 2) & (kind[1:] == 3))
        starts[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts &= kind != 1
        kept = kind != 1
        capital = (data >= 65) & (data <= 90)
        lower = (data + (capital.astype(np.uint8) << 5))[kept]
        first = np.flatnonzero(starts[kept])
        through = np.searchsorted(np.flatnonzero(starts), bounds[1:])  # parts up to each text's end
        del kind, capital, kept, starts

        parts = byte_strings(lower, first).dictionary_encode()
        table = self._table(parts.dictionary)
        codes = np.insert(parts.indices.to_numpy(zero_copy_only=False), through, len(table) - 1)
        ids = table.take(pa.array(codes))
        ends = ids.offsets.to_numpy()[through + np.arange(1, len(texts) + 1)]
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), ids.values)

    def _table(self, parts: pa.BinaryArray) -> pa.ListArray:
        """Ids of each part, and after them a last entry that holds the end id."""
        words = parts.cast(pa.string()).to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = [word for word in words if word not in known]
        other = []
        for word in new:
            if word.isalpha() and max(word) < "\u0250" and word == word.lower():
                # nothing to normalize or split in a lower-case Latin word
                units = word if word.isascii() else word.encode().decode("latin-1").translate(self.units)
                known[word] = array("i", [token.id for token in self.model.tokenize(units)]).tobytes()
            else:
                other.append(word)
        for at in range(0, len(other), PARTS):
            some = other[at:at + PARTS]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                known[word] = array("i", found.ids).tobytes()
        return packed_lists([*map(known.__getitem__, words), array("i", [self.end_id]).tobytes()])


def _byte_units() -> dict[int, str]:
    """The visible characters that byte-level vocabularies write for bytes that are none."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {byte: chr(256 + i) for i, byte in enumerate(hidden)}


def _byte_kinds() -> np.ndarray:
    """For each byte: 1 ASCII white space, 2 ASCII letter, 3 ASCII punctuation, else 0."""
    kinds = np.zeros(256, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = 1
    kinds[33:127] = 3
    kinds[48:58] = 0
    kinds[65:91] = kinds[97:123] = 2
    return kinds
