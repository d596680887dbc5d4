"""Terms of whole texts, counted for many texts at once.

A term is a maximal run of ASCII letters, of characters beyond ASCII and, if
wanted, of digits.  Only A-Z are lower-cased.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.llm.arrow import byte_strings, raw_text

#: The characters between terms that may hold digits, for Spark's regular expressions.
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class TermCounts(NamedTuple):
    """Distinct ``terms`` and, ordered by text, how often each text holds which of them."""

    terms: pa.StringArray
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


def count_terms(texts: pa.StringArray, digits: bool) -> TermCounts:
    """Count the terms of each text (none of them null)."""
    data, bounds = raw_text(texts)
    of_term = np.ones(256, bool)
    of_term[:128] = False
    of_term[65:91] = of_term[97:123] = True
    of_term[48:58] = digits
    inside = of_term[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    starts[first] = inside[first]

    capital = (data >= 65) & (data <= 90)
    lower = (data + (capital.astype(np.uint8) << 5))[inside]
    words = byte_strings(lower, np.flatnonzero(starts[inside])).dictionary_encode()
    text = np.searchsorted(bounds, np.flatnonzero(starts), "right") - 1
    size = max(1, len(words.dictionary))
    pairs, count = np.unique(text * size + words.indices.to_numpy(), return_counts=True)
    return TermCounts(words.dictionary.cast(pa.string()), pairs // size, pairs % size, count)


def distinct_terms(text: Column) -> Column:
    """The different terms of a text, digits included, as a column of arrays (null: none)."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.array_distinct(F.split(lower, BETWEEN_TERMS)), "")
