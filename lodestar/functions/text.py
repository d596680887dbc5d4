"""Text cleaning and tokenizing as native column expressions.

Cleaning keeps only what a simple bag-of-words model needs:

1. lower-case the text;
2. delete every character other than ASCII letters, digits, underscore and
   ASCII whitespace (``cafe`` with an accent becomes ``caf``, ``wasn't``
   becomes ``wasnt``);
3. collapse each whitespace run to one space;
4. trim the outer space.

Tokens are the cleaned text split on single spaces, so a text that cleans to
nothing yields one empty token and a null text yields null (no tokens).
All four steps run inside whole-stage code generation; no Python UDF is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by step 2: Java's \w is [a-zA-Z_0-9] and \s is [ \t\n\x0B\f\r].
_NOT_WORD_OR_SPACE = r"[^\w\s]+"
_SPACE_RUN = r"\s+"


def clean_text(text: Column) -> Column:
    """Lower-case ASCII words separated by single spaces; null stays null."""
    lowered = F.lower(text)
    kept = F.regexp_replace(lowered, _NOT_WORD_OR_SPACE, "")
    collapsed = F.regexp_replace(kept, _SPACE_RUN, " ")
    return F.trim(collapsed)


def tokenize(cleaned: Column) -> Column:
    """Split cleaned text on single spaces, keeping repeats and order."""
    return F.split(cleaned, " ", -1)


def with_neighbour_pairs(tokens: Column) -> Column:
    """The tokens, and after them each two neighbouring ones joined by a space."""
    pairs = F.transform(F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))),
                        lambda token, i: F.concat(token, F.lit(" "), F.get(tokens, i + 1)))
    return F.concat(tokens, pairs)


def text_tokens(text: Column) -> Column:
    """Tokens of raw text: ``tokenize(clean_text(text))``."""
    return tokenize(clean_text(text))
