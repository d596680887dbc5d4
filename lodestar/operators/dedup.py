"""Keeping the current version of each keyed record.

Feeds re-deliver rows and later edits reuse the key.  The current version of a
key is the row that is greatest by a list of ordering columns (for reviews:
latest ``ingested_at``, then the greater text with null lowest, then the higher
rating).  The remaining columns are appended to the comparison so that the
choice is total and every run picks the same row.

The job is one ``max(struct(...))`` aggregation per key.  It has a partial
(map-side) step, so a key delivered a million times is collapsed inside each
input task before the shuffle, and the final task for that key receives one
row per input partition rather than all of its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVIEW_KEY = "review_id"
REVIEW_ORDER = ("ingested_at", "review", "rating")


def latest_versions(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order``, then by the other columns.

    Struct comparison puts null below every value, which is the wanted
    "null lowest" tie-break.  Output columns keep the input order and types.
    """
    columns = df.columns
    rest = [c for c in columns if c != key and c not in order]
    ranked = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_v")
    best = df.groupBy(key).agg(F.max(ranked).alias("_v"))
    return best.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in columns])


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Current version of every review in a review feed."""
    return latest_versions(reviews, REVIEW_KEY, REVIEW_ORDER)
