"""What a micro-batch changes in the current versions of reviews.

Each micro-batch stores the greatest delivered version of each of its reviews
(``operators.store``, in buckets of ids).  The versions that were current before
are looked up in the buckets of the batch's own review ids.  Aggregates
over current reviews are then kept by sums of changes: the version that was
current counts -1 and the one that is current now +1.  A review whose current
version stays the same adds up to nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.dedup import REVIEW_KEY, current_reviews
from lodestar.operators.store import add_history, find_history


def review_changes(spark: SparkSession, store: str, batch: DataFrame, version: int) -> DataFrame:
    """Review rows with ``change`` -1 (current before the batch) or +1 (current after it).

    The batch's reviews are stored as ``version`` of ``store``; a replay finds
    them there and yields the same changes again.
    """
    delivered = current_reviews(batch)
    add_history(spark, store, delivered, REVIEW_KEY, version, current_reviews)
    stored = find_history(spark, store, batch, REVIEW_KEY, below=version)
    if stored is None:
        return delivered.withColumn("change", F.lit(1))
    before = current_reviews(stored.select(*batch.columns))
    after = current_reviews(before.unionByName(delivered))
    return before.withColumn("change", F.lit(-1)).unionByName(after.withColumn("change", F.lit(1)))
