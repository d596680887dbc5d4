"""Streams that stop and restart neither lose nor double count input."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, sf_dir
from lodestar.operators.dedup import current_reviews
from lodestar.operators.listings import with_price
from lodestar.operators.moments import moments
from lodestar.plans.reviews import REVIEW_SCHEMA, read_reviews
from lodestar.streaming import jobs as S


def _drop(df, folder: str, name: str) -> None:
    """Deliver one more file of a feed into ``folder``."""
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_incoming", name))
    src = os.path.join(folder, "_incoming", name)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.link(os.path.join(src, part), os.path.join(folder, f"{name}.parquet"))


def _stream(spark, folder: str, schema: str):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_listing_moments_survive_restart(spark):
    lines = spark.read.parquet(os.path.join(sf_dir(), "listing_lines.parquet"))
    feed, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="work-")
    first, second = lines.where(F.col("line_no") % 2 == 0), lines.where(F.col("line_no") % 2 == 1)
    _drop(first, feed, "a")
    S.stream_listing_moments(spark, "", work, lines=_stream(spark, feed, S.LISTING_SCHEMA))
    _drop(second, feed, "b")
    _drop(first, feed, "c")  # the same lines delivered again count again
    got = S.stream_listing_moments(spark, "", work, lines=_stream(spark, feed, S.LISTING_SCHEMA))
    want = moments(with_price(first.unionByName(second).unionByName(first)), "price")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], rel=1e-9)


def test_review_ingest_survives_restart_and_redelivery(spark):
    reviews = read_reviews(spark, sf_dir())
    feed, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="work-")
    early = reviews.where(F.col("review_id") % 3 == 0)
    _drop(early, feed, "a")
    S.stream_review_ingest(spark, "", work, feed=_stream(spark, feed, REVIEW_SCHEMA))
    _drop(reviews, feed, "b")
    _drop(early, feed, "c")
    got = S.stream_review_ingest(spark, "", work, feed=_stream(spark, feed, REVIEW_SCHEMA))
    want = current_reviews(reviews)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_hotel_daily_ratings_follow_edits(spark):
    reviews = read_reviews(spark, sf_dir())
    feed, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="work-")
    _drop(reviews.where(F.col("review_id") % 2 == 0), feed, "a")
    _drop(reviews, feed, "b")
    got = S.stream_hotel_daily_ratings(spark, "", work, feed=_stream(spark, feed, REVIEW_SCHEMA))
    cur = current_reviews(reviews).withColumn("day", F.to_date("posted_at"))
    want = cur.groupBy("hotel_id", "day").agg(F.count("rating").alias("n"), F.avg("rating").alias("mean_rating"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], key_len=2)


def test_score_requests_answer_each_id_once(spark):
    requests = spark.read.schema(S.REQUEST_SCHEMA).parquet(os.path.join(sf_dir(), "score_requests.parquet"))
    feed, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="work-")
    _drop(requests, feed, "a")
    _drop(requests.where(F.col("request_id") % 4 == 0), feed, "b")  # client retries
    got = S.stream_score_requests(spark, sf_dir(), work, requests=_stream(spark, feed, S.REQUEST_SCHEMA))
    ids = [r["request_id"] for r in got.collect()]
    assert len(ids) == len(set(ids)) == requests.select("request_id").distinct().count()


def test_answers_of_a_day_share_a_file(spark, tmp_path):
    requests = spark.range(400).select(
        F.col("id").alias("request_id"), F.lit(1).cast("bigint").alias("model_id"), F.array(F.lit(1.0)).alias("features"),
        F.timestamp_seconds(F.col("id") % 5 * 86400).alias("requested_at"),
        F.timestamp_seconds(F.col("id") % 5 * 86400).alias("received_at"))
    requests.write.parquet(f"{tmp_path}/score_requests.parquet")
    spark.createDataFrame([(1, [2.0], 3.0)], "model_id bigint, weights array<double>, bias double").write.parquet(
        f"{tmp_path}/linear_models.parquet")
    found = S.stream_score_requests(spark, str(tmp_path), f"{tmp_path}/work")
    assert {tuple(r) for r in found.collect()} == {(i, 1, 5.0) for i in range(400)}
    assert len(found.inputFiles()) == 5


def test_vocabulary_stream_follows_edits_and_restarts(spark):
    reviews = read_reviews(spark, sf_dir())
    feed, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="work-")
    _drop(reviews.where(F.col("review_id") % 2 == 1), feed, "a")
    S.stream_review_vocabulary(spark, "", work, feed=_stream(spark, feed, REVIEW_SCHEMA))
    _drop(reviews, feed, "b")
    _drop(reviews.where(F.col("review_id") % 5 == 0), feed, "c")
    got = S.stream_review_vocabulary(spark, "", work, feed=_stream(spark, feed, REVIEW_SCHEMA))
    from lodestar.operators import tfidf as T

    want = T.vocabulary(T.corpus(current_reviews(reviews), "review_id", "review"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], rel=1e-12)


def test_many_small_batches_read_their_own_buckets(spark, tmp_path, monkeypatch):
    from lodestar.operators import store

    monkeypatch.setattr(store, "COMPACT_EVERY", 3)
    reviews = read_reviews(spark, sf_dir()).where(F.col("review_id") % 10 == 0).persist()
    feed = str(tmp_path / "feed")
    os.mkdir(feed)
    for i, part in enumerate([reviews.where(F.col("review_id") % 30 == 10 * (i % 3)) for i in range(4)]):
        _drop(part, feed, f"f{i}")
    got = S.stream_hotel_daily_ratings(spark, "", str(tmp_path / "days"), feed=_stream(spark, feed, REVIEW_SCHEMA))
    want = current_reviews(reviews).groupBy("hotel_id", F.to_date("posted_at")).agg(F.count("rating"), F.avg("rating"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], key_len=2)
    terms = S.stream_document_frequency(spark, "", str(tmp_path / "terms"), feed=_stream(spark, feed, REVIEW_SCHEMA))
    from lodestar.operators import tfidf as T

    docs = T.with_tokens(T.corpus(reviews, "review_id", "review")).select("doc_id", F.explode("tokens").alias("term")).distinct()
    assert {tuple(r) for r in terms.collect()} == {tuple(r) for r in docs.groupBy("term").count().collect()}

    history = str(tmp_path / "days" / "reviews")
    assert any(complete for _, complete in store._published(spark, history))
    one = reviews.where("review_id is not null").limit(1)
    found = store.find_history(spark, history, one, "review_id", below=99)
    assert {r.review_id for r in found.collect()} == {r.review_id for r in one.collect()}
    filters = found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "bucket" in filters and filters.count(",") <= 1  # a single bucket


def test_an_id_counts_once_for_a_term_over_edits_and_batches(spark, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    os.mkdir(feed)
    batches = [[(1, "a b"), (1, "b c"), (1, None), (2, "A"), (3, None), (None, "n"), (None, "n a")], [(1, "c d"), (1, "c d"), (2, "a")]]
    for i, texts in enumerate(batches):
        rows = spark.createDataFrame(texts, "review_id bigint, review string")
        columns = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in (
            field.split() for field in REVIEW_SCHEMA.split(", "))]
        _drop(rows.select(*columns), feed, f"f{i}")
        got = S.stream_document_frequency(spark, "", work, feed=_stream(spark, feed, REVIEW_SCHEMA))
    assert {tuple(r) for r in got.collect()} == {("a", 3), ("b", 1), ("c", 1), ("d", 1), ("n", 1)}


def test_late_reviews_after_window_close_are_dropped(spark):
    reviews = read_reviews(spark, sf_dir())
    cutoff = reviews.agg(F.expr("percentile_approx(posted_at, 0.5)")).first()[0]
    recent = reviews.where(F.col("posted_at") >= F.lit(cutoff))
    stale = reviews.where(F.col("posted_at") < F.lit(cutoff) - F.expr("INTERVAL 5 DAYS"))
    feed, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="work-")
    _drop(recent, feed, "a")
    S.stream_late_rating_windows(spark, "", work, feed=_stream(spark, feed, REVIEW_SCHEMA))
    _drop(stale, feed, "b")  # arrives after the watermark passed all of its windows
    got = S.stream_late_rating_windows(spark, "", work, feed=_stream(spark, feed, REVIEW_SCHEMA)).collect()
    assert got and all(r["day"] >= cutoff.date() for r in got)
    counted = sum(r["n"] for r in got)
    assert 0 < counted <= recent.where(F.col("rating").isNotNull()).count()
