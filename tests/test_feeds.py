"""Streams over tables kept as folders: files that come later, out of order, or after a failed attempt."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, sf_dir
from lodestar.operators import tfidf as T
from lodestar.operators.dedup import current_reviews
from lodestar.operators.listings import with_price
from lodestar.operators.moments import merge_moments, moments
from lodestar.operators.store import commit_version, committed_versions, read_current
from lodestar.operators.summaries import parse_summaries
from lodestar.plans.models import score_requests_batch
from lodestar.plans.reviews import compact_reviews, read_reviews, upsert_reviews
from lodestar.streaming import jobs as S


def rows(df):
    return [tuple(r) for r in df.collect()]


def document_frequency(reviews):
    docs = T.with_tokens(T.corpus(reviews, "review_id", "review"))
    return docs.select("doc_id", F.explode("tokens").alias("term")).distinct().groupBy("term").agg(F.count("*").alias("df"))


def daily_ratings(reviews):
    days = current_reviews(reviews).groupBy("hotel_id", F.to_date("posted_at").alias("day"))
    return days.agg(F.count("rating").alias("n"), F.avg("rating").alias("mean_rating"))


CASES = [
    (S.stream_listing_moments, "listing_lines", lambda df: moments(with_price(df), "price")),
    (S.stream_summary_merge, "chunk_summaries", lambda df: merge_moments(parse_summaries(df))),
    (S.stream_review_ingest, "reviews", current_reviews),
    (S.stream_document_frequency, "reviews", document_frequency),
    (S.stream_review_vocabulary, "reviews", lambda df: T.vocabulary(T.corpus(current_reviews(df), "review_id", "review"))),
    (S.stream_hotel_daily_ratings, "reviews", daily_ratings),
]


@pytest.mark.parametrize("job,table,expected", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_a_folder_table_may_grow_between_runs(spark, tmp_path, job, table, expected):
    whole = read_reviews(spark, sf_dir()) if table == "reviews" else spark.read.parquet(f"{sf_dir()}/{table}.parquet")
    folder, work = str(tmp_path / f"{table}.parquet"), str(tmp_path / "work")
    for half in (0, 1):
        part = whole.where(F.pmod(F.xxhash64(*whole.columns), F.lit(2)) == half)
        part.repartition(3).write.mode("append").parquet(folder)
        found = rows(job(spark, str(tmp_path), work))
    assert_same_rows(found, rows(expected(whole)), rel=1e-9)


def test_requests_are_all_answered_in_any_order(spark, tmp_path):
    whole = spark.read.schema(S.REQUEST_SCHEMA).parquet(f"{sf_dir()}/score_requests.parquet")
    os.symlink(f"{sf_dir()}/linear_models.parquet", tmp_path / "linear_models.parquet")
    cuts = whole.selectExpr("percentile_approx(received_at, array(0.33, 0.66)) c").first()["c"]
    third = F.when(F.col("received_at") > cuts[1], 0).when(F.col("received_at") > cuts[0], 1).otherwise(2)
    for number in (0, 1, 2):  # the newest requests are delivered first
        whole.where(third == number).coalesce(1).write.mode("append").parquet(str(tmp_path / "score_requests.parquet"))
        found = S.stream_score_requests(spark, str(tmp_path), str(tmp_path / "work"))
    whole.limit(50).write.mode("append").parquet(str(tmp_path / "score_requests.parquet"))  # retries
    found = S.stream_score_requests(spark, str(tmp_path), str(tmp_path / "work"))
    assert_same_rows(rows(found), rows(score_requests_batch(spark, sf_dir())), key_len=1)


def test_late_windows_read_a_folder_table(spark, tmp_path):
    read_reviews(spark, sf_dir()).repartition(2).write.parquet(str(tmp_path / "reviews.parquet"))
    assert S.stream_late_rating_windows(spark, str(tmp_path), str(tmp_path / "work")).count() > 0


def test_a_half_written_attempt_leaves_no_trace(spark, tmp_path):
    store, table = str(tmp_path / "store"), spark.range(100).toDF("id")
    commit_version(table.where("id < 10"), store, 1)
    # made up for the test: some files of a load that stopped before it was published
    table.where("id < 25").write.parquet(f"{store}/data/load=2-stopped")
    assert committed_versions(spark, store) == [1] and read_current(spark, store).count() == 10
    assert commit_version(table, store, 2) and read_current(spark, store).count() == 100


def test_a_load_writes_only_its_own_rows_until_compaction(spark, tmp_path):
    reviews, store = read_reviews(spark, sf_dir()), str(tmp_path / "store")
    upsert_reviews(spark, store, reviews)
    held = spark.read.parquet(f"{store}/data/*").count()
    few = reviews.orderBy("review_id").limit(5)
    upsert_reviews(spark, store, few)
    assert spark.read.parquet(f"{store}/data/*").count() <= held + 5
    expected = rows(current_reviews(reviews))
    assert_same_rows(rows(current_reviews(read_current(spark, store))), expected)
    compact_reviews(spark, store)
    assert_same_rows(rows(read_current(spark, store)), expected)  # one row per review is left
    upsert_reviews(spark, store, few)
    assert_same_rows(rows(current_reviews(read_current(spark, store))), expected)


def test_a_new_table_is_told_from_an_unreadable_one(spark, tmp_path):
    assert committed_versions(spark, str(tmp_path / "none")) == []
    (tmp_path / "bad" / "manifest").mkdir(parents=True)
    (tmp_path / "bad" / "manifest" / "part-0.parquet").write_text("no parquet")
    with pytest.raises(Exception, match="part-0.parquet"):
        committed_versions(spark, str(tmp_path / "bad"))
