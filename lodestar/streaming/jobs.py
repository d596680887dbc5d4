"""Structured Streaming versions of the jobs, for tables that arrive as feeds.

Every stream reads the Parquet files of a table - one file, or a folder that
keeps receiving files -, keeps its progress (and any operator state) in a
checkpoint under the shared work folder, and writes each micro-batch so that a
replay after a restart leaves the sink as it was:

* ``foreachBatch`` sinks commit micro-batch ``b`` as table version ``b + 1``
  (``operators.store``), based on the versions below it; a replayed batch
  finds its version already committed and leaves it as is;
* append-only results use Spark's file sink, whose commit log makes each
  batch's files visible exactly once.

The job functions run the stream to the end of the available input
(``availableNow``) and return the sink's final content, so they can be
compared with the batch jobs over the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import text_tokens
from lodestar.functions.times import utc_day
from lodestar.operators import tfidf as T
from lodestar.operators.dedup import REVIEW_KEY, current_reviews
from lodestar.operators.listings import with_price
from lodestar.operators.moments import merge_moments, moment_columns
from lodestar.operators.store import (add_by_key, add_history, commit_version, committed_versions, find_history, read_added,
                                      read_current, read_totals)
from lodestar.operators.summaries import parse_summaries
from lodestar.plans.models import score_with_models, unique_requests
from lodestar.plans.reviews import REVIEW_COLUMNS, REVIEW_SCHEMA, upsert_reviews
from lodestar.session import work_path
from lodestar.sources.tables import read_table, table_path
from lodestar.streaming.versions import review_changes

LISTING_SCHEMA = "file_name string, line_no bigint, value string"
SUMMARY_SCHEMA = "task_id string, value string"
REQUEST_SCHEMA = ("request_id bigint, model_id bigint, features array<double>, "
                  "requested_at timestamp, received_at timestamp")

# Retries of a scoring request arrive up to this many days apart.
RETRY_DAYS = 3
# Daily rating windows stay open this long after their last event time.
WINDOW_LATENESS = "2 days"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str,
                 max_files: int | None = None) -> DataFrame:
    """Files of table ``name`` in ``data_dir`` as a stream with a declared schema.

    The table is a file or a folder, which may receive more files later.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # written as a pattern, the path may name a single file as well as a folder
    return reader.parquet(table_path(data_dir, name).removesuffix("t") + "[t]")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _folders(spark: SparkSession, job: str, work_dir: str | None) -> tuple[str, str]:
    root = work_dir or work_path(spark, job)
    return f"{root}/sink", f"{root}/checkpoint"


def _latest(spark: SparkSession, sink: str) -> DataFrame:
    current = read_current(spark, sink)
    if current is None:
        raise RuntimeError(f"stream produced no output in {sink}")
    return current


def _latest_totals(spark: SparkSession, sink: str, keys: list[str], sums: list[str]) -> DataFrame:
    versions = committed_versions(spark, sink)
    if not versions:
        raise RuntimeError(f"stream produced no output in {sink}")
    return read_totals(spark, sink, keys, sums, versions[-1])


# --- moments ---------------------------------------------------------------------------


def stream_listing_moments(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           lines: DataFrame | None = None) -> DataFrame:
    """Running count, mean and population variance of valid listing prices.

    A global streaming aggregation: the running (n, mean, M2) lives in the
    state store of the checkpoint and is merged stably by the engine; each
    micro-batch publishes the current summary as a new sink version.
    """
    sink, checkpoint = _folders(spark, "stream_listing_moments", work_dir)
    lines = lines if lines is not None else table_stream(spark, data_dir, "listing_lines", LISTING_SCHEMA)
    running = with_price(lines).agg(*moment_columns(F.col("price")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        commit_version(batch.select("n", "mean", "variance"), sink, batch_id + 1)

    _run(running.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return _latest(spark, sink)


def _pool_two(a, b) -> tuple:
    """Merge two (n, mean, variance) summaries exactly (pooled form)."""
    na, nb = (a[0] or 0), (b[0] or 0)
    n = na + nb
    if n == 0:
        return 0, None, None
    parts = [(c, m, v) for c, m, v in (a, b) if c]
    mean = sum(c * m for c, m, _ in parts) / n
    var = sum(c * (v + (m - mean) ** 2) for c, m, v in parts) / n
    return n, mean, var


def stream_summary_merge(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         rows: DataFrame | None = None) -> DataFrame:
    """Merge map-task summary lines into a running global summary as they arrive.

    Each micro-batch is merged exactly on the executors (pooled form), then
    pooled with the stored running summary - one row - and committed as the
    batch's version.
    """
    sink, checkpoint = _folders(spark, "stream_summary_merge", work_dir)
    rows = rows if rows is not None else table_stream(spark, data_dir, "chunk_summaries", SUMMARY_SCHEMA)
    schema = "n bigint, mean double, variance double"

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        part = merge_moments(parse_summaries(batch)).first()
        base = read_current(spark, sink, below=version)
        prev = tuple(base.first()) if base is not None else (0, None, None)
        merged = _pool_two(prev, tuple(part))
        commit_version(spark.createDataFrame([merged], schema), sink, version)

    _run(rows.writeStream.foreachBatch(merge), checkpoint)
    return _latest(spark, sink)


# --- reviews ---------------------------------------------------------------------------


def _review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "reviews", REVIEW_SCHEMA)


def stream_review_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         feed: DataFrame | None = None) -> DataFrame:
    """Add each micro-batch of the review feed to the table of current reviews."""
    sink, checkpoint = _folders(spark, "stream_review_ingest", work_dir)
    feed = feed if feed is not None else _review_feed(spark, data_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_reviews(spark, sink, batch, version=batch_id + 1)

    _run(feed.writeStream.foreachBatch(merge), checkpoint)
    return current_reviews(_latest(spark, sink).select(*REVIEW_COLUMNS))


def stream_document_frequency(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                              feed: DataFrame | None = None) -> DataFrame:
    """Running number of distinct review ids whose delivered text contains each term.

    The terms seen for each review id are stored; a micro-batch looks up its
    own ids there, stores only the terms that are new for them and counts what
    it has stored, so repeats and edits never count an id twice.
    """
    root = work_dir or work_path(spark, "stream_document_frequency")
    sink, seen = f"{root}/sink", f"{root}/seen"
    feed = feed if feed is not None else _review_feed(spark, data_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        docs = T.corpus(batch, REVIEW_KEY, "review")
        new = T.document_terms(docs)
        stored = find_history(spark, seen, docs, "doc_id", below=version)
        if stored is not None:
            stored = stored.groupBy("doc_id").agg(F.flatten(F.collect_list("terms")).alias("known"))
            unknown = F.array_except("terms", F.coalesce("known", F.array()))
            new = new.join(stored, "doc_id", "left").select("doc_id", unknown.alias("terms")).where(F.size("terms") > 0)
        # terms of an id are new in one version only, so its rows all count
        add_history(spark, seen, new, "doc_id", version, resolve=lambda rows: rows)
        added = read_added(spark, seen, version, "terms array<string>").select(F.explode("terms").alias("term"))
        add_by_key(spark, sink, added.groupBy("term").agg(F.count(F.lit(1)).alias("df")), ["term"], ["df"], version)

    _run(feed.writeStream.foreachBatch(merge), f"{root}/checkpoint")
    return _latest_totals(spark, sink, ["term"], ["df"])


def stream_review_vocabulary(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             feed: DataFrame | None = None, k: int = T.DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """Publish the k-term vocabulary with idf after every micro-batch.

    A micro-batch yields the changes of current reviews
    (``versions.review_changes``).  Terms of new versions add 1 to their df
    and terms of replaced ones subtract 1; the corpus size grows by the review
    ids seen for the first time.  The df table and the corpus size are
    versioned per batch, so a replayed batch changes nothing.
    """
    root = work_dir or work_path(spark, "stream_review_vocabulary")
    dfs, sizes, vocab_sink = f"{root}/df", f"{root}/size", f"{root}/vocabulary"
    feed = feed if feed is not None else _review_feed(spark, data_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changes = review_changes(spark, f"{root}/reviews", batch, version).select(
            text_tokens(F.col("review")).alias("tokens"), "change").persist()
        terms = changes.select(F.explode(F.array_distinct("tokens")).alias("term"), "change")
        add_by_key(spark, dfs, terms.groupBy("term").agg(F.sum("change").alias("df")), ["term"], ["df"], version)

        first_seen = changes.agg(F.sum("change")).first()[0] or 0
        changes.unpersist()
        size_before = read_current(spark, sizes, below=version)
        n_docs = (size_before.first()["n_docs"] if size_before is not None else 0) + first_seen
        commit_version(spark.createDataFrame([(n_docs,)], "n_docs bigint"), sizes, version)

        top = T.top_terms(read_totals(spark, dfs, ["term"], ["df"], version), k)
        vocab = top.select("term", "df", F.lit(n_docs).cast("bigint").alias("n_docs"),
                           F.log(F.lit(float(n_docs)) / (F.col("df") + F.lit(T.IDF_SMOOTHING))).alias("idf"))
        commit_version(vocab, vocab_sink, version)

    _run(feed.writeStream.foreachBatch(publish), f"{root}/checkpoint")
    return _latest(spark, vocab_sink)


def stream_hotel_daily_ratings(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               feed: DataFrame | None = None) -> DataFrame:
    """Per hotel and posting day, count and mean of current ratings, kept up to date.

    A late or edited review takes back what the version that it replaces has
    added (``versions.review_changes``).  Each micro-batch sums its changes per
    (hotel, UTC day) and adds them to the stored totals - reviews, non-null
    ratings, rating sum -, so a batch costs its own size and a lookup.
    """
    root = work_dir or work_path(spark, "stream_hotel_daily_ratings")
    sink = f"{root}/sink"
    feed = feed if feed is not None else _review_feed(spark, data_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changes = review_changes(spark, f"{root}/reviews", batch, version)
        deltas = changes.groupBy("hotel_id", utc_day(F.col("posted_at")).alias("day")).agg(
            F.sum("change").alias("docs"),
            F.sum(F.when(F.col("rating").isNotNull(), F.col("change")).otherwise(0)).alias("n"),
            F.sum(F.coalesce(F.col("change") * F.col("rating"), F.lit(0))).alias("total"))
        add_by_key(spark, sink, deltas, ["hotel_id", "day"], ["docs", "n", "total"], version)

    _run(feed.writeStream.foreachBatch(merge), f"{root}/checkpoint")
    return _latest_totals(spark, sink, ["hotel_id", "day"], ["docs", "n", "total"]).select(
        "hotel_id", "day", "n", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean_rating"))


def stream_late_rating_windows(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               feed: DataFrame | None = None) -> DataFrame:
    """Daily per-hotel rating windows closed by an event-time watermark.

    Windows of ``posted_at`` days are emitted once the watermark (latest
    posting time seen minus ``WINDOW_LATENESS``) passes their end; reviews
    arriving after their window closed are dropped.  Unlike
    ``stream_hotel_daily_ratings`` this keeps bounded state and counts every
    delivered row, edits included.
    """
    sink, checkpoint = _folders(spark, "stream_late_rating_windows", work_dir)
    feed = feed if feed is not None else _review_feed(spark, data_dir)
    windows = (feed.withWatermark("posted_at", WINDOW_LATENESS)
               .groupBy("hotel_id", F.window("posted_at", "1 day").alias("w"))
               .agg(F.count("rating").alias("n"), F.avg("rating").alias("mean_rating")))
    out = windows.select("hotel_id", utc_day(F.col("w.start")).alias("day"), "n", "mean_rating")
    _run(out.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)
    return spark.read.schema("hotel_id bigint, day date, n bigint, mean_rating double").parquet(sink)


# --- scoring ---------------------------------------------------------------------------


def stream_score_requests(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          requests: DataFrame | None = None) -> DataFrame:
    """Score requests as they arrive, answering each request id once.

    Requests may arrive in any order and however late.  Each micro-batch is
    scored first; an answer is added unless one for its id is stored.  Answers
    are stored by day of arrival, so only the days around those in the batch
    are looked up (retries arrive up to ``RETRY_DAYS`` apart).
    """
    sink, checkpoint = _folders(spark, "stream_score_requests", work_dir)
    requests = requests if requests is not None else table_stream(spark, data_dir, "score_requests",
                                                                  REQUEST_SCHEMA)
    models = read_table(spark, data_dir, "linear_models")

    def answer(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        scored = score_with_models(batch, models, keep=["received_at"])
        answers = scored.select("request_id", "model_id", "prediction", utc_day(F.col("received_at")).alias("day"))
        answers = unique_requests(answers).persist()
        stored = read_current(spark, sink, below=version)
        new = answers
        if stored is not None:
            first, last, undated = answers.agg(F.min("day"), F.max("day"), F.count_if(F.col("day").isNull())).first()
            near = F.col("day").isNull()
            if first is not None and not undated:
                near = near | F.col("day").between(F.date_sub(F.lit(first), RETRY_DAYS), F.date_add(F.lit(last), RETRY_DAYS))
            new = answers.join((stored if undated else stored.where(near)).select("request_id"), "request_id", "left_anti")
        # days gathered in tasks of even size, or each task would write a file for every day
        commit_version(new.hint("rebalance", "day"), sink, version, complete=False, partition_by=["day"])
        answers.unpersist()

    _run(requests.writeStream.foreachBatch(answer), checkpoint)
    return _latest(spark, sink).select("request_id", "model_id", "prediction")
