"""Jobs over the hotel-review feed: current versions, text statistics, TF-IDF.

Documents are the *current* reviews: per ``review_id`` the row with the latest
``ingested_at`` (ties: greater text with null lowest, then higher rating), and
``doc_id`` is the review id.  Every job takes the session and the folder of
tables and returns a DataFrame; the SQL constants state the same results for
DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import tfidf as T
from lodestar.operators.asof import with_periods
from lodestar.operators.dedup import REVIEW_KEY, current_reviews
from lodestar.operators.moments import moments
from lodestar.operators.metrics import regression_metrics
from lodestar.operators.positions import assign_positions, store_row_ids
from lodestar.operators.splits import in_train_part
from lodestar.operators.store import commit_version, compact, next_version, read_current, read_version
from lodestar.session import work_path
from lodestar.sources.csv import read_csv, read_numeric_csv, write_csv
from lodestar.sources.tables import read_table

REVIEW_COLUMNS = ["review_id", "hotel_id", "rating", "review", "posted_at", "ingested_at"]
REVIEW_SCHEMA = ("review_id bigint, hotel_id bigint, rating int, review string, "
                 "posted_at timestamp, ingested_at timestamp")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review feed with its declared schema (timestamps as UTC instants)."""
    return spark.read.schema(REVIEW_SCHEMA).parquet(f"{data_dir.rstrip('/')}/reviews.parquet")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_reviews(read_reviews(spark, data_dir))


def review_corpus(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Current reviews as a corpus: ``doc_id``, ``text`` and any carried columns."""
    return T.corpus(_current(spark, data_dir), REVIEW_KEY, "review", keep)


# --- ingestion ----------------------------------------------------------------


def upsert_reviews(spark: SparkSession, store: str, feed: DataFrame, version: int | None = None) -> int:
    """Add a batch of feed rows to the stored table of current reviews.

    Only the batch's own greatest version of each review is written; which
    version is current is resolved on reading (``current_reviews``), so
    loading the same rows again changes nothing.  Returns the version.
    """
    version = version if version is not None else next_version(spark, store)
    commit_version(current_reviews(feed.select(*REVIEW_COLUMNS)), store, version, complete=False)
    return version


def compact_reviews(spark: SparkSession, store: str) -> None:
    """Rewrite the stored reviews as their current versions alone, so that reads stay short."""
    compact(spark, store, current_reviews)


def review_ingest_dedup(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the feed into a stored table and return the current version of each review."""
    store = store or work_path(spark, "review_ingest_dedup")
    version = upsert_reviews(spark, store, read_reviews(spark, data_dir))
    return current_reviews(read_version(spark, store, version).select(*REVIEW_COLUMNS))


def review_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every version of each review with the period in which it was the current one.

    The stored table holds one row per review and arrival time, the greatest of
    those delivered.  Periods follow from it on reading, so a version that is
    loaded late splits the period that it falls into.
    """
    store = store or work_path(spark, "review_history")
    upsert_review_versions(spark, store, read_reviews(spark, data_dir))
    versions = _greatest_versions(read_current(spark, store))
    return with_periods(versions, [REVIEW_KEY], "ingested_at").withColumnRenamed("ingested_at", "valid_from").select(
        "review_id", "hotel_id", "rating", "review", "posted_at", "valid_from", "valid_to")


def upsert_review_versions(spark: SparkSession, store: str, feed: DataFrame, version: int | None = None) -> int:
    """Add the versions in ``feed`` to the stored history; loading rows again changes nothing."""
    version = version if version is not None else next_version(spark, store)
    commit_version(_greatest_versions(feed.select(*REVIEW_COLUMNS)), store, version, complete=False)
    return version


def _greatest_versions(rows: DataFrame) -> DataFrame:
    rest = F.struct("review", "rating", "hotel_id", "posted_at")
    return rows.groupBy(REVIEW_KEY, "ingested_at").agg(F.max(rest).alias("_v")).select(REVIEW_KEY, "ingested_at", "_v.*")


def review_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive 0-based position of every current review by review id."""
    ids = read_table(spark, data_dir, "reviews").select(REVIEW_KEY).distinct()
    return assign_positions(ids, [REVIEW_KEY], "pos").select(REVIEW_KEY, "pos")


def review_csv_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write current reviews as CSV with a header and read them back unchanged."""
    path = path or work_path(spark, "review_csv_roundtrip")
    write_csv(_current(spark, data_dir), path)
    return read_csv(spark, path, REVIEW_SCHEMA, multiline=True)


# --- text -------------------------------------------------------------------------


def normalize_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every current review (null stays null)."""
    return T.cleaned(review_corpus(spark, data_dir))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its 0-based position."""
    return T.token_rows(review_corpus(spark, data_dir)).select("doc_id", "pos", "term")


def review_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per current review with non-null text, repeats included."""
    return T.token_counts(review_corpus(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF of every term in every current review (no vocabulary cut)."""
    return T.term_frequency(review_corpus(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current reviews containing each term."""
    return T.document_frequency(review_corpus(spark, data_dir))


def term_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term ranked by document frequency (1 = most frequent)."""
    return T.rank_terms(T.document_frequency(review_corpus(spark, data_dir)))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 99 terms found in the most current reviews."""
    return T.top_terms(T.document_frequency(review_corpus(spark, data_dir)))


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 99-term vocabulary with df, corpus size and idf."""
    return T.vocabulary(review_corpus(spark, data_dir))


def review_tfidf_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of each vocabulary term in each current review, long form."""
    return T.tfidf_long(review_corpus(spark, data_dir))


def review_tfidf_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows of the long TF-IDF by review id and term, for a quick look."""
    return T.preview(T.tfidf_long(review_corpus(spark, data_dir)), ["doc_id", "term"], 20)


def review_tfidf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide TF-IDF matrix: one row per current review, one ``t_<term>`` column per term.

    Columns follow the vocabulary order (df descending, term ascending);
    absent cells are 0 and reviews without any vocabulary term have no row.
    Only the (at most 99) vocabulary terms reach the driver, to name the
    columns.
    """
    docs = review_corpus(spark, data_dir)
    vocab_rows = sorted(T.vocabulary(docs).collect(), key=lambda r: (-r["df"], r["term"]))
    vectors = T.tfidf_vectors(docs, [(r["term"], r["idf"]) for r in vocab_rows])
    return T.tfidf_wide(vectors, [r["term"] for r in vocab_rows])


def documents_tfidf_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF over the 99 most common terms of the shared documents table."""
    docs = T.corpus(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return T.tfidf_long(docs, repeated_ids=True)


def _matrix(docs: DataFrame, repeated_ids: bool = False) -> DataFrame:
    """TF-IDF matrix of a corpus with its term columns in code-point order of the terms."""
    vocab = sorted((r["term"], r["idf"]) for r in T.vocabulary(docs).collect())
    return T.tfidf_wide(T.tfidf_vectors(docs, vocab, repeated_ids=repeated_ids), [term for term, _ in vocab])


def _scores(matrix: DataFrame) -> DataFrame:
    """``doc_id`` and the term cells of a TF-IDF matrix as one array."""
    cells = [F.col(f"`{c}`") for c in matrix.columns if c != "doc_id"]
    return matrix.select("doc_id", (F.array(*cells) if cells else F.array().cast("array<double>")).alias("scores"))


def documents_tfidf_matrix(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the TF-IDF matrix of the documents table, one named column per term; return its cells."""
    path = path or work_path(spark, "documents_tfidf_matrix")
    _matrix(T.corpus(read_table(spark, data_dir, "documents"), "doc_id", "text"), repeated_ids=True).write.parquet(path)
    return _scores(spark.read.parquet(path))


def review_tfidf_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the review TF-IDF matrix as CSV files with a header; return the cells read back."""
    path = path or work_path(spark, "review_tfidf_csv")
    # found once for the vocabulary and the matrix; on disk, so that no task has less memory
    docs = review_corpus(spark, data_dir).persist(StorageLevel.DISK_ONLY)
    try:
        matrix = _matrix(docs)
        write_csv(matrix, path)
    finally:
        docs.unpersist()
    return _scores(read_numeric_csv(spark, path, matrix.columns, integer_columns=["doc_id"]))


def csv_tfidf(spark: SparkSession, csv_path: str, schema: str = "rating int, review string",
              path: str | None = None) -> DataFrame:
    """TF-IDF of a CSV of reviews without an id column; every row is a document.

    The rows get their ids once, in the new table ``path``, and everything is
    computed from there.
    """
    rows = read_csv(spark, csv_path, schema, multiline=True)
    stored = store_row_ids(rows, path or work_path(spark, "csv_tfidf"), "doc_id")
    return T.tfidf_long(T.corpus(stored, "doc_id", "review"))


def hotel_term_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TF-IDF of each vocabulary term over each hotel's current reviews.

    Absent terms count as 0, so the mean divides by the hotel's number of
    reviews.  Per hotel at most 99 rows exist after the first aggregation,
    so a hotel holding a large share of the reviews is pre-aggregated
    map-side and never concentrates raw rows in one task.
    """
    docs = review_corpus(spark, data_dir, keep=["hotel_id"])
    long = T.tfidf_long(docs, keep=["hotel_id"])
    per_term = long.groupBy("hotel_id", "term").agg(
        F.count(F.lit(1)).alias("docs_with_term"), F.sum("tf_idf").alias("_sum"))
    per_hotel = docs.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("n_docs"))
    joined = per_term.join(per_hotel, on="hotel_id", how="inner")
    return joined.select("hotel_id", "term", "n_docs", "docs_with_term",
                         (F.col("_sum") / F.col("n_docs")).alias("mean_tf_idf"))


def hotel_rating_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population variance of the rating per hotel."""
    return moments(_current(spark, data_dir), "rating", by=["hotel_id"])


def review_length_moments_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of review length in tokens per star rating (null text left out)."""
    docs = review_corpus(spark, data_dir, keep=["rating"])
    lengths = T.with_tokens(docs).where(F.col("tokens").isNotNull())
    return moments(lengths, F.size("tokens"), by=["rating"])


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct cleaned terms (HyperLogLog, ~0.4% standard error).

    Each task keeps one fixed-size sketch, so the only data shuffled is one
    sketch per task - the distinct terms themselves never move.
    """
    docs = T.with_tokens(review_corpus(spark, data_dir))
    terms = docs.select(F.explode(F.array_distinct("tokens")).alias("term"))
    return terms.agg(F.approx_count_distinct("term", 0.005).cast("double").alias("n_terms_estimate"))


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency of every term, within the approximate-query error bound.

    Terms are de-duplicated inside each document row before counting, so the
    exact count is a single map-side-combined aggregation; it is cheaper than
    keeping a distinct-count sketch per term, and its error is zero.
    """
    return T.document_frequency(review_corpus(spark, data_dir)).select(
        "term", F.col("df").cast("double").alias("df_estimate"))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 99 most frequent terms with their (exact) document frequency."""
    top = T.top_terms(T.document_frequency(review_corpus(spark, data_dir)))
    return top.select("term", F.col("df").cast("double").alias("df_estimate"))


def rating_from_tfidf(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Linear model of the star rating on the 99 TF-IDF weights of each review.

    Rows are the reviews with a non-null rating and at least one vocabulary
    term; absent terms weigh 0.  One row per term with its coefficient and
    one row with a null term for the bias.  The fitted model is saved.
    """
    from lodestar.ml.regression import GradientDescentRegressor

    docs = review_corpus(spark, data_dir, keep=["rating"])
    vocab_rows = sorted(T.vocabulary(docs).collect(), key=lambda r: (-r["df"], r["term"]))
    terms = [r["term"] for r in vocab_rows]
    vectors = T.tfidf_vectors(docs.where(F.col("rating").isNotNull()), [(r["term"], r["idf"]) for r in vocab_rows],
                              keep=["rating"])
    model = GradientDescentRegressor(stepSize=1.0, numIterations=1000, numFeatures=len(terms),
                                     labelCol="rating").fit(vectors)
    model.write().save(path or work_path(spark, "rating_from_tfidf"))
    rows = list(zip(terms, model.getWeights())) + [(None, model.getBias())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def review_rating_backtest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Predict the ratings of a held-out quarter of the reviews from the text of the others.

    Vocabulary, IDF and weights come from the train documents alone.  The
    model and, over the test documents, R2 and MSE are saved.
    """
    from lodestar.ml.regression import GradientDescentRegressor

    path = path or work_path(spark, "review_rating_backtest")
    docs = review_corpus(spark, data_dir, keep=["rating"]).where(F.col("rating").isNotNull())
    # written once, as several jobs read it; the ids alone decide the split
    docs.withColumn("train", in_train_part(docs, "doc_id")).write.parquet(f"{path}/documents")
    docs = spark.read.parquet(f"{path}/documents")
    vocab = sorted((r["term"], r["idf"]) for r in T.vocabulary(docs.where("train").drop("train")).collect())
    rows = T.tfidf_vectors(docs, vocab, keep=["rating", "train"], with_empty=True)
    model = GradientDescentRegressor(stepSize=1.0, numIterations=1000, numFeatures=len(vocab),
                                     labelCol="rating").fit(rows.where("train"))
    model.write().save(f"{path}/model")
    model.transform(rows.where("not train")).select("doc_id", "rating", "prediction").write.parquet(f"{path}/predictions")
    predictions = spark.read.parquet(f"{path}/predictions")
    regression_metrics(predictions, "rating", "prediction").coalesce(1).write.parquet(f"{path}/metrics")
    return predictions


# --- reference SQL (DuckDB) --------------------------------------------------------

CURRENT_REVIEWS_SQL = """
current AS (
  SELECT review_id, hotel_id, rating, review, posted_at, ingested_at FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC,
          review DESC NULLS LAST, rating DESC NULLS LAST, hotel_id DESC, posted_at DESC) = 1
)"""


def _clean_sql(text: str) -> str:
    keep = r"regexp_replace(lower({t}), '[^a-zA-Z0-9_ \t\n\x0B\f\r]+', '', 'g')".format(t=text)
    return r"trim(regexp_replace({k}, '[ \t\n\x0B\f\r]+', ' ', 'g'))".format(k=keep)


TOKENS_SQL = CURRENT_REVIEWS_SQL + f""",
docs AS (SELECT review_id AS doc_id, hotel_id, rating, {_clean_sql('review')} AS clean_text FROM current),
toks AS (SELECT doc_id, hotel_id, rating, string_split(clean_text, ' ') AS tokens FROM docs WHERE clean_text IS NOT NULL),
occ AS (SELECT doc_id, hotel_id, rating, len(tokens) AS n_tok, unnest(tokens) AS term FROM toks),
dfreq AS (SELECT term, count(DISTINCT doc_id) AS df FROM occ GROUP BY term),
ndocs AS (SELECT count(*) AS n FROM current),
vocab AS (SELECT term, df FROM dfreq ORDER BY df DESC, term ASC LIMIT 99),
tfreq AS (SELECT doc_id, any_value(hotel_id) AS hotel_id, term, count(*)::DOUBLE / any_value(n_tok) AS tf
          FROM occ GROUP BY doc_id, term),
scores AS (
  SELECT t.doc_id, t.hotel_id, t.term, t.tf, ln((SELECT n FROM ndocs) / (v.df + 0.01)) AS idf,
         t.tf * ln((SELECT n FROM ndocs) / (v.df + 0.01)) AS tf_idf
  FROM tfreq t JOIN vocab v ON t.term = v.term
)"""

REVIEW_INGEST_DEDUP_SQL = f"WITH {CURRENT_REVIEWS_SQL} SELECT * FROM current"

REVIEW_HISTORY_SQL = """
WITH versions AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id, ingested_at
    ORDER BY review DESC NULLS LAST, rating DESC NULLS LAST, hotel_id DESC, posted_at DESC) = 1)
SELECT review_id, hotel_id, rating, review, posted_at, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY review_id ORDER BY ingested_at) AS valid_to
FROM versions"""

REVIEW_POSITIONS_SQL = """
SELECT review_id, row_number() OVER (ORDER BY review_id) - 1 AS pos
FROM (SELECT DISTINCT review_id FROM reviews)"""

REVIEW_CSV_ROUNDTRIP_SQL = REVIEW_INGEST_DEDUP_SQL

NORMALIZE_REVIEW_TEXT_SQL = (f"WITH {CURRENT_REVIEWS_SQL} SELECT review_id AS doc_id, "
                             f"{_clean_sql('review')} AS clean_text FROM current")

REVIEW_TOKENS_SQL = (f"WITH {TOKENS_SQL} SELECT doc_id, CAST(p - 1 AS INTEGER) AS pos, tokens[p] AS term "
                     "FROM toks, range(1, len(tokens) + 1) r(p)")

REVIEW_TOKEN_COUNTS_SQL = f"WITH {TOKENS_SQL} SELECT doc_id, CAST(len(tokens) AS INTEGER) AS n_tokens FROM toks"

TERM_FREQUENCY_SQL = f"WITH {TOKENS_SQL} SELECT doc_id, term, tf FROM tfreq"

DOCUMENT_FREQUENCY_SQL = f"WITH {TOKENS_SQL} SELECT term, df FROM dfreq"

TERM_RANK_SQL = (f"WITH {TOKENS_SQL} SELECT term, df, CAST(row_number() OVER (ORDER BY df DESC, term ASC) "
                 "AS INTEGER) AS df_rank FROM dfreq")

TOP_TERMS_SQL = f"WITH {TOKENS_SQL} SELECT term, df FROM vocab"

REVIEW_VOCABULARY_SQL = (f"WITH {TOKENS_SQL} SELECT term, df, (SELECT n FROM ndocs) AS n_docs, "
                         "ln((SELECT n FROM ndocs) / (df + 0.01)) AS idf FROM vocab")

REVIEW_TFIDF_LONG_SQL = f"WITH {TOKENS_SQL} SELECT doc_id, term, tf, idf, tf_idf FROM scores"

HOTEL_TERM_PROFILE_SQL = f"""WITH {TOKENS_SQL},
hotel_docs AS (SELECT hotel_id, count(*) AS n_docs FROM current GROUP BY hotel_id)
SELECT s.hotel_id, s.term, h.n_docs, count(*) AS docs_with_term, sum(s.tf_idf) / h.n_docs AS mean_tf_idf
FROM scores s JOIN hotel_docs h ON s.hotel_id = h.hotel_id
GROUP BY s.hotel_id, s.term, h.n_docs"""

HOTEL_RATING_MOMENTS_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT hotel_id, count(rating) AS n, avg(rating::DOUBLE) AS mean, var_pop(rating::DOUBLE) AS variance
FROM current GROUP BY hotel_id"""

REVIEW_LENGTH_MOMENTS_BY_RATING_SQL = f"""WITH {TOKENS_SQL}
SELECT rating, count(*) AS n, avg(len(tokens)::DOUBLE) AS mean, var_pop(len(tokens)::DOUBLE) AS variance
FROM toks GROUP BY rating"""

_DOCUMENT_TOKENS_SQL = f"""
dtoks AS (SELECT doc_id, string_split({_clean_sql('text')}, ' ') AS tokens FROM documents WHERE text IS NOT NULL),
docc AS (SELECT doc_id, len(tokens) AS n_tok, unnest(tokens) AS term FROM dtoks),
ddf AS (SELECT term, count(DISTINCT doc_id) AS df FROM docc GROUP BY term),
dvocab AS (SELECT term, df FROM ddf ORDER BY df DESC, term ASC LIMIT 99),
dtf AS (SELECT doc_id, term, count(*)::DOUBLE / any_value(n_tok) AS tf FROM docc GROUP BY doc_id, term)"""

DOCUMENTS_TFIDF_LONG_SQL = f"""WITH {_DOCUMENT_TOKENS_SQL}
SELECT t.doc_id, t.term, t.tf, ln((SELECT count(*) FROM documents) / (v.df + 0.01)) AS idf,
       t.tf * ln((SELECT count(*) FROM documents) / (v.df + 0.01)) AS tf_idf
FROM dtf t JOIN dvocab v ON t.term = v.term"""

STREAM_DOCUMENT_FREQUENCY_SQL = f"""
WITH toks AS (SELECT review_id, unnest(string_split({_clean_sql('review')}, ' ')) AS term
              FROM reviews WHERE review IS NOT NULL)
SELECT term, count(DISTINCT review_id) AS df FROM toks GROUP BY term"""

STREAM_HOTEL_DAILY_RATINGS_SQL = f"""WITH {CURRENT_REVIEWS_SQL}
SELECT hotel_id, CAST(posted_at AS DATE) AS day, count(rating) AS n, avg(rating::DOUBLE) AS mean_rating
FROM current GROUP BY hotel_id, CAST(posted_at AS DATE)"""

REVIEW_TFIDF_PREVIEW_SQL = (f"WITH {TOKENS_SQL} SELECT doc_id, term, tf, idf, tf_idf FROM scores "
                            "ORDER BY doc_id, term LIMIT 20")
