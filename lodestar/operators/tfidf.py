"""Bag-of-words statistics and TF-IDF over a document collection.

Input is a *corpus*: one row per document with ``doc_id`` and ``text`` (extra
columns such as ``hotel_id`` are carried along where a job asks for them).

* TF of a term in a document = its occurrences / all tokens of the document,
  counted before any vocabulary cut.
* DF of a term = number of documents whose tokens contain it.
* The vocabulary is the ``k`` terms with the highest DF, ties broken by term
  (code-point order); ``k`` defaults to 99.
* IDF = ln(N / (DF + 0.01)), N = number of documents, null texts included,
  so a term present in every document gets a slightly negative weight.
* TF-IDF = TF * IDF, with no vector normalization.

Plan shape.  Terms are counted batch by batch of whole documents, so a task
never holds the counts of all its documents and TF needs no shuffle.  DF explodes the
distinct terms of each row, so its only shuffle is a partial+final count by
term; a hot term is summed map-side.  The vocabulary is a top-k
(``TakeOrderedAndProject``: each task keeps k rows) and is the only side that
is broadcast - at most k rows by construction.  N is a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from lodestar.functions.text import clean_text, text_tokens, tokenize
from lodestar.operators.positions import assign_positions

DEFAULT_VOCABULARY_SIZE = 99
IDF_SMOOTHING = 0.01


def corpus(df: DataFrame, id_col: str, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Project a table to ``doc_id``, ``text`` and any carried columns."""
    return df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *keep)


def cleaned(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``clean_text`` for every document (null text stays null)."""
    return docs.select("doc_id", clean_text(F.col("text")).alias("clean_text"))


def with_tokens(docs: DataFrame) -> DataFrame:
    """Add ``tokens`` (null for a null text) to the corpus; drops the text."""
    return docs.withColumn("tokens", text_tokens(F.col("text"))).drop("text")


def token_counts(docs: DataFrame) -> DataFrame:
    """Tokens per document, repeats included; documents with null text are absent."""
    tok = with_tokens(docs).where(F.col("tokens").isNotNull())
    return tok.select("doc_id", F.size("tokens").alias("n_tokens"))


def token_rows(docs: DataFrame) -> DataFrame:
    """One row per token occurrence: ``doc_id``, 0-based ``pos`` and ``term``."""
    tok = with_tokens(docs)
    return tok.select("doc_id", F.posexplode("tokens").alias("pos", "term"))


def _token_lists(docs: DataFrame, keep: Sequence[str], repeated_ids: bool) -> DataFrame:
    """``doc_id, *keep, length, tokens``; with ``repeated_ids``, rows that share an id become one."""
    tok = with_tokens(docs).select("doc_id", *keep, F.size("tokens").cast("bigint").alias("length"), "tokens")
    return tok.groupBy("doc_id", *keep).agg(
        F.max("length").alias("length"), F.flatten(F.collect_list("tokens")).alias("tokens")) if repeated_ids else tok


def term_counts(docs: DataFrame, keep: Sequence[str] = (), repeated_ids: bool = False) -> DataFrame:
    """``doc_id, *keep, length, term, n``: how often each document holds each of its terms.

    ``length`` is the number of its tokens.  With ``repeated_ids``, the counts
    of rows that share an id are added up.
    """
    return count_tokens(_token_lists(docs, keep, repeated_ids))


def count_tokens(tok: DataFrame) -> DataFrame:
    """``term, n`` for each distinct token in the list ``tokens`` of a row, with the row's other columns."""
    def count(batches):
        for batch in batches:
            tokens = batch.column("tokens")
            terms = tokens.flatten().dictionary_encode()
            size = max(1, len(terms.dictionary))
            pairs, n = np.unique(pc.list_parent_indices(tokens).to_numpy().astype(np.int64) * size
                                 + terms.indices.to_numpy(), return_counts=True)
            rows = batch.drop_columns(["tokens"]).take(pa.array(pairs // size))
            yield pa.RecordBatch.from_arrays([*rows.columns, terms.dictionary.take(pa.array(pairs % size)), pa.array(n)],
                                             names=[*rows.schema.names, "term", "n"])

    schema = StructType(tok.drop("tokens").schema.fields).add("term", StringType()).add("n", LongType())
    return tok.mapInArrow(count, schema)


def document_terms(docs: DataFrame) -> DataFrame:
    """``doc_id, terms``: the distinct terms of each document, over all rows that share its id.

    Rows are merged within their batch before the shuffle and in the order of
    their ids after it.  So a task sorts one short text for each document, not
    a row for each term, and an id with very many rows is small when it is
    shuffled.  Documents without any text have no row.
    """
    near = _merged_tokens(with_tokens(docs)).repartition("doc_id").sortWithinPartitions("doc_id")
    merged = _merged_tokens(near.select("doc_id", tokenize(F.col("terms")).alias("tokens")))
    return merged.select("doc_id", tokenize(F.col("terms")).alias("terms"))


def _merged_tokens(tok: DataFrame) -> DataFrame:
    """``doc_id, terms``: the distinct ``tokens``, joined by spaces, of the rows that share an id in a batch or in a row."""
    def merge(batches):
        last = None  # a document may go on in the next batch
        for batch in batches:
            ids, tokens = batch.column("doc_id"), batch.column("tokens")
            if last is not None:
                ids, tokens = pa.concat_arrays([last[0], ids]), pa.concat_arrays([last[1].cast(tokens.type), tokens])
            docs, terms = ids.dictionary_encode(null_encoding="encode"), tokens.flatten().dictionary_encode()
            size, of = max(1, len(terms.dictionary)), docs.indices.to_numpy()[pc.list_parent_indices(tokens).to_numpy()]
            doc, term = np.divmod(np.unique(of.astype(np.int64) * size + terms.indices.to_numpy()), size)
            found, starts = np.unique(doc, return_index=True)
            if len(found):
                ids = docs.dictionary.take(pa.array(found))
                offsets = pa.array(np.append(starts, len(doc)).astype(np.int32))
                merged = pa.ListArray.from_arrays(offsets, terms.dictionary.take(pa.array(term)))
                yield joined(ids[:-1], merged[:-1])
                last = ids[-1:], merged[-1:]
        if last is not None:
            yield joined(*last)

    def joined(ids, terms):
        return pa.RecordBatch.from_arrays([ids, pc.binary_join(terms, " ")], names=["doc_id", "terms"])

    return tok.select("doc_id", "tokens").mapInArrow(merge, StructType([tok.schema["doc_id"]]).add("terms", StringType()))


def term_frequency(docs: DataFrame) -> DataFrame:
    """TF of every term in every document (all terms, no vocabulary cut)."""
    return term_counts(docs).select("doc_id", "term", (F.col("n") / F.col("length")).alias("tf"))


def document_frequency(docs: DataFrame) -> DataFrame:
    """Number of documents containing each term (repeats in a document count once)."""
    distinct_terms = with_tokens(docs).select(F.explode(F.array_distinct("tokens")).alias("term"))
    return distinct_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def rank_terms(doc_freq: DataFrame) -> DataFrame:
    """``df_rank``: 1-based rank by df descending, then term ascending.

    A global ranking of every term; done with range partitioning and
    per-partition offsets, never in a single task.
    """
    ranked = assign_positions(doc_freq, [F.col("df").desc(), F.col("term").asc()], "_pos")
    return ranked.select("term", "df", (F.col("_pos") + 1).cast("int").alias("df_rank"))


def top_terms(doc_freq: DataFrame, k: int = DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """The ``k`` terms with the highest df (ties by term); at most ``k`` rows."""
    return doc_freq.orderBy(F.col("df").desc(), F.col("term").asc()).limit(k)


def document_count(docs: DataFrame):
    """N as a scalar-subquery column: documents, null texts included."""
    return docs.select(F.count(F.lit(1))).scalar()


def vocabulary(docs: DataFrame, k: int = DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """``term, df, n_docs, idf`` for the ``k``-term vocabulary (at most ``k`` rows)."""
    n_docs = document_count(docs)
    top = top_terms(document_frequency(docs), k)
    return top.select(
        "term", "df", n_docs.cast("bigint").alias("n_docs"),
        F.log(n_docs.cast("double") / (F.col("df") + F.lit(IDF_SMOOTHING))).alias("idf"),
    )


def tfidf_long(docs: DataFrame, k: int = DEFAULT_VOCABULARY_SIZE, vocab: DataFrame | None = None,
               keep: Sequence[str] = (), repeated_ids: bool = False) -> DataFrame:
    """``doc_id, *keep, term, tf, idf, tf_idf``: one row per document and vocabulary term in it.

    Documents with no vocabulary term have no row.  ``keep`` names corpus
    columns (functionally dependent on ``doc_id``) to carry into the result.
    """
    vocab = vocab if vocab is not None else vocabulary(docs, k)
    tf = F.col("n") / F.col("length")
    return term_counts(docs, keep, repeated_ids).join(F.broadcast(vocab.select("term", "idf")), on="term", how="inner").select(
        "doc_id", *keep, "term", tf.alias("tf"), "idf", (tf * F.col("idf")).alias("tf_idf"))


def preview(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-n (each task keeps n rows), for inspection."""
    return df.orderBy(*order).limit(n)


def tfidf_vectors(docs: DataFrame, vocab: Sequence[tuple[str, float]], keep: Sequence[str] = (),
                  repeated_ids: bool = False, with_empty: bool = False) -> DataFrame:
    """``doc_id, *keep, features``: the TF-IDF of the terms of ``vocab`` in each document (absent = 0).

    ``vocab`` is the (small, collected) vocabulary, ``term, idf`` in the order
    of the features.  The cells of terms in a document are those of
    ``tfidf_long``.  Documents without any vocabulary term have no row, or
    only zeros ``with_empty``.
    """
    names, idf = [term for term, _ in vocab], np.array([idf for _, idf in vocab], float)

    def weigh(batches):
        for batch in batches:
            tokens, width = batch.column("tokens"), len(names)
            code = pc.index_in(tokens.flatten(), value_set=pa.array(names, pa.string()))
            known = pc.is_valid(code).to_numpy(zero_copy_only=False)
            cell = pc.list_parent_indices(tokens).to_numpy()[known].astype(np.int64) * width + code.drop_null().to_numpy()
            count = np.bincount(cell, minlength=batch.num_rows * width).reshape(batch.num_rows, width)
            length = np.maximum(pc.fill_null(batch.column("length"), 1).to_numpy(), 1)
            weights = np.where(count > 0, count / length[:, None] * idf, 0.0)
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * width)
            rows = batch.drop_columns(["tokens", "length"])
            rows = rows.append_column("features", pa.ListArray.from_arrays(offsets, pa.array(weights.ravel())))
            yield rows if with_empty else rows.filter(pa.array(count.any(axis=1)))

    tok = _token_lists(docs, keep, repeated_ids)
    return tok.mapInArrow(weigh, StructType(tok.drop("tokens", "length").schema.fields).add(
        "features", ArrayType(DoubleType())))


def tfidf_wide(vectors: DataFrame, terms: Sequence[str], prefix: str = "t_") -> DataFrame:
    """One column per term from the ``features`` of ``tfidf_vectors``, whose terms are ``terms``.

    Columns are prefixed so a term can never clash with ``doc_id``.
    """
    return vectors.select("doc_id", *[F.get("features", F.lit(i)).alias(f"{prefix}{t}") for i, t in enumerate(terms)])
