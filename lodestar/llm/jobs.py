"""Ready-made jobs over the ``documents``, ``pages`` and ``embeddings`` tables.

Each takes ``(spark, data_dir)`` and works on the whole table.  Tokenizer files
come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (
    bpe,
    divergence,
    html,
    lexical,
    neighbours,
    packing,
    quality,
    secrets,
    simhash,
    token_files,
    top_products,
    toxicity,
    vectors,
)
from lodestar.llm.arrow import tokenizer_file
from lodestar.session import work_path
from lodestar.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
#: Order of the toxicity chain: poor quality (shouting, symbol noise, repetition) comes before toxic words.
TOXICITY = ("low_quality", "toxic")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences of 4096 tokens that keep the mixture of sources; ids as checksums."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), work_path(spark, "packing"),
                                  tokenizer_file(WORD_TOKENIZER), payload="ids_crc32")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's byte-level ids and of their decoded bytes."""
    return bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_RANKS),
                                payload="digests")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token files; starts, counts and checksums read back from them."""
    path = work_path(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file(WORD_TOKENIZER))
    return token_files.token_checksums(spark, path)


def embedding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings with the highest product for every fiftieth one, in steps of 1/256."""
    # rounding down turns NaN and infinity into ordinary numbers
    rows = read_table(spark, data_dir, "embeddings").where(vectors.usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return top_products.top_products(rows, F.col("vec_id") % 50 == 0)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings found for every fiftieth one."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(rows, F.col("vec_id") % 50 == 0)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open secrets of every document, counted and digested, and all spans found under its layers."""
    found = secrets.scan_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("open_secrets", lambda s: s["kind"] == kind)).cast("bigint")
    counts = [count(kind).alias(f"n_{kind}") for kind in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.written("open_secrets"), 256).alias("base_sha256"),
                        secrets.written("secrets").alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return html.extract_pages(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of all ids, chosen by checksum, is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_documents(docs, quality.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and return the 50 that match each benchmark item best."""
    path = work_path(spark, "lexical_index")
    lexical.build_index(read_table(spark, data_dir, "documents"), path)
    return lexical.search_index(spark, path, read_table(spark, data_dir, "benchmark"))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"), work_path(spark, "divergence"))


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels table as categories of the toxicity chain."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), F.col("toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags and probabilities of the toxicity categories for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = toxicity.train(docs, toxicity_labels(spark, data_dir), TOXICITY)
    return toxicity.score_documents(docs, chain).select(
        "doc_id", "toxic", "toxic_probability", "low_quality", "low_quality_probability")
