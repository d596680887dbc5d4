"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns a table of
the same columns; the last one returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import packing, quality, secrets, simhash, toxicity
from lodestar.llm.arrow import tokenizer_file
from lodestar.llm.jobs import TOXICITY, WORD_TOKENIZER, toxicity_labels
from lodestar.session import work_path
from lodestar.sources.tables import read_table


def _boxed(docs: DataFrame) -> DataFrame:
    """``text`` beside a struct of all other columns, so that no name can clash with a new one."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def _unboxed(boxed: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    values = {c: boxed["text"] if c == "text" else boxed["row"].getField(c) for c in columns} | changed
    return boxed.select(*[values[c].alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents more likely good than bad; null and empty texts are judged as empty ones."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_documents(_boxed(docs), quality.train(docs, labels))
    return _unboxed(scored.where("quality_score >= 0.5"), docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic; null and empty texts aren't."""
    chain = toxicity.train(docs, toxicity_labels(spark, sf_dir), TOXICITY)
    return _unboxed(toxicity.score_documents(_boxed(docs), chain).where("toxic = 0"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows that repeat an id and a text are one document; of an id with several
    texts, each text is judged by itself.  Rows without an id can't stand for a
    group and stay.
    """
    kept = simhash.near_duplicates(docs).where("stands").select("doc_id", "text_hash").distinct()
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
                                                    F.struct("*").alias("row"))
    # the join and the removal of repeated rows share one shuffle of the texts
    named = texts.join(kept, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return named.select("row.*").unionByName(docs.where("doc_id is null"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the new text."""
    scanned = secrets.scan_documents(_boxed(docs))
    changed = {"text": scanned["redacted"]}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(scanned["text"] == scanned["redacted"], scanned["row"]["n_chars"]).otherwise(
            F.char_length("redacted")).cast(docs.schema["n_chars"].dataType)
    return _unboxed(scanned, docs.columns, **changed)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of sequences of 4096 tokens that keep the mixture of sources."""
    return packing.pack_documents(docs, work_path(spark, "packing"), tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
