"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other.  Each has a logistic model over
the words, symbol runs and word beginnings of a text, and over the
probabilities of all categories before it.  In training these probabilities are
out-of-fold predictions: the model that makes them hasn't seen the document, so
later models learn how far earlier ones can be trusted on new text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from lodestar.llm.arrow import text_slices, with_fields
from lodestar.session import ensure_checkpoint_dir

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Lengths of the word beginnings that are terms too; they catch inflected and compound words.
BEGINNINGS = (4, 5, 6, 7)
#: Deviations from which a term counts as tied to a category.
STRAY = 3.5


@dataclass(frozen=True)
class Chain:
    """A linear model for each category, in the order of prediction.

    The weights of a category belong to the vocabulary, the earlier categories'
    log-odds and a bias; ``limits`` are the probabilities from which it applies.
    """

    categories: tuple[str, ...]
    vocabulary: dict[str, int]
    weights: tuple[np.ndarray, ...]
    limits: tuple[float, ...]

    def probabilities(self, rows: Rows) -> np.ndarray:
        """Probability of each category for each row."""
        found = np.zeros((rows.count, 0))
        for weights in self.weights:
            found = np.column_stack([found, predict(rows, found, weights)])
        return found


@dataclass(frozen=True)
class Rows:
    """Term numbers of documents, as pairs of row and term."""

    count: int
    row: np.ndarray
    term: np.ndarray

    def only(self, chosen: np.ndarray) -> Rows:
        """The rows where ``chosen`` is true, numbered anew."""
        kept = chosen[self.row]
        return Rows(int(chosen.sum()), (np.cumsum(chosen) - 1)[self.row[kept]], self.term[kept])

    @staticmethod
    def of(lists: Sequence[Iterable[int]]) -> Rows:
        lists = [list(terms) for terms in lists]
        return Rows(len(lists), np.repeat(np.arange(len(lists)), [len(terms) for terms in lists]),
                    np.array([t for terms in lists for t in terms], np.int64))


def terms(text: str) -> set[str]:
    """Distinct lower-case words, symbol runs and, with a hyphen, word beginnings."""
    words = set(TOKEN.findall(text.lower()))
    return words | {word[:n] + "-" for word in words for n in BEGINNINGS if len(word) > n}


def _odds(probability: np.ndarray) -> np.ndarray:
    clipped = np.clip(probability, 1e-4, 1 - 1e-4)
    return np.log(clipped / (1 - clipped))


def predict(rows: Rows, earlier: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probabilities of a category, given those of the earlier ones."""
    split = len(weights) - 1 - earlier.shape[1]
    score = np.bincount(rows.row, weights[rows.term], rows.count) + _odds(earlier) @ weights[split:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(score, -60, 60)))


def fit_logistic(rows: Rows, earlier: np.ndarray, labels: np.ndarray, size: int,
                 rounds: int = 150, rate: float = 0.1, penalty: float = 3e-4) -> np.ndarray:
    """Logistic weights for ``size`` terms, the earlier categories and a bias, by Adam steps."""
    odds = _odds(earlier)
    weights = np.zeros(size + earlier.shape[1] + 1)
    moment = spread = np.zeros_like(weights)
    for step in range(1, rounds + 1):
        error = (predict(rows, earlier, weights) - labels) / max(1, rows.count)
        gradient = np.concatenate([np.bincount(rows.term, error[rows.row], size), odds.T @ error, [error.sum()]])
        gradient[:-1] += penalty * weights[:-1]
        moment, spread = 0.9 * moment + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights = weights - rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def fit_chain(categories: Sequence[str], vocabulary: dict[str, int], rows: Rows, labels: np.ndarray,
              folds: int = 4) -> Chain:
    """Fit all categories in order; ``labels`` has a column of 0 and 1 for each."""
    fold = np.arange(rows.count) % folds
    parts = [(rows.only(fold != k), rows.only(fold == k)) for k in range(folds)]
    size, weights, limits = len(vocabulary), [], []
    earlier = np.zeros((rows.count, 0))
    for column in labels.T.astype(np.float64):
        unseen = np.zeros(rows.count)
        for k, (others, own) in enumerate(parts):
            learned = fit_logistic(others, earlier[fold != k], column[fold != k], size)
            unseen[fold == k] = predict(own, earlier[fold == k], learned)
        weights.append(fit_logistic(rows, earlier, column, size))
        limits.append(_best_limit(unseen, column))
        earlier = np.column_stack([earlier, unseen])
    return Chain(tuple(categories), vocabulary, tuple(weights), tuple(limits))


def _best_limit(probability: np.ndarray, labels: np.ndarray) -> float:
    """The limit with the best F1 on out-of-fold predictions, between 0.1 and 0.9."""
    tried = np.linspace(0.1, 0.9, 33)
    hits = [(labels[probability >= t].sum(), (probability >= t).sum()) for t in tried]
    f1 = np.array([2 * hit / max(1, found + labels.sum()) for hit, found in hits])
    return float(np.median(tried[f1 >= f1.max() - 1e-12]))


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = 6_000,
          vocabulary: int = 4_000) -> Chain:
    """Fit a chain to at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and a column of 0 and 1 for each of
    ``categories``; rows with a null among them are left out.  At most
    ``vocabulary`` terms are used, those most tied to a category.  Without
    labelled documents no category ever applies.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.select("doc_id", *categories).dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", *categories).limit(sample)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select(
        F.xxhash64("doc_id", "text").alias("key"), F.array(*[F.col(c).cast("int") for c in categories]).alias("labels"),
        "text").checkpoint()  # so that all documents are read once, not for each pass over the sample

    def found(name: str, kind: pa.DataType, pick):
        def pick_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, limit=4 << 20):
                picked = [pick(text) for text in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("labels"), pa.array(picked, pa.list_(kind))],
                    names=["key", "labels", name])
        return pick_all

    total = F.count(F.lit(1)).alias("n")
    sums = [F.sum(F.col("labels")[i]).alias(f"n{i}") for i in range(len(categories))]
    n, *positive = rows.agg(total, *sums).first()
    if not n:
        return Chain(tuple(categories), {}, tuple(np.append(np.zeros(i), -10.0) for i in range(len(categories))),
                     (0.5,) * len(categories))
    listed = rows.mapInArrow(found("terms", pa.string(), lambda text: list(terms(text))),
                             "key bigint, labels array<int>, terms array<string>")
    counts = listed.select("labels", F.explode("terms").alias("term")).groupBy("term").agg(total, *sums)
    # how far a term's documents stray from the category's share, in deviations and less one document
    strays = [(F.abs(F.col(f"n{i}") - F.lit(most / n) * F.col("n")) - 1)
              / F.sqrt(F.col("n") * F.lit(most / n * (1 - most / n) + 1 / n)) for i, most in enumerate(positive)]
    tied = counts.select("term", F.greatest(F.lit(0.0), *strays).alias("stray")).where(F.col("stray") >= STRAY)
    best = tied.orderBy(F.desc("stray"), "term").limit(vocabulary).collect()
    words = {row["term"]: i for i, row in enumerate(best)}
    numbered = rows.mapInArrow(found("terms", pa.int32(), lambda text: sorted(words[t] for t in terms(text) & words.keys())),
                               "key bigint, labels array<int>, terms array<int>").toArrow()
    numbered = numbered.sort_by("key")  # so folds don't depend on how the rows were read
    return fit_chain(categories, words, Rows.of(numbered["terms"].to_pylist()), np.array(numbered["labels"].to_pylist()))


def score_documents(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with, for each category, its flag (0 or 1) and ``<category>_probability``.

    Whole texts are read; null texts count as empty ones.  All columns and rows
    stay; columns of those names are replaced.  An empty table gives no rows.
    """
    added = [name for c in chain.categories for name in (c, f"{c}_probability")]
    docs = docs.drop(*added)
    known = set(chain.vocabulary)
    beginnings = {n: {t[:-1] for t in known if len(t) == n + 1 and t[-1] == "-" and t != "-" * len(t)} for n in BEGINNINGS}

    def numbers(text: str) -> list[int]:
        words = set(TOKEN.findall(text.lower()))
        hits = words & known
        for n, starts in beginnings.items():
            hits.update(start + "-" for start in {w[:n] for w in words if len(w) > n} & starts)
        return [chain.vocabulary[t] for t in hits]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = chain.probabilities(Rows.of([numbers(text or "") for text in batch.column("text").to_pylist()]))
            for name, limit, column in zip(chain.categories, chain.limits, found.T):
                batch = batch.append_column(name, pa.array((column >= limit).astype(np.int32)))
                batch = batch.append_column(f"{name}_probability", pa.array(column))
            yield batch

    kinds = {name: DoubleType() if name.endswith("_probability") else IntegerType() for name in added}
    return docs.mapInArrow(score, with_fields(docs.schema, kinds))
