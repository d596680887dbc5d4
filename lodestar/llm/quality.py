"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad.  A line's score looks at features of
the line and of its neighbours, and further weights tell how likely labels
follow each other.  Forward and backward passes give each line's probability of
being good; their mean, weighted by line length, is the quality of the
document, and a logistic curve turns it into the probability of a good label.
Texts are scored in blocks of lines, with the passes carried from block to block.

Labels exist for documents only, so in training each line carries its
document's label.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lodestar.llm.arrow import SLICE_BYTES, raw_text, text_slices, with_fields

#: Steps of each line feature; between them a feature counts as a constant.
STEPS = {
    "length": (20, 60, 150, 400, 1000),
    "upper": (0.03, 0.1, 0.3, 0.6),
    "digits": (0.01, 0.05, 0.2),
    "marks": (0.02, 0.05, 0.1, 0.2, 0.4),
    "ends": (0.5,),
    "word": (3, 4.5, 6, 8, 11),
    "distinct": (0.2, 0.5, 0.7, 0.85, 0.95),
    "repeats": (0.02, 0.1, 0.3),
}
WIDTH = sum(map(len, STEPS.values()))
#: Lines whose features are held at once.
BLOCK_LINES = 20_000


@dataclass(frozen=True)
class LineField:
    """Weights of the field: line features, changes of label, and the final curve."""

    emission: np.ndarray  # for good over bad: bias, previous, own and next line's features
    transition: np.ndarray  # (2, 2), bad is 0
    curve: tuple[float, float]

    def score(self, texts: pa.StringArray, block: int = BLOCK_LINES) -> np.ndarray:
        """Probability of a good label for each text."""
        lines, bounds = split_lines(texts)
        sizes = np.diff(raw_text(lines)[1])
        scores = np.zeros(len(lines))
        # blocks of bounded lines and bytes, each seen with the line before and after it
        number = np.arange(len(lines)) // block + np.cumsum(sizes) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(number)) + 1), len(lines)]
        for a, b in zip(edges, edges[1:]):
            first, last = max(a - 1, 0), min(b + 1, len(lines))
            inner = bounds[(bounds > first) & (bounds < last)] - first
            near = windows(features_of(lines[first:last]), np.array([0, *inner, last - first]))
            scores[a:b] = near[a - first:b - first] @ self.emission
        slope, shift = self.curve
        return _logistic(slope * weighted_mean(chances(scores, self.transition, bounds), sizes, bounds) + shift)


def split_lines(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All lines, and each text's bounds among them.

    Every text has at least one line; an empty one has a line of no length.
    """
    split = pc.split_pattern(texts, "\n")
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    return split.flatten(), np.append(0, np.cumsum(counts)).astype(np.int64)


def line_features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary features and byte length of every line, and each text's bounds among the lines."""
    lines, bounds = split_lines(texts)
    return features_of(lines), np.diff(raw_text(lines)[1]), bounds


def features_of(lines: pa.StringArray) -> np.ndarray:
    """Binary features of every line."""
    data, at = raw_text(lines)
    sizes = np.diff(at)
    share = lambda kind: _count(kind, at) / np.maximum(sizes, 1)
    space = (data == 32) | (data == 9) | (data == 13)
    mark = (data > 32) & (data < 127) & ~(((data | 32) >= 97) & ((data | 32) <= 122)) & ~((data >= 48) & (data <= 57))
    last = np.zeros(len(sizes))
    last[sizes > 0] = np.isin(data[at[1:][sizes > 0] - 1], list(b".!?:;\""))
    distinct, repeats, counts = np.ones(len(sizes)), np.zeros(len(sizes)), np.zeros(len(sizes))
    for i, line in enumerate(lines.to_pylist()):
        words = line.split()
        if words:
            counts[i] = len(words)
            distinct[i] = len(set(words)) / min(len(words), 100 + len(words) / 10)
            repeats[i] = sum(map(str.__eq__, words, words[1:])) / len(words)
    values = {
        "length": sizes, "upper": share((data >= 65) & (data <= 90)), "digits": share((data >= 48) & (data <= 57)),
        "marks": share(mark), "ends": last, "word": (sizes - _count(space, at)) / np.maximum(counts, 1),
        "distinct": distinct, "repeats": repeats,
    }
    steps = [values[name] >= step for name, steps in STEPS.items() for step in steps]
    return np.stack(steps, axis=1).astype(np.float32)


def _count(kind: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(kind))[at])


def windows(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bias and the features of the previous line, the line and the next line of the same text."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    return np.concatenate([np.ones((len(features), 1), np.float32), before, features, after], axis=1)


def marginals(scores: np.ndarray, transition: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected changes of label (2, 2) in all texts.

    All texts advance together, line by line; longer texts go on alone.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    start, size = bounds[:-1][order], sizes[order]
    steps = int(size[0]) if len(size) else 0
    alive = np.searchsorted(-size, -np.arange(steps), "left")  # texts with a line at that step
    own = np.stack([np.zeros(len(scores)), scores], axis=1)
    forward, backward = own.copy(), np.zeros_like(own)
    for t in range(1, steps):
        at = start[:alive[t]] + t
        forward[at] += _log_sum(forward[at - 1][:, :, None] + transition, axis=1)
    for t in range(steps - 1, 0, -1):
        at = start[:alive[t]] + t
        backward[at - 1] = _log_sum((own[at] + backward[at])[:, None, :] + transition, axis=2)
    both = forward + backward
    total = _log_sum(both, axis=1)
    inner = np.ones(len(scores), bool)
    inner[bounds[:-1]] = False
    at = np.flatnonzero(inner)
    changes = np.exp(forward[at - 1][:, :, None] + transition + (own[at] + backward[at])[:, None, :]
                     - total[at][:, None, None]).sum(axis=0)
    return np.exp(both[:, 1] - total), changes


def chances(scores: np.ndarray, transition: np.ndarray, bounds: np.ndarray, block: int = BLOCK_LINES) -> np.ndarray:
    """Each line's probability of being good, as ``marginals`` gives it, for texts of any number of lines."""
    odds = scores.copy()
    for a, b in zip(bounds, bounds[1:]):
        if b - a > 1:
            odds[a + 1:b] += _carried(scores[a:b - 1], transition, block)
            odds[a:b - 1] += _carried(scores[a + 1:b][::-1], transition.T, block)[::-1]
    return _logistic(odds)


def _carried(scores: np.ndarray, transition: np.ndarray, block: int) -> np.ndarray:
    """Log odds that each line passes on to the next one, with what it received itself."""
    (bad, better), (worse, good) = np.exp(transition).tolist()
    found, carried = np.empty(len(scores)), 0.0
    for start in range(0, len(scores), block):
        passed = []
        for score in scores[start:start + block].tolist():
            odds = math.exp(min(score + carried, 500.0))
            carried = math.log((better + good * odds) / (bad + worse * odds))
            passed.append(carried)
        found[start:start + block] = passed
    return found


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    a, b = np.take(x, 0, axis), np.take(x, 1, axis)
    return np.maximum(a, b) + np.log1p(np.exp(-np.abs(a - b)))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def weighted_mean(good: np.ndarray, sizes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean of ``good`` in each text, weighted by line length."""
    weight = sizes + 1.0
    return np.add.reduceat(good * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1])


def fit_field(features: np.ndarray, sizes: np.ndarray, bounds: np.ndarray, labels: np.ndarray,
              rounds: int = 200, rate: float = 0.1, penalty: float = 1e-3) -> LineField:
    """Weights of largest likelihood, found by Adam steps on the exact gradient."""
    x = windows(features, bounds)
    counts = np.diff(bounds)
    y = np.repeat(labels, counts).astype(np.float64)
    # long texts don't outweigh short ones by the number of their lines
    share = np.repeat(1 / np.sqrt(counts), counts)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels, labels), counts - 1)
    lines = counts.sum()
    weights, moment, spread = np.zeros(x.shape[1] + 4), 0.0, 0.0
    for step in range(1, rounds + 1):
        good, changes = marginals(x @ weights[:-4], weights[-4:].reshape(2, 2), bounds)
        gradient = np.append(((good - y) * share) @ x / share.sum(), (changes - seen).ravel() / lines) + penalty * weights
        moment, spread = 0.9 * moment + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    emission, transition = weights[:-4], weights[-4:].reshape(2, 2)
    mean = weighted_mean(marginals(x @ emission, transition, bounds)[0], sizes, bounds)
    return LineField(emission, transition, _fit_curve(mean, labels))


def _fit_curve(mean: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from means to labels, by Newton steps."""
    x = np.stack([mean, np.ones(len(mean))], axis=1)
    weights = np.zeros(2)
    for _ in range(30):
        p = _logistic(x @ weights)
        slope = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        weights -= np.linalg.solve(slope, x.T @ (p - labels) + 1e-2 * weights)
    return float(weights[0]), float(weights[1])


def stretch(text: str, lines: int) -> str:
    """At most ``lines`` lines of ``text`` that follow each other, from a place that its checksum gives."""
    more = text.count("\n") + 1 - lines
    if more <= 0:
        return text
    start = zlib.crc32(text.encode()) % (more + 1)
    return "\n".join(text.split("\n")[start:start + lines])


def train(docs: DataFrame, labels: DataFrame, sample: int = 5_000, lines: int = 200) -> LineField:
    """Fit the field to at most ``sample`` labelled documents, chosen by a hash of their id.

    Of a longer text, ``lines`` lines are learned from, so that the fit needs bounded memory.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad; null rows are left
    out).  Without any labelled document every score is one half.
    """
    known = labels.where("label is not null and doc_id is not null").select("doc_id", "label").join(
        docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [stretch(text, lines) for text in batch.column("text").to_pylist()]
            found, sizes, bounds = line_features(pa.array(texts, pa.string()))
            packed = [np.packbits(found[a:b].astype(bool)).tobytes() for a, b in zip(bounds, bounds[1:])]
            lengths = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sizes.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("label"), lengths, pa.array(packed, pa.binary())],
                                             names=["label", "sizes", "features"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    table = rows.selectExpr("cast(label as int) label", "text").mapInArrow(
        features, "label int, sizes array<int>, features binary").toArrow()
    if not table.num_rows:
        return LineField(np.zeros(1 + 3 * WIDTH), np.zeros((2, 2)), (0.0, 0.0))
    counts = np.array([len(s) for s in table["sizes"]])
    found = [np.unpackbits(np.frombuffer(f, np.uint8), count=n * WIDTH).reshape(n, WIDTH)
             for f, n in zip(table["features"].to_pylist(), counts)]
    sizes = table["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit_field(np.concatenate(found).astype(np.float32), sizes, np.append(0, np.cumsum(counts)),
                     table["label"].to_numpy())


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that a whole text is good.

    Null texts count as empty ones and have a score as well.  All columns and
    rows stay; a column ``quality_score`` is replaced.  An empty table gives no
    rows.  Nothing but ``text`` plays a part in the score.
    """
    docs = docs.drop("quality_score")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            scores = [field.score(part.column("text")) for part in text_slices([whole])]
            yield whole.append_column("quality_score", pa.array(np.concatenate([np.zeros(0), *scores])))

    return docs.mapInArrow(score, with_fields(docs.schema, {"quality_score": DoubleType()}))
