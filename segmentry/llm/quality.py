"""Text quality by naive Bayes support vectors.

Features are indicators of n-grams: single words, and runs of one to three word
shapes (``Xx.``, ``x$$$``, ``|``), hashed. Each is scaled by the log ratio of its
counts in good and bad texts; on the scaled indicators a linear model with hinge
loss is fitted by dual coordinate descent. A logistic curve, fitted on texts
that the model has not seen, turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from segmentry.llm.text import mix, slices, split_words, word_hashes

WIDTH = 1 << 18
SAMPLE = 8_000
SLICE = 3 << 20
_SHAPES = ((r"\p{Ll}+", "x"), (r"\p{Lu}+", "X"), (r"\p{Nd}+", "9"))


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        margin = margins(self.weights, self.bias, features, starts)
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text in a row, and where each text's features start."""
    words = split_words(texts)
    n = len(words.starts) - 1
    shape = words.vocabulary
    for pattern, mark in _SHAPES:
        shape = pc.replace_substring_regex(shape, pattern, mark)
    single = word_hashes(pc.utf8_lower(words.vocabulary))[words.codes]
    kinds = shape.dictionary_encode()
    shape = word_hashes(kinds.dictionary)[kinds.indices.to_numpy(zero_copy_only=False)][words.codes] if len(words.codes) else single
    owner, found = words.owners(), [(single, 0)]
    run = np.zeros(len(shape), np.uint64)
    for size in (1, 2, 3):
        run = mix(run[:len(shape) - size + 1] * np.uint64(31) + shape[size - 1:]) if len(shape) >= size else run[:0]
        found.append((run, size - 1))
    keys = []
    for hashed, reach in found:
        own = owner[:len(hashed)]
        keys.append((own << 18 | (hashed >> np.uint64(46)).astype(np.int64))[own == owner[reach:reach + len(hashed)]])
    keys = np.unique(np.concatenate(keys))
    return keys & (WIDTH - 1), np.searchsorted(keys >> 18, np.arange(n + 1))


def margins(weights: np.ndarray, bias: float, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the weights over the root of their number, as each text has length one."""
    sums = np.concatenate(([0.0], np.cumsum(weights[features], dtype=np.float64)))[starts]
    return np.diff(sums) / np.sqrt(np.maximum(np.diff(starts), 1)) + bias


def fit(features: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 12) -> Model:
    """Fit on texts given by their features; every fifth is kept for the curve."""
    y = np.where(good, 1.0, -1.0)
    if not len(y) or abs(y.sum()) == len(y):
        # one class only: everything is as likely as the labels say
        return Model(np.zeros(WIDTH), 0.0, 0.0, 4.0 if not len(y) or y[0] > 0 else -4.0)
    seen = np.arange(len(y)) % 5 != 0
    if abs(y[seen].sum()) == seen.sum() or abs(y[~seen].sum()) == (~seen).sum():
        seen[:] = True
    counts = [np.bincount(np.concatenate([features[i] for i in np.flatnonzero(seen & (y == s))]), minlength=WIDTH) + 1.0
              for s in (1, -1)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    w, b, draw = np.zeros(WIDTH), 0.0, np.random.default_rng(1)
    values = [ratio[f] / np.sqrt(max(len(f), 1)) for f in features]
    square, alpha = np.array([v @ v + 1.0 for v in values]), np.zeros(len(y))
    for _ in range(rounds):
        for i in draw.permutation(np.flatnonzero(seen)):
            f, v = features[i], values[i]
            wanted = np.clip(alpha[i] + (1 - y[i] * (w[f] @ v + b)) / square[i], 0, cost)
            if (change := (wanted - alpha[i]) * y[i]) != 0:
                w[f] += change * v
                b += change
                alpha[i] = wanted
    weights = w * ratio
    held = np.flatnonzero(~seen) if not seen.all() else np.arange(len(y))
    starts = np.concatenate(([0], np.cumsum([len(features[i]) for i in held])))
    m = margins(weights, b, np.concatenate([features[i] for i in held]).astype(np.int64), starts)
    slope, shift, t = 1.0, 0.0, (y[held] + 1) / 2
    for _ in range(100):  # Newton steps with a little damping, which keeps clean splits finite
        p = 1 / (1 + np.exp(-np.clip(slope * m + shift, -30, 30)))
        g = np.array([(p - t) @ m + 1e-2 * slope, (p - t).sum()])
        q = np.maximum(p * (1 - p), 1e-6)
        h = np.array([[q @ (m * m) + 1e-2, q @ m], [q @ m, q.sum() + 1e-3]])
        step = np.linalg.solve(h, g)
        slope, shift = slope - np.clip(step[0], -1, 1), shift - np.clip(step[1], -1, 1)
    return Model(weights, b, max(slope, 1e-3), shift)


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` labelled documents outside the held-out fifth.

    They are those with the smallest hashed ids, whatever the order of the rows.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            found, starts = indicators(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"),
                 pa.array([found[a:b].astype("<u4").tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())],
                names=["doc_id", "quality", "features"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted({(r["doc_id"], r["features"], r["quality"]) for batch in batches for r in batch.to_pylist()})
        model = fit([np.frombuffer(f, "<u4") for _, f, _ in rows], np.array([q == 1 for *_, q in rows], bool))
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.astype("<f4").tobytes(), "bias": float(model.bias),
                                           "slope": float(model.slope), "shift": float(model.shift)}])

    found = (rows.selectExpr("cast(doc_id as long) doc_id", "cast(quality as int) quality", "text")
             .mapInArrow(featured, "doc_id long, quality int, features binary").repartition(1)
             .mapInArrow(fitted, "weights binary, bias double, slope double, shift double").collect())
    if not found:
        return fit([], np.zeros(0, bool))
    row = found[0]
    return Model(np.frombuffer(row["weights"], "<f4"), row["bias"], row["slope"], row["shift"])


def held_out():
    """Whether a document is kept out of training: a fifth of all, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """All columns of ``documents`` and ``score``: how likely each text is a good one.

    A column of that name is replaced. A null text counts as empty; an empty text
    has the score of no features.
    """
    kept = documents.drop("score")
    columns = kept.columns
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            scores = sent.value.scores(*indicators(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*columns, "score"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
