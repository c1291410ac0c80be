"""A hashed maximum-entropy language model with classes, trained across the cluster.

The probability of a word after the words before it is that of its class, times its
own within the class. Both are learned: the class is one choice among CLASSES, and the
way on to the word is a series of choices between two parts of the class, fewest for
frequent words. The scores of a choice are sums of weights that hashed features select:
for the class the last word, the last two, and the words two and three places back;
within it the last word and the last two. Words outside the most frequent UNITS are grouped by their last letters; such
a group is a member of a class, and its words share its probability by their counts,
with a part left for words never seen. All of it sums to one.

Counts come from the whole training part. Weights are trained in rounds, each over
another share of the documents: every task starts from the common weights and makes
its own gradient steps. The next round starts from the mean of all tasks, where a task
counts for a feature as much as it has learned about it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.text import mix, slices, split_words, word_hashes

UNITS = 30_000
#: Counts that every task has at hand; those of rarer words come by a join.
KNOWN = 1 << 18
TAILS = 1_024
#: A power of two.
CLASSES = 32
ROWS = 1 << 15
#: Weights for the choices within classes, as a power of two.
INNER_BITS = 20
#: Numbers of a table that are added up together.
BLOCK = 1 << 14
ROUNDS = 4
STEP = 0.3
BATCH = 1 << 14
CONTEXTS = 32
SLICE = 4 << 20
END = np.uint64(0x5851F42D4C957F2D)
DOCS = ("id long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>")


def held_out() -> Column:
    """A tenth of the documents, by id, is kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


@dataclass
class Tokens:
    """Tokens of several texts, each text with an end token."""

    words: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        found = split_words(texts, "ascii")
        n, count = len(found.starts) - 1, len(found.vocabulary)
        ends = pc.utf8_slice_codeunits(found.vocabulary, -2).dictionary_encode()
        tails = word_hashes(ends.dictionary)[ends.indices.to_numpy(zero_copy_only=False)] % np.uint64(TAILS)
        codes = np.full(len(found.codes) + n, count, np.int64)
        codes[np.arange(len(found.codes)) + found.owners()] = found.codes
        return cls(np.append(word_hashes(found.vocabulary), END), np.append(tails, np.uint64(0)).astype(np.int64), codes, found.starts + np.arange(n + 1))


@dataclass
class Vocabulary:
    """Counts of the training part: the most frequent words one by one, the rest by tail."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    mass: np.ndarray
    spread: np.ndarray
    tokens: int
    distinct: int

    def look_up(self, words: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if not at hand) and unit of each word."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        unit = np.where(known, self.units[at], -1) if len(self.words) else np.full(len(words), -1)
        return np.where(known, self.counts[at], -1) if len(self.words) else unit, np.where(unit < 0, UNITS + tails, unit)


def count_words(documents: DataFrame) -> DataFrame:
    """Counts of all tokens (word, tail, n), words given by their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            found = Tokens.of(batch.column("text"))
            n = np.bincount(found.codes, minlength=len(found.words))
            yield pa.RecordBatch.from_arrays([pa.array(found.words.view(np.int64)), pa.array(found.tails), pa.array(n)], names=["word", "tail", "n"])

    return documents.select("text").mapInArrow(run, "word long, tail long, n long").groupBy("word", "tail").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    word, tail, n = (top.column(c).to_numpy() for c in ("word", "tail", "n"))
    rest = counts.groupBy("tail").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).toArrow()
    mass, spread = np.zeros(UNITS + TAILS), np.zeros(UNITS + TAILS)
    mass[UNITS + rest.column("tail").to_numpy()] = rest.column("n").to_numpy()
    spread[UNITS + rest.column("tail").to_numpy()] = rest.column("distinct").to_numpy()
    tokens, distinct = int(mass.sum()), int(spread.sum())
    own = np.arange(min(UNITS, len(word)))
    np.subtract.at(mass, UNITS + tail[own], n[own])
    np.subtract.at(spread, UNITS + tail[own], 1)
    mass[own] = n[own]
    order = np.argsort(word.view(np.uint64))
    units = np.where(np.arange(len(word)) < UNITS, np.arange(len(word)), -1)
    return Vocabulary(word.view(np.uint64)[order], n[order].astype(np.int64), units[order], mass, spread, tokens, distinct)


BLOCKS = "block int, scale binary, values binary"


def _blocks(scale: np.ndarray, values: np.ndarray, table: int = 0) -> pa.RecordBatch:
    """The rows of a table in blocks, as half floats with a scale for each row."""
    size = BLOCK * len(values) // values.size
    starts = range(0, len(values), size)
    return pa.RecordBatch.from_arrays(
        [pa.array([table << 16 | i for i in range(len(starts))], pa.int32()),
         *(pa.array([x[at:at + size].astype(kind).tobytes() for at in starts], pa.binary()) for x, kind in ((scale, np.float32), (values, np.float16)))],
        names=["block", "scale", "values"])


def _summed(frame: DataFrame, *tables: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of the tables, which all tasks return in blocks: the sums of its scales, and of its rows times their scale."""

    def add(parts: pa.Table) -> pa.Table:
        scales, total = np.float32(0), np.float32(0)
        for scale, values in zip(parts.column("scale"), parts.column("values"), strict=True):
            scale = np.frombuffer(scale.as_py(), np.float32)
            total = total + scale[:, None] * np.frombuffer(values.as_py(), np.float16).reshape(len(scale), -1)
            scales = scales + scale
        return pa.table({"block": parts.column("block")[:1], "scale": pa.array([scales.tobytes()]), "values": pa.array([total.tobytes()])})

    found = frame.groupBy("block").applyInArrow(add, BLOCKS).toArrow().sort_by("block")
    sums = []
    for number, table in enumerate(tables):
        own = found.filter(pc.equal(pc.shift_right(found.column("block"), 16), number))
        scales, total = (np.frombuffer(b"".join(own.column(c).to_pylist()), np.float32) for c in ("scale", "values"))
        sums.append((scales, total.reshape(table.shape)) if len(scales) else (np.zeros(len(table), np.float32), np.zeros(table.shape, np.float32)))
    return sums


def classes(documents: DataFrame, known: Vocabulary) -> np.ndarray:
    """A class for each unit: units that follow the same frequent words belong together."""
    sent = documents.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((UNITS + TAILS) * CONTEXTS, np.float32)
        for batch in slices(batches, limit=SLICE):
            found = Tokens.of(batch.column("text"))
            unit = sent.value.look_up(found.words, found.tails)[1][found.codes]
            place = np.arange(len(unit)) - np.repeat(found.starts[:-1], np.diff(found.starts))
            for back in range(1, 7):
                good = (unit[:-back] < CONTEXTS) & (place[back:] >= back)
                total += np.bincount(unit[back:][good] * CONTEXTS + unit[:-back][good], minlength=len(total))
        total = total.reshape(-1, CONTEXTS)
        times = total.sum(axis=1)
        yield _blocks(times, total / np.maximum(times, 1)[:, None])

    [(_, met)] = _summed(documents.select("text").mapInArrow(run, BLOCKS), np.zeros((UNITS + TAILS, CONTEXTS)))
    sent.destroy()
    met = met.astype(np.float64)
    share = (met + met.sum(axis=0) / max(met.sum(), 1)) / (met.sum(axis=1, keepdims=True) + 1)
    points = np.sqrt(np.maximum(share, 0))
    draw, weight = np.random.default_rng(1), np.sqrt(known.mass + 1)
    centres = points[draw.choice(len(points), CLASSES, replace=False, p=weight / weight.sum())]
    for _ in range(15):
        label = np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        for c in range(CLASSES):
            if (own := label == c).any():
                centres[c] = np.average(points[own], axis=0, weights=weight[own])
    return label


def _sum_rows(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, in order, and the sum of the rows of ``values`` that have each."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    sizes = np.diff(starts, append=len(keys))
    sums = values.take(order[starts], axis=0)
    # most keys stand alone, and their row is the sum
    several = np.flatnonzero(sizes > 1)
    if len(several):
        many = sizes[several]
        sums[several] = np.add.reduceat(values.take(order[np.repeat(sizes > 1, sizes)], axis=0), np.cumsum(many) - many, axis=0)
    return ordered[starts], sums


@dataclass
class Choices:
    """The way to each unit: its class, then choices between two parts of the class.

    Those of unit ``u`` are ``steps[starts[u]:starts[u + 1]]``, each twice the number of the choice, plus one for the second part.
    """

    label: np.ndarray
    starts: np.ndarray
    steps: np.ndarray
    class_bias: np.ndarray
    bias: np.ndarray

    @classmethod
    def of(cls, mass: np.ndarray, label: np.ndarray) -> "Choices":
        """Each class becomes a Huffman tree, so that frequent units take few choices."""
        bias, ways = [], [[] for _ in label]
        for c in range(CLASSES):
            heap = [(mass[u], u, [u]) for u in np.flatnonzero(label == c).tolist()]
            heapify(heap)
            while len(heap) > 1:
                first, second = heappop(heap), heappop(heap)
                for turn, part in enumerate((first, second)):
                    for u in part[2]:
                        ways[u].append(2 * len(bias) + turn)
                bias.append(np.log(second[0] / first[0]))
                heappush(heap, (first[0] + second[0], -len(bias), first[2] + second[2]))
        return cls(label, np.cumsum([0, *map(len, ways)]), np.array([step for way in ways for step in way], np.int32),
                   np.log(np.bincount(label, mass, minlength=CLASSES) + 1e-9).astype(np.float32), np.array(bias, np.float32))


@dataclass
class Model:
    """Weights for the choice of a class (``outer``) and for those within classes (``inner``)."""

    known: Vocabulary
    ways: Choices
    outer: np.ndarray
    inner: np.ndarray

    @classmethod
    def new(cls, known: Vocabulary, ways: Choices) -> "Model":
        return cls(known, ways, np.zeros((ROWS, CLASSES), np.float32), np.zeros((1 << INNER_BITS, 1), np.float32))

    def features(self, unit: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the words before each token select: rows of ``outer``, and hashes that join those of the choices within a class."""
        place = np.arange(len(unit)) - np.repeat(starts[:-1], np.diff(starts))
        wide, hashed = UNITS + TAILS + 1, np.empty((4, len(unit)), np.uint64)
        back = lambda d: np.where(place >= d, np.concatenate((np.zeros(min(d, len(unit)), np.int64), unit[:-d])), wide - 1)
        for i, key in enumerate((lambda: back(1), lambda: back(2), lambda: back(3), lambda: back(1) * wide + back(2))):
            hashed[i] = mix((key() * 4 + i).astype(np.uint64))
        return (hashed >> np.uint64(64 - 15)).astype(np.uint16), hashed[::3]

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each class for each token."""
        score = self.ways.class_bias + self.outer.take(rows[0], axis=0)
        for row in rows[1:]:
            score += self.outer.take(row, axis=0)
        greatest = score
        while greatest.shape[1] > 1:   # by halves, which numpy does much faster than along short rows
            half = greatest.shape[1] // 2
            greatest = np.maximum(greatest[:, :half], greatest[:, half:])
        score -= greatest
        np.exp(score, out=score)
        score /= (score @ np.ones(CLASSES, np.float32))[:, None]
        return score

    def within(self, unit: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """All choices within the classes of the tokens: the token, the turn taken, the score of the second part, and the weights in it."""
        first = self.ways.starts.take(unit)
        sizes = self.ways.starts.take(unit + 1) - first
        owner = np.repeat(np.arange(len(unit)), sizes)
        steps = self.ways.steps.take(np.arange(len(owner)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes))
        choice = steps >> 1
        own, score = choice.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), self.ways.bias.take(choice)
        rows = [((own + np.repeat(words, sizes)) >> np.uint64(64 - INNER_BITS)).view(np.int64) for words in hashed]
        for row in rows:
            score += self.inner[:, 0].take(row)
        return owner, steps & 1, score, rows

    def log_chances(self, unit: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log10 probability of each token's unit after the words before it."""
        (rows, hashed), total = self.features(unit, starts), np.empty(len(unit))
        for at in range(0, len(unit), BATCH):
            part = unit[at:at + BATCH]
            chance = self.chances(rows[:, at:at + BATCH])[np.arange(len(part)), self.ways.label[part]]
            owner, turn, score, _ = self.within(part, hashed[:, at:at + BATCH])
            missed = np.log(1 + np.exp(np.minimum(np.where(turn, -score, score), 80)))
            total[at:at + BATCH] = np.log10(np.maximum(chance, 1e-30)) - np.bincount(owner, missed, minlength=len(part)) / np.log(10)
        return total

    def learn(self, unit: np.ndarray, starts: np.ndarray, seen: "Model") -> None:
        """Gradient steps over all tokens; ``seen`` holds the squared gradients so far."""
        (rows, hashed), label = self.features(unit, starts), self.ways.label[unit]
        inner, before, slope = self.inner[:, 0], seen.inner[:, 0], np.zeros(len(self.inner), np.float32)
        for at in range(0, len(unit), BATCH):
            part = rows[:, at:at + BATCH]
            error = -self.chances(part)
            error[np.arange(error.shape[0]), label[at:at + BATCH]] += 1
            for row in part:
                own, step = _sum_rows(row, error)
                total = seen.outer.take(own, axis=0)
                total += step * step
                seen.outer[own] = total
                total += 1
                step *= STEP
                step /= np.sqrt(total, out=total)
                step += self.outer.take(own, axis=0)
                self.outer[own] = step
            _, turn, score, places = self.within(unit[at:at + BATCH], hashed[:, at:at + BATCH])
            error = turn.astype(np.float32) - 1 / (1 + np.exp(-np.maximum(score, -80)))
            for row in places:
                # where a weight occurs more than once, each of its places gets the same sum and writes the same result
                np.add.at(slope, row, error)
                step = slope.take(row)
                slope[row] = 0
                total = before.take(row)
                total += step * step
                before[row] = total
                total += 1
                step *= STEP
                step /= np.sqrt(total, out=total)
                step += inner.take(row)
                inner[row] = step


def train(documents: DataFrame, folder: str) -> Model:
    """Train on all ``documents``; their word counts stay in the new ``folder``."""
    spark = documents.sparkSession
    count_words(documents).write.parquet(folder)
    known = vocabulary(spark.read.parquet(folder))
    model = Model.new(known, Choices.of(known.mass + 0.1, classes(documents, known)))
    for number in range(ROUNDS):
        share = documents.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == number)
        start = spark.sparkContext.broadcast(model)
        changes = _summed(_learned(share, start), model.outer, model.inner)
        start.destroy()
        outer, inner = (change / np.maximum(learned, 1e-9)[:, None] for learned, change in changes)
        model = Model(known, model.ways, model.outer + outer, model.inner + inner)
    return model


def _learned(documents: DataFrame, sent: Broadcast) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, tokens = sent.value, 0
        own, seen = Model(start.known, start.ways, start.outer.copy(), start.inner.copy()), Model.new(start.known, start.ways)
        for batch in slices(batches, limit=SLICE):
            found = Tokens.of(batch.column("text"))
            own.learn(own.known.look_up(found.words, found.tails)[1][found.codes], found.starts, seen)
            tokens += len(found.codes)
        if tokens:
            yield _blocks(seen.outer.sum(axis=1), own.outer - start.outer)
            yield _blocks(seen.inner[:, 0], own.inner - start.inner, table=1)

    # every task returns whole tables, so their number depends on the cluster and not on the input
    tasks = max(16, 2 * documents.sparkSession.sparkContext.defaultParallelism)
    return documents.select("text").coalesce(tasks).mapInArrow(run, BLOCKS)


def score(documents: DataFrame, model: Model, counts: DataFrame, folder: str) -> DataFrame:
    """Log10 probability of every text by the model and by counts alone.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score, score. A null text counts as empty and has its end
    token only; each row has its own result, also where ids repeat or are null. The
    new ``folder`` takes what is known before the counts of rare words are joined.
    """
    spark = documents.sparkSession
    sent = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, number = sent.value, TaskContext.get().partitionId() << 36
        known = model.known
        rest = np.log10(known.mass + 0.1 * (known.spread + 1))
        every = np.log10(known.tokens + 0.1 * (known.distinct + 1))
        for batch in slices(batches, limit=SLICE):
            found = Tokens.of(batch.column("text"))
            count, unit = known.look_up(found.words, found.tails)
            # words that are not units share theirs; the join adds this term for rare ones
            own = np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.1), 0.0)
            inside = np.where(unit >= UNITS, own - rest[unit], 0.0)
            scores = model.log_chances(unit[found.codes], found.starts) + inside[found.codes]
            sums = [np.diff(np.concatenate(([0.0], np.cumsum(x)))[found.starts]) for x in (own[found.codes] - every, scores, count[found.codes] > 0)]
            rare = count[found.codes] < 0
            ends = np.concatenate(([0], np.cumsum(rare)))[found.starts].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(number + np.arange(batch.num_rows)), batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(found.starts)),
                 pa.array(sums[2].astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(found.words[found.codes[rare]].view(np.int64)))],
                names=[f.split()[0] for f in DOCS.split(", ")])
            number += batch.num_rows

    documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text").mapInArrow(run, DOCS).write.parquet(folder)
    rows = spark.read.parquet(folder)
    rare = (rows.select("id", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left").groupBy("id")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more"), F.count("n").alias("met")))
    more = F.coalesce("more", F.lit(0.0))
    return rows.drop("rare").join(rare, "id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(model.known.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
