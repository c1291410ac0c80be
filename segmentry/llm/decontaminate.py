"""Benchmark items inside documents.

A passage contains an item if their sets of five-word shingles are similar enough,
where shingles that many items share weigh less. Candidates come from SimHash
fingerprints of windows: all windows of an item against all windows of a document.
Fingerprints are indexed by four blocks of their bits; of two that differ in at
most three bits, one block is the same, so the index misses none of them. Around each
window found, the most similar passage is sought among all that begin with a
shingle of the item, and its exact similarity decides.

Windows are sized so that a copy which is similar enough always has one that its edits
spare: an edited word takes five shingles from a copy, and it may lack no more than
a ninth of them. Windows of the whole item's size would need fingerprints to differ in far
more bits, which no index finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmentry.llm.text import shingles, slices, split_words

SIMILARITY = 0.8
#: Bits in which fingerprints may differ: one less than there are blocks.
RADIUS = 3
ITEM_BLOCK = 20_000
#: Passages that are compared at once.
STARTS = 256
LEAKS = "array<struct<item_id: long, similarity: double, start: long, n_words: long>>"
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("start", pa.int64()), ("n_words", pa.int64())]))
_FILTER = np.uint64(64 - 22)


def window_size(count: int) -> int:
    """Shingles in each window of an item that has ``count`` of them."""
    return 16 if count >= 40 else 6 if count >= 12 else 1


def fingerprints(runs: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each start: every bit as most of them have it."""
    out = np.zeros(len(starts), np.uint64)
    for a in range(0, len(starts), 4_096):
        held = runs[starts[a:a + 4_096, None] + np.arange(size)]
        bits = np.unpackbits(held.view(np.uint8).reshape(len(held), size, 8), axis=2).sum(axis=1, dtype=np.int32)
        out[a:a + 4_096] = np.packbits(2 * bits > size, axis=1).view(np.uint64)[:, 0]
    return out


class BlockIndex:
    """Fingerprints by each of four blocks of 16 bits."""

    def __init__(self, prints: np.ndarray):
        self.prints, self.orders = prints, []
        for shift in range(0, 64, 16):
            block = (prints >> np.uint64(shift)).astype(np.uint16)
            order = np.argsort(block, kind="stable")
            self.orders.append((np.uint64(shift), block[order], order.astype(np.int32)))

    def near(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place in ``asked``, place in the index) that differ in at most RADIUS bits."""
        pairs = []
        for shift, blocks, order in self.orders:
            own = (asked >> shift).astype(np.uint16)
            first, last = (np.searchsorted(blocks, own, side=side) for side in ("left", "right"))
            count = last - first
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            place, found = np.repeat(np.arange(len(asked)), count), order[np.repeat(first, count) + at]
            close = np.bitwise_count(asked[place] ^ self.prints[found]) <= RADIUS
            pairs.append(np.stack([place[close], found[close]]))
        return tuple(np.unique(np.concatenate(pairs, axis=1), axis=1))


@dataclass
class Items:
    """Benchmark items with their shingles (sorted) and weights, and their windows to look up."""

    ids: list[int]
    lengths: list[int]
    held: list[np.ndarray]
    weights: list[np.ndarray]
    unknown: float
    windows: dict[int, tuple[BlockIndex, np.ndarray]]
    known: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]], shared: dict[int, int], total: int) -> "Items":
        """Items (id, text) of a benchmark of ``total``, with the counts of shingles that several of them have."""
        runs, starts = shingles(split_words(pa.array([t for _, t in rows], pa.string()), "full"))
        lengths = np.diff(starts)
        held = [np.unique(runs[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        weights = [np.log1p(total / np.array([shared.get(run, 1) for run in own.tolist()], np.float64)) for own in held]
        places: dict[int, list] = {}
        for i, (first, count) in enumerate(zip(starts.tolist(), lengths.tolist(), strict=False)):
            if not count:
                continue
            size = window_size(count)
            begin = np.unique(np.append(np.arange(0, count - size + 1, max(1, size // 4)), count - size))
            ahead = np.concatenate(([0.0], np.cumsum(weights[i][np.searchsorted(held[i], runs[first:first + count])])))
            heavy = ahead[begin + size] - ahead[begin]
            # windows of what many items share stand for little of an item and would name them all
            begin = begin[heavy >= heavy.max() / 2]
            places.setdefault(size, []).append((first + begin, np.full(len(begin), i)))
        windows = {}
        for size, parts in places.items():
            begin, owner = (np.concatenate(x) for x in zip(*parts, strict=True))
            windows[size] = BlockIndex(fingerprints(runs, begin, size)), owner
        known = np.zeros(1 << 22, bool)
        known[runs >> _FILTER] = True
        return cls([item for item, _ in rows], lengths.tolist(), held, weights, float(np.log1p(total)), windows, known)

    def met(self, runs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of the texts are near an item's, and the items.

        Fingerprints are made only of windows with mostly shingles that some item has; others
        can't be in a similar passage without one of these beside them.
        """
        ahead = np.concatenate(([0], np.cumsum(self.known[runs >> _FILTER])))
        left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(runs))  # shingles from here to the text's end
        places, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, (index, owner) in self.windows.items():
            begin = np.flatnonzero(left >= size)
            begin = begin[4 * (ahead[begin + size] - ahead[begin]) >= 3 * size]
            place, found = index.near(fingerprints(runs, begin, size))
            places.append(begin[place])
            items.append(owner[found])
        return np.concatenate(places), np.concatenate(items)

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the items in it with their best similarity and place."""
        words = split_words(texts, "full")
        runs, starts = shingles(words)
        found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        place, item = self.met(runs, starts)
        text = np.searchsorted(starts, place, side="right") - 1
        order = np.lexsort((place, item, text))
        done = (-1, -1, 0)
        for t, i, p in zip(text[order].tolist(), item[order].tolist(), place[order].tolist(), strict=True):
            longest = self.lengths[i] * 5 // 4 + 1
            if done[:2] == (t, i) and p < done[2]:
                continue
            # all passages with this mark, and those that begin up to the next one's reach
            low, high = max(p - longest + 1, int(starts[t])), min(p + 2 * longest, int(starts[t + 1]))
            done = t, i, p + longest
            like, first, size = self.best(i, runs[low:high], longest)
            if like >= SIMILARITY and like > found[t].get(i, {"similarity": 0})["similarity"]:
                start = low + first - int(starts[t])
                n_words = min(size + 4, int(words.starts[t + 1] - words.starts[t]) - start)
                found[t][i] = {"item_id": self.ids[i], "similarity": like, "start": start, "n_words": n_words}
        return [sorted(f.values(), key=lambda x: (x["start"], x["item_id"])) for f in found]

    def best(self, item: int, runs: np.ndarray, longest: int) -> tuple[float, int, int]:
        """Similarity, start and size of the passage most similar to an item."""
        held, weights = self.held[item], self.weights[item]
        at = np.minimum(np.searchsorted(held, runs), len(held) - 1)
        own = np.where(held[at] == runs, weights[at], 0.0)
        begins, total, out = np.flatnonzero(own), weights.sum(), (0.0, 0, 0)
        if weights[np.unique(at[begins])].sum() < SIMILARITY * total - 1e-9:
            return out
        order = np.argsort(runs, kind="stable")
        before = np.full(len(runs), -1)
        again = runs[order[1:]] == runs[order[:-1]]
        before[order[1:][again]] = order[:-1][again]
        for a in range(0, len(begins), STARTS):
            start = begins[a:a + STARTS, None]
            reach = start + np.arange(min(longest, len(runs)))
            place = np.minimum(reach, len(runs) - 1)
            new = (before[place] < start) & (reach < len(runs))
            both = np.cumsum(np.where(new, own[place], 0.0), axis=1)
            like = both / (total + self.unknown * np.cumsum(new & (own[place] == 0), axis=1))
            # of equal ones the shortest of the first; sums differ in their last digits
            row, size = divmod(int(np.argmax(like > like.max() - 1e-9)), like.shape[1])
            if like[row, size] > out[0] + 1e-9:
                out = round(float(like[row, size]), 9), int(start[row, 0]), size + 1
        return out


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All columns of ``documents`` and ``leaks``: the benchmark items in each text.

    A leak has the item's id, the similarity and the place in words. Words are
    compared in lower case. Null and empty texts, and items without words or id,
    have no part in any leak; an item id that repeats is looked for in each of its
    texts, and one of under five words only in texts of just these, for such words stand in
    many texts that have nothing to do with the benchmark. A column named
    ``leaks`` is replaced. The benchmark is sent to the tasks
    in blocks of at most about ITEM_BLOCK items, each with a pass over the documents;
    shingles weigh by their counts in the whole benchmark.
    """
    items = benchmark.where("item_id is not null and text is not null").selectExpr("cast(item_id as long) item_id", "text").distinct()
    total = items.count()
    blocks = total // ITEM_BLOCK + 1
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).cast("int"))
    shared = _runs_of(items).groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.collect_set("block").alias("blocks")).where("n > 1")
    out = documents.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    for block in range(blocks):
        rows = items.where(F.col("block") == block).select("item_id", "text").collect()
        counts = shared.where(F.array_contains("blocks", block)).select("run", "n").toArrow()
        known = dict(zip(counts.column("run").to_numpy().view(np.uint64).tolist(), counts.column("n").to_pylist(), strict=True))
        out = _with_leaks(out, documents.sparkSession.sparkContext.broadcast(Items.of(sorted(map(tuple, rows)), known, total)))
    return out


def _runs_of(items: DataFrame) -> DataFrame:
    """The distinct shingles of each item (block, run)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=4 << 20):
            found, starts = shingles(split_words(batch.column("text"), "full"))
            held = [np.unique(found[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            block = batch.column("block").take(pa.array(np.repeat(np.arange(len(held)), [len(h) for h in held])))
            yield pa.RecordBatch.from_arrays([block, pa.array(np.concatenate(held).view(np.int64))], names=["block", "run"])

    return items.select("block", "text").mapInArrow(run, "block int, run long")


def _with_leaks(documents: DataFrame, sent) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=4 << 20):
            before = batch.column("leaks").to_pylist()
            found = [a + b for a, b in zip(before, sent.value.leaks(batch.column("text")), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, _LEAKS)], names=batch.schema.names)

    return documents.mapInArrow(run, StructType(documents.schema.fields))
