"""Exact nearest neighbours by Hamming distance between binary codes.

A vector's code has one bit for each of 64 random hyperplanes. Codes are cut into
segments, each with an index. A search visits the segments in turn, first for
equal values, then for values one bit away, and so on. Codes that were not met
by then differ in more bits than were searched, summed over the segments, so the
search ends once the k-th distance found is within what is covered.

Every task searches its own codes for a block of queries; the best of all tasks
are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
QUERY_BLOCK = 50_000


@cache
def flips(width: int, radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(width), radius)], np.int64)


class MultiIndex:
    """Segment indexes over distinct-id codes, given in ascending order of id."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.width = int(np.clip(np.log2(max(len(codes), 2)), 4, 16))
        self.parts = []
        for shift in range(0, BITS, self.width):
            width = min(self.width, BITS - shift)
            values = (codes >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1)
            order = np.argsort(values, kind="stable")
            first = np.searchsorted(values[order], np.arange((1 << width) + 1))
            self.parts.append((shift, width, order, first, np.unique(values)))

    def _near(self, code: np.uint64, part: tuple, radius: int) -> np.ndarray:
        """Rows whose segment differs in just ``radius`` bits."""
        shift, width, order, first, present = part
        if radius > width:
            return order[:0]
        own = int(code >> np.uint64(shift)) & ((1 << width) - 1)
        masks = flips(width, radius) if radius <= 3 else None
        if masks is None or len(masks) > len(present):
            values = present[np.bitwise_count(present ^ own) == radius]
        else:
            values = masks ^ own
        start, count = first[values], first[values + 1] - first[values]
        ends = np.cumsum(count)
        return order[np.repeat(start - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)]

    def search(self, code: np.uint64, k: int, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest rows and their distances, ties by row; ``leave_out`` is no answer."""
        seen = np.zeros(len(self.codes), bool)
        if leave_out >= 0:
            seen[leave_out] = True
        rows, far = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        per_distance = np.zeros(BITS + 1, np.int64)
        for radius in range(self.width + 1):
            for j, part in enumerate(self.parts):
                near = self._near(code, part, radius)
                near = near[~seen[near]]
                seen[near] = True
                distance = np.bitwise_count(self.codes[near] ^ code).astype(np.int64)
                rows.append(near)
                far.append(distance)
                per_distance += np.bincount(distance, minlength=BITS + 1)
                # segments up to j were searched to this radius, the others to one less
                if per_distance[:len(self.parts) * radius + j + 1].sum() >= k:
                    return self._best(rows, far, k)
        return self._best(rows, far, k)

    @staticmethod
    def _best(rows: list, far: list, k: int) -> tuple[np.ndarray, np.ndarray]:
        row, distance = np.concatenate(rows), np.concatenate(far)
        best = np.lexsort((row, distance))[:k]
        return row[best], distance[best]


def codes(vectors: DataFrame, seed: int = 1) -> DataFrame:
    """The code of each id as a 64-bit integer (vec_id, code).

    An id with several vectors has the smallest of their codes. Rows without id or
    vector, and vectors with missing or infinite numbers, have none; a shorter
    vector counts as filled up with zeros.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.zeros((0, BITS))
        for batch in batches:
            lists = batch.column("embedding")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = pc.cast(lists.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
            wide = int(sizes.max(initial=0))
            if len(planes) < wide:
                planes = np.random.default_rng(seed).standard_normal((wide, BITS))
            full = np.zeros((len(sizes), wide))
            full[np.arange(wide) < sizes[:, None]] = flat
            good = np.isfinite(full).all(axis=1)
            bits = np.packbits(np.nan_to_num(full) @ planes[:wide] > 0, axis=1).view(np.int64)[:, 0]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(good)), pa.array(bits[good])],
                                             names=["vec_id", "code"])

    return (vectors.where("vec_id is not null and embedding is not null")
            .selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) embedding")
            .mapInArrow(run, "vec_id long, code long").groupBy("vec_id").agg(F.min("code").alias("code")))


def nearest(table: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``table`` for each row of ``queries`` (both vec_id, code).

    Returns query_id, rank (from 1), vec_id, distance; equal distances rank by id.
    A query's own id is no answer; a table of fewer rows gives them all. Queries
    are sent to the tasks in blocks of about QUERY_BLOCK.
    """
    spark, blocks = table.sparkSession, queries.count() // QUERY_BLOCK + 1

    def searched(block: int) -> DataFrame:
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "code").collect()
        sent = spark.sparkContext.broadcast(np.array(rows, np.int64).reshape(-1, 2))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            got = [np.column_stack([c.to_numpy() for c in b.columns]) for b in batches]
            own = np.concatenate([np.zeros((0, 2), np.int64), *got])
            own = own[np.argsort(own[:, 0])]
            if not len(own):
                return
            index, asked = MultiIndex(own[:, 1].copy().view(np.uint64)), sent.value
            at = np.minimum(np.searchsorted(own[:, 0], asked[:, 0]), len(own) - 1)
            at = np.where(own[at, 0] == asked[:, 0], at, -1)
            for first in range(0, len(asked), 1_000):
                found = [(q, *index.search(code, k, int(skip))) for (q, _), code, skip in zip(
                    asked[first:first + 1_000].tolist(), asked[first:first + 1_000, 1].copy().view(np.uint64),
                    at[first:first + 1_000], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, *_ in found], [len(r) for _, r, _ in found])),
                     pa.array(own[np.concatenate([r for _, r, _ in found]), 0]), pa.array(np.concatenate([d for *_, d in found]))],
                    names=["query_id", "vec_id", "distance"])

        return table.select("vec_id", "code").mapInArrow(run, "query_id long, vec_id long, distance long")

    found = searched(0)
    for block in range(1, blocks):
        found = found.unionAll(searched(block))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")
