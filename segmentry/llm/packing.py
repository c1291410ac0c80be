"""Packing of tokenized documents into training sequences.

Documents longer than a sequence are first cut into full windows. The rests are
placed by best-fit decreasing: a segment tree over remaining capacities finds
the open window that a piece leaves the least room in. Every task packs the
documents of its own input split, so nothing is shuffled and a task keeps only
a few numbers for each document; each split pays for its last windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from segmentry.llm.text import slices
from segmentry.llm.tokens import encoder

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
_FIELDS = pa.schema([(f.split()[0], pa.int64()) for f in SCHEMA.split(", ")])


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree of counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.at[room].append(window)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest window with room for ``size``, and its room."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what is larger hangs further up
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.at[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece, and the number of windows.

    Pieces are placed from the longest to the shortest, ties in their order.
    """
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, opened = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = free.take(size)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        window[i], offset[i] = found[0], capacity - found[1]
        if found[1] > size:
            free.put(found[0], found[1] - size)
    return window, offset, opened


def pack(documents: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """One row per piece: which tokens of which document lie where in which sequence.

    ``start`` counts the document's ids before the piece, ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit integers, ``doc_tokens`` the
    document's length with its end id, ``offset`` the place in the sequence.
    A null or empty text has its end id only; rows with equal or null ids are
    packed one by one; other columns are ignored. No rows give no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        base, used = TaskContext.get().partitionId() << 36, 0
        rests: list[tuple[list, np.ndarray]] = []
        for batch in slices(batches):
            ids, starts = encode(batch.column("text"))
            raw, total = memoryview(ids.tobytes()), np.diff(starts)
            pieces = -(-total // capacity)
            doc = np.repeat(np.arange(len(total)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(total[doc] - start, capacity)
            at = (starts[doc] + start) * 4
            crc = np.fromiter((zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist(), strict=True)),
                              np.int64, len(doc))
            names = batch.column("doc_id").take(pa.array(doc))
            table = pa.RecordBatch.from_arrays([names, *map(pa.array, (start, length, crc, total[doc]))],
                                               names=_FIELDS.names[:5])
            full = length == capacity
            n = int(full.sum())
            yield _placed(table.filter(pa.array(full)), base + used + np.arange(n), np.zeros(n, np.int64))
            used += n
            rests.append(table.filter(pa.array(~full)))
        if rests:
            rest = pa.Table.from_batches(rests).combine_chunks()
            window, offset, _ = best_fit(rest.column("length").to_numpy(), capacity)
            for part in rest.to_batches(max_chunksize=1 << 16) if len(rest) else []:
                n = part.num_rows
                yield _placed(part, base + used + window[:n], offset[:n])
                window, offset = window[n:], offset[n:]

    def _placed(table: pa.RecordBatch, sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*table.columns, pa.array(sequence), pa.array(offset)], schema=_FIELDS)

    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, SCHEMA)
