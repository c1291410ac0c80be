"""Hard negatives: vectors of another label that lie nearly as close to an anchor as its positives.

Scores are exact inner products of integers, computed by fast float32 matrix products.
That works in a residue number system: both matrices are reduced modulo a few small
primes, so that no sum exceeds what float32 holds exactly; the remainders of a score
then give the score itself by the Chinese remainder theorem.

Anchors are searched block by block. For each block, every task scores its own rows
and keeps the best few of each anchor: first the positives, then, within the window
that each positive's score opens, the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXACT = 1 << 24  # float32 holds all integers up to here
PIECE = 1_024  # components that are summed in one product
#: Vectors from this length on have no exact scores.
LONGEST = 1 << 25
ANCHOR_BLOCK = 8_192
TILE = (256, 2_048)
NONE = np.iinfo(np.int64).min


def primes_for(width: int, greatest: int) -> list[int]:
    """Primes small enough for exact sums of ``width`` products, together enough for scores up to ``greatest``."""
    top = 2 * int((EXACT / min(max(width, 1), PIECE)) ** 0.5)
    found, room = [], 1
    for p in range(top - (top + 1) % 2, 2, -2):
        if room > 2 * greatest:
            break
        if all(p % q for q in range(3, int(p ** 0.5) + 1, 2)):
            found.append(p)
            room *= p
    return found


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from -prime/2 to prime/2."""
    return (values + prime // 2) % prime - prime // 2


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer matrices with rows shorter than LONGEST, as exact 64-bit integers."""
    longest = [float(np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) for m in (a, b)]
    value, room = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes_for(a.shape[1], int(longest[0] * longest[1]) + 1):
        left, right = _centred(a, p).astype(np.float32), _centred(b, p).astype(np.float32)
        rest = np.zeros(value.shape, np.int64)
        for at in range(0, a.shape[1], PIECE):
            rest += (left[:, at:at + PIECE] @ right[:, at:at + PIECE].T).astype(np.int64)
        # the next digit makes the value right modulo this prime too, and keeps its sign
        value += room * _centred((_centred(rest, p) - value % p) * pow(room, -1, p), p)
        room *= p
    return value


def _quantized(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and integer components of the rows that take part."""
    lists = batch.column("embedding")
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    full = np.zeros((len(sizes), int(sizes.max(initial=0))))
    full[np.arange(full.shape[1]) < sizes[:, None]] = pc.cast(lists.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore", invalid="ignore"):
        full = np.floor(full * scale)
        good = (full ** 2).sum(axis=1) < float(LONGEST) ** 2  # not so for missing and infinite components either
    ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
    return ids[good], labels[good], full[good].astype(np.int64)


def _alike(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with the columns of the wider one; missing components are zeros."""
    wide = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, wide - m.shape[1]))) for m in (a, b))


class Best:
    """The ``k`` best rows of each of several searches, by score and then by smaller id."""

    def __init__(self, searches: int, k: int):
        self.k, self.scores, self.ids = k, np.full((searches, k), NONE), np.zeros((searches, k), np.int64)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Rows with ascending ``ids`` for the searches from ``first`` on; NONE: no answer."""
        take = min(self.k, len(ids))
        hit = np.flatnonzero((scores >= np.maximum(self.scores[first:first + len(scores), -1:], NONE + 1)).any(axis=1))
        if not len(hit):
            return
        scores = scores[hit]
        # one number for score and place, so that of equal scores the smaller id is better
        ranked = np.where(scores == NONE, NONE, scores * len(ids) + np.arange(len(ids) - 1, -1, -1))
        part = np.argpartition(ranked, -take, axis=1)[:, -take:]
        at = first + hit
        scores = np.concatenate([self.scores[at], np.take_along_axis(scores, part, axis=1)], axis=1)
        found = np.concatenate([self.ids[at], ids[part]], axis=1)
        order = np.lexsort((found, np.where(scores == NONE, np.iinfo(np.int64).max, -scores)), axis=1)[:, :self.k]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(found, order, axis=1)

    def rows(self, names: list[str]) -> pa.RecordBatch:
        """(search, id, score) of all answers."""
        search, place = np.nonzero(self.scores != NONE)
        return pa.RecordBatch.from_arrays([pa.array(search), pa.array(self.ids[search, place]), pa.array(self.scores[search, place])], names=names)


def _tiles(batches: Iterator[pa.RecordBatch], anchors: np.ndarray, scale: int) -> Iterator[tuple]:
    """Scores of blocks of rows for blocks of anchors: first anchor, row ids, row labels, scores."""
    for batch in batches:
        for start in range(0, batch.num_rows, TILE[1]):
            ids, labels, rows = _quantized(batch.slice(start, TILE[1]), scale)
            if not len(ids):
                continue
            order = np.argsort(ids, kind="stable")
            ids, labels, rows = ids[order], labels[order], rows[order]
            left, right = _alike(anchors, rows)
            for first in range(0, len(anchors), TILE[0]):
                yield first, ids, labels, exact_products(left[first:first + TILE[0]], right)


def _top(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of what all tasks found for each search, with their rank."""
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_block(rows: DataFrame, block: DataFrame, positives: int, negatives: int, least_percent: int, scale: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    spark, schema = rows.sparkSession, "search long, vec_id long, score long"
    parts = [_quantized(b, scale) for b in block.select("vec_id", "label", "embedding").toArrow().combine_chunks().to_batches()]
    wide = max((p[2].shape[1] for p in parts), default=0)
    ids, labels = (np.concatenate([np.zeros(0, np.int64), *[p[i] for p in parts]]) for i in (0, 1))
    units = np.concatenate([np.zeros((0, wide), np.int64), *[np.pad(p[2], ((0, 0), (0, wide - p[2].shape[1]))) for p in parts]])
    anchors = spark.sparkContext.broadcast((ids, labels, units))

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, own_labels, units = anchors.value
        best = Best(len(own), positives)
        for first, ids, labels, scores in _tiles(batches, units, scale):
            a = slice(first, first + len(scores))
            best.add(first, np.where((own_labels[a, None] == labels) & (own[a, None] != ids), scores, NONE), ids)
        yield best.rows(["search", "vec_id", "score"])

    found = _top(rows.mapInArrow(find_positives, schema), positives).toArrow()
    search, positive, score = (found.column(c).to_numpy() for c in ("search", "vec_id", "score"))
    order = np.lexsort((-score, search))
    windows = spark.sparkContext.broadcast((search[order], positive[order], score[order]))

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, own_labels, units = anchors.value
        search, _, top = windows.value
        best = Best(len(search), negatives)
        for first, ids, labels, scores in _tiles(batches, units, scale):
            a, b = np.searchsorted(search, (first, first + len(scores)))
            near = scores[search[a:b] - first]
            fits = (100 * near <= 100 * top[a:b, None]) & (100 * near >= least_percent * top[a:b, None])
            best.add(a, np.where(fits & (own_labels[search[a:b], None] != labels), near, NONE), ids)
        yield best.rows(["search", "vec_id", "score"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (search, positive, score) = anchors.value[0], windows.value
        for batch in batches:
            at = batch.column("search").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[search[at]]), pa.array(positive[at]), batch.column("rank"), batch.column("vec_id"),
                 pa.array(score[at]), batch.column("score")], names=NAMES)

    return _top(rows.mapInArrow(find_negatives, schema), negatives).mapInArrow(name, RESULT)


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
NAMES = [part.split()[0] for part in RESULT.split(", ")]


def mine(rows: DataFrame, anchors: DataFrame, folder: str, positives: int = 5, negatives: int = 5,
         least_percent: int = 80, scale: int = 256) -> DataFrame:
    """The hard negatives of every anchor for each of its positives; both tables have vec_id, label, embedding.

    Components become floor(scale * x), and a score is the inner product of these
    integers; higher scores come first, ties by smaller id. An anchor's positives are its
    ``positives`` best rows of the same label. For each of them the ``negatives`` best rows
    of other labels are returned whose scores are at most the positive's and at least
    ``least_percent`` per cent of it, with their rank from 1.

    Rows take no part if their id, label or vector is null, if a component is null, infinite
    or not a number, or if the integers make a vector of length 2**25 or more. A shorter vector counts
    as filled up with zeros. An anchor's own id is never its positive; otherwise repeated
    rows count as often as they occur. The new ``folder`` keeps the anchors and the result of each block.
    """
    spark = rows.sparkSession
    columns = ["cast(vec_id as long) vec_id", "cast(label as long) label", "cast(embedding as array<double>) embedding"]

    def complete(table: DataFrame) -> DataFrame:
        return table.where("vec_id is not null and label is not null and embedding is not null").selectExpr(*columns)

    rows, anchors = complete(rows), complete(anchors)
    blocks = anchors.count() // ANCHOR_BLOCK + 1
    anchors.repartition(blocks).withColumn("block", F.spark_partition_id()).write.partitionBy("block").parquet(f"{folder}/anchors")
    stored = spark.read.schema("vec_id long, label long, embedding array<double>, block int").parquet(f"{folder}/anchors")
    for block in range(blocks):
        _search_block(rows, stored.where(F.col("block") == block), positives, negatives, least_percent, scale) \
            .write.parquet(f"{folder}/negatives/block={block}")
    return spark.read.schema(RESULT).parquet(f"{folder}/negatives").select(*NAMES)
