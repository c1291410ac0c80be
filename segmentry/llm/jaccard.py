"""Near-duplicate documents: a Jaccard join of five-word shingles by chosen paths.

Texts with the same words in the same order are one member from the start. For the
others, MinHash values stand for the shingle sets. All sets are split by their
values at a few sampled places, in several independent runs; sets that share a
bucket share a token there. Small buckets are compared pair by pair. In a large
one every set is compared with a leader drawn at random: those close to it are
linked, the others are split further at the next sampled place. So one text that
a large part of the corpus resembles costs one comparison for each copy. Each split
may part a similar pair, so sets from large buckets go through more runs, as many
as the number of splits takes.

Links by estimate, with a margin, give groups that contain every pair sought. They are
then checked by their true shingle sets: small groups pair by pair, large ones by how far
each set is from what the group has in common. Two sets near to that are similar without
a comparison, so a group of near copies takes about one step for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.llm.components import components
from segmentry.llm.text import mix, shingles, slices, split_words, word_hashes

SIMILARITY = 0.8
RECALL = 0.999
PLACES = 64
#: Three standard deviations of an estimate from 64 places.
MARGIN = 0.15
#: Buckets of up to so many sets are compared pair by pair.
SMALL = 1_000
BLOCK = 1_000
#: Sets of a large group that tell what most of it has in common.
SAMPLE = 64


def sketches(documents: DataFrame) -> DataFrame:
    """For each row: doc_id, ``row`` (hash of the text), ``copy`` (hash of its words) and ``sketch``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in slices(batches, limit=4 << 20):
            words = split_words(batch.column("text"), "full")
            found, starts = shingles(words)
            full = np.flatnonzero(np.diff(starts))
            sketch = np.zeros((len(starts) - 1, PLACES), np.int32)
            copy = np.zeros(len(starts) - 1, np.uint64)
            if len(full):
                hashed = word_hashes(words.vocabulary)[words.codes]
                place = np.arange(len(hashed)) - np.repeat(words.starts[:-1], np.diff(words.starts))
                copy[full] = np.add.reduceat(mix(hashed + mix(place.astype(np.uint64))), words.starts[full])
                for i, factor in enumerate(factors):
                    sketch[full, i] = (np.minimum.reduceat(mix_fast(found, factor), starts[full]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(copy.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sketch) + 1, dtype=np.int32) * PLACES), pa.array(sketch.ravel()))],
                names=["doc_id", "row", "copy", "sketch"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text")
            .mapInArrow(run, "doc_id long, row long, copy long, sketch array<int>"))


def mix_fast(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    """Another order of already mixed values for each odd factor."""
    values = values * factor
    return values ^ (values >> np.uint64(29))


def _alike(a: str, b: str) -> Column:
    """Estimated similarity of two sketches."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, same: n + same) / PLACES


def _split(place: Column, key: Column) -> Column:
    """The bucket of a set at a place, within the bucket ``key``."""
    return F.struct(F.xxhash64(key, place, F.element_at("sketch", place + 1)).alias("key"), place.alias("place"))


@cache
def runs_needed(splits: int, similarity: float, recall: float) -> int:
    """Runs that leave a pair of this similarity a common bucket after so many splits.

    Of all places a pair agrees at a binomial number, which holds for all runs.
    """
    odds = []
    for same in range(PLACES + 1):
        share, kept = same / PLACES, 1.0
        for _ in range(splits):
            kept = 1 - (1 - share * kept) * (1 - share * kept / 4)
        odds.append((comb(PLACES, same) * similarity**same * (1 - similarity) ** (PLACES - same), 1 - share * kept))
    runs = 1
    while sum(chance * lost**runs for chance, lost in odds) > 1 - recall:
        runs += 1
    return runs


def _linked(buckets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that connect all sets of a bucket whose estimated similarity is ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, sketch in _whole_buckets(batches):
            if len(names) <= 32:
                same = (sketch[:, None] == sketch[None]).sum(axis=2)
            else:
                same = np.zeros((len(names), len(names)), np.uint8)
                for place in np.ascontiguousarray(sketch.T):
                    same += place[:, None] == place[None]
            near = same >= least * PLACES
            if near.sum() > len(names):
                label = _connected(near, names, names)[0]
                yield pa.RecordBatch.from_arrays([pa.array(label[label != names]), pa.array(names[label != names])], names=["a", "b"])

    return buckets.select("key", "copy", "sketch").repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Names and sketches of each key, whose rows follow each other."""
    keys, names, sketch = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, PLACES), np.int32)
    for batch in batches:
        keys = np.append(keys, batch.column("key").to_numpy())
        names = np.append(names, batch.column("copy").to_numpy())
        sketch = np.concatenate((sketch, batch.column("sketch").flatten().to_numpy().reshape(-1, PLACES)))
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield names[a:b], sketch[a:b]
        keys, names, sketch = keys[cuts[-1]:], names[cuts[-1]:], sketch[cuts[-1]:]
    if len(keys):
        yield names, sketch


def candidate_links(sets: DataFrame, folder: str, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Pairs (a, b) that connect all sets (copy, sketch) of about the similarity or more.

    A split samples one place and, one time in four, a second one, so that a pair
    just similar enough is expected to share one bucket. Sets that were in a large
    bucket are sent through more runs until there are as many as the target recall
    takes at the number of splits reached.
    """
    spark, least = sets.sparkSession, similarity - MARGIN
    crowded, done, splits, found = sets, 0, 1, []
    while (runs := runs_needed(splits, similarity, recall)) > done:
        # each run has its own order of the places
        roots = [F.struct(_split(F.lit(i * 7 % PLACES), F.lit(i)).alias("to"), F.lit(i * 22 % PLACES + 1).alias("step")) for i in range(done, runs)]
        state = crowded.select("copy", F.explode(F.array(*roots)).alias("root")).select("copy", "root.to.*", "root.step")
        depth = 0
        while True:
            at = f"{done}-{depth}"
            sizes = state.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min_by("copy", F.xxhash64("key", "copy")).alias("leader")).where("n > 1")
            state.join(sizes, "key").join(sets, "copy").write.parquet(f"{folder}/buckets-{at}")
            buckets = spark.read.parquet(f"{folder}/buckets-{at}")
            small, large = buckets.where(F.col("n") <= SMALL), buckets.where(F.col("n") > SMALL)
            leaders = large.where("copy = leader").select("key", F.col("sketch").alias("led"))
            judged = large.join(leaders, "key").withColumn("near", _alike("sketch", "led") >= least)
            links = _linked(small, least).unionAll(judged.where("near and copy <> leader").select(F.col("leader").alias("a"), F.col("copy").alias("b")))
            links.write.parquet(f"{folder}/found-{at}")
            found.append(f"{folder}/found-{at}")
            if large.isEmpty():
                break
            if not depth:
                crowded = large.select("copy").distinct().join(sets, "copy")
            # odd steps lead through all places before one comes again
            after = lambda steps: _split((F.col("place") + steps * F.col("step")) % PLACES, F.col("key"))
            second = F.when(F.pmod(F.hash("key"), F.lit(4)) == 0, after(17))
            state = judged.where("not near").select("copy", "step", F.explode(F.array(after(1), second)).alias("to"))
            state = state.where("to is not null").select("copy", "to.*", "step")
            depth += 1
        done, splits = runs, max(splits, depth)
    return spark.read.parquet(*found)


def _differences(members: DataFrame, folder: str, similarity: float) -> DataFrame:
    """What tells each set of ``members`` (label, copy, weight, n, text) from its group (``held``, ``excess``).

    For groups of more than BLOCK sets, ``held`` has the shingles that either the set or
    the group's common part has, but not both; for others, it is the whole set. The common
    part is what most of about SAMPLE sets have. It may be any set: it changes the cost, not
    the links. Two sets are similar if the sum of their ``excess`` is at most what the
    shingles that both ``held`` have are worth, so always if that sum isn't above zero.
    """
    held_worth, size_worth = _worth(similarity)

    def common_part(sample: pa.Table) -> pa.Table:
        found, starts = shingles(split_words(sample.column("text").combine_chunks(), "full"))
        values, n = np.unique(np.concatenate([np.unique(found[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]), return_counts=True)
        return pa.table({"label": sample.column("label")[:1], "common": pa.array([values[2 * n > len(sample)].tobytes()], pa.binary())})

    def differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, starts = shingles(split_words(batch.column("text"), "full"))
            sets = [np.unique(found[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            held = [own if common is None else np.setxor1d(own, np.frombuffer(common, np.uint64), assume_unique=True)
                    for own, common in zip(sets, batch.column("common").to_pylist(), strict=True)]
            excess = [held_worth * len(rest) - size_worth * len(own) for own, rest in zip(sets, held, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(excess, pa.int64()), pa.array([h.tobytes() for h in held], pa.binary())],
                                             names=[*batch.schema.names[:4], "excess", "held"])

    large = members.where(F.col("n") > BLOCK)
    sample = large.where(F.pmod(F.xxhash64("copy"), F.ceil(F.col("n") / SAMPLE)) == 0).select("label", "text")
    # written, so that its size is known before the join, which then needn't shuffle the texts
    sample.groupBy("label").applyInArrow(common_part, "label long, common binary").write.parquet(f"{folder}/common")
    common = members.sparkSession.read.parquet(f"{folder}/common")
    kept = ["label", "copy", "weight", "n", "common", "text"]
    return (large.join(common, "label", "left").select(*kept)
            .unionAll(members.where(F.col("n") <= BLOCK).withColumn("common", F.lit(None).cast("binary")).select(*kept))
            .mapInArrow(differing, "label long, copy long, weight long, n long, excess long, held binary"))


def _worth(similarity: float) -> tuple[int, int]:
    """What a shingle outside the common part adds to the excess, and what each of the set's takes off."""
    return round((1 + similarity) * 1_000_000), round((1 - similarity) * 1_000_000)


def _settled(large: DataFrame) -> DataFrame:
    """What follows from the excess alone, for each value of it in a group.

    ``sure`` counts the documents, and ``settled`` the sets, that are similar to a set with
    this excess whatever they hold; ``hub`` is linked to all sets that have such a partner.
    ``before`` counts the sets of less excess and ``level`` those of the same.
    """
    values = (large.groupBy("label", "excess").agg(F.count(F.lit(1)).alias("level"), F.sum("weight").alias("documents"), F.min("copy").alias("least"))
              .withColumn("hub", F.min_by("least", "excess").over(Window.partitionBy("label"))))
    # own values come before questions at the same place
    asked = values.withColumn("at", F.explode(F.array(F.struct(F.col("excess").alias("to"), F.lit(False).alias("ask")),
                                                      F.struct((-F.col("excess")).alias("to"), F.lit(True).alias("ask")))))
    so_far = Window.partitionBy("label").orderBy("at.to", "at.ask").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = lambda name: F.sum(F.when(F.col("at.ask"), 0).otherwise(F.col(name))).over(so_far)
    return asked.select("*", counted("level").alias("sets"), counted("documents").alias("all")).groupBy("label", "excess", "level", "hub").agg(
        F.max(F.when(~F.col("at.ask"), F.col("sets") - F.col("level"))).alias("before"),
        F.max(F.when(F.col("at.ask"), F.col("sets"))).alias("settled"), F.max(F.when(F.col("at.ask"), F.col("all"))).alias("sure"))


def _compared(documents: DataFrame, groups: DataFrame, folder: str, similarity: float) -> DataFrame:
    """All truly similar pairs within ``groups`` (of, text_row, copy, label, n, weight).

    Returns, in one or more rows for each set, ``links`` (documents it is similar to) and
    ``other``, one set that it is connected to. In large groups, sets that differ little
    from the common part are all similar to each other, which takes no comparison; the
    others are ordered by their excess and meet only the blocks that this leaves open.
    """
    spark = documents.sparkSession
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text")
     .join(groups, [F.col("doc_id").eqNullSafe(groups["of"]), F.col("row") == groups["text_row"]])
     .select("label", "copy", "weight", "n", "text").dropDuplicates(["copy"]).write.parquet(f"{folder}/members"))
    _differences(spark.read.parquet(f"{folder}/members"), folder, similarity).write.parquet(f"{folder}/differences")
    sets = spark.read.parquet(f"{folder}/differences")
    small, large = sets.where(F.col("n") <= BLOCK), sets.where(F.col("n") > BLOCK)
    _settled(large).write.parquet(f"{folder}/settled")
    placed = large.join(spark.read.parquet(f"{folder}/settled"), ["label", "excess"])
    sure = placed.where("settled > 0").select("copy", (F.col("sure") - F.when(F.col("excess") <= 0, F.col("weight")).otherwise(0)).alias("links"),
                                              F.col("hub").alias("other"))
    block = lambda rank: F.floor(rank / BLOCK).cast("int")
    open_sets = placed.where("settled < n").select(
        "label", "copy", "weight", "excess", "held", block(F.col("before") + F.pmod(F.xxhash64("copy"), F.col("level"))).alias("side"),
        F.explode(F.sequence(block(F.col("settled")), block(F.col("n") - 1))).alias("met"))
    pairs = open_sets.unionAll(small.select("label", "copy", "weight", "excess", "held", F.lit(0).alias("side"), F.lit(0).alias("met")))
    worth = 2 * _worth(similarity)[0]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            left = [r for r in rows if r["side"] == r["low"]]
            right = [r for r in rows if r["side"] == r["high"]] if rows[0]["low"] != rows[0]["high"] else left
            if not left or not right:
                continue
            common = _common([np.frombuffer(r["held"], np.uint64) for r in left],
                             [np.frombuffer(r["held"], np.uint64) for r in right] if right is not left else None)
            excess = np.array([r["excess"] for r in left])[:, None] + np.array([r["excess"] for r in right])
            near = (excess > 0) & (excess <= worth * common.astype(np.int64))
            if right is left:
                np.fill_diagonal(near, False)
            weights = [np.array([r["weight"] for r in side]) for side in (left, right)]
            names = [np.array([r["copy"] for r in side]) for side in (left, right)]
            label = _connected(near, *names)
            out = [(names[0], near @ weights[1], label[0])]
            if right is not left:
                out.append((names[1], near.T @ weights[0], label[1]))
            for own, links, other in out:
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(links.astype(np.int64)), pa.array(other)], names=["copy", "links", "other"])

    found = (pairs.select("label", F.least("met", "side").alias("low"), F.greatest("met", "side").alias("high"), "side", "copy", "weight", "excess", "held")
             .repartition("label", "low", "high").sortWithinPartitions("label", "low", "high", "side", "copy")
             .mapInArrow(compared, "copy long, links long, other long"))
    return found.unionAll(sure)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of each (label, low, high), which follow each other."""
    held, key = [], None
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            for row in batch.slice(at, 256).to_pylist():
                now = row["label"], row["low"], row["high"]
                if now != key and held:
                    yield held
                    held = []
                key = now
                held.append(row)
    if held:
        yield held


def _common(left: list[np.ndarray], right: list[np.ndarray] | None) -> np.ndarray:
    """How many values each set of ``left`` shares with each of ``right`` (of ``left`` if None)."""
    both = left + (right or [])
    sizes = [len(s) for s in both]
    _, codes, counts = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(both)), sizes), counts > 1
    column = np.cumsum(shared) - 1
    kept = shared[codes]
    codes, owner = column[codes[kept]], owner[kept]
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    n, wide = len(left), int(shared.sum())
    common = np.zeros((n, len(right or left)), np.float32)
    for first in range(0, wide, 4_096):
        a, b = np.searchsorted(codes, (first, first + 4_096))
        part = np.zeros((len(both), min(4_096, wide - first)), np.float32)
        part[owner[a:b], codes[a:b] - first] = 1
        common += part[:n] @ (part[n:] if right else part).T
    return common


def _connected(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set of two blocks, the smallest name that the links between them lead to."""
    most = np.iinfo(np.int64).max
    while True:
        left_best = np.minimum(left, np.where(near, right[None], most).min(axis=1))
        right_best = np.minimum(right, np.where(near.T, left_best[None], most).min(axis=1))
        if (left_best == left).all() and (right_best == right).all():
            return left, right
        left, right = left_best, right_best


def near_duplicates(documents: DataFrame, folder: str, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, row, class_id, n_links, group.

    ``class_id`` is the smallest doc_id among all documents that links connect, with
    links between any two whose sets of five-word shingles (lower case) have the
    similarity or more; ``n_links`` counts the documents linked to this one, its
    copies included. Texts under five words have one shingle. Null, empty and blank
    texts are copies of each other. A null id gives its class no name if another
    has one; ``group`` is the same number for all of a class, with ids or without.
    ``row`` tells rows of equal ids apart by their text. The new ``folder`` takes what
    is written on the way.
    """
    spark = documents.sparkSession
    sketches(documents).write.parquet(f"{folder}/sketches")
    rows = spark.read.parquet(f"{folder}/sketches")
    sets = rows.groupBy("copy").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count(F.lit(1)).alias("weight"),
                                    F.min("doc_id").alias("least"), F.min_by("sketch", F.struct("doc_id", "row")).alias("sketch"))
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    wide = components(candidate_links(sets.where("copy <> 0").select("copy", "sketch"), f"{folder}/paths", similarity), f"{folder}/wide")
    sizes = wide.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    groups = wide.join(sizes, "label").join(sets, wide["node"] == sets["copy"]).select(
        F.col("first.doc_id").alias("of"), F.col("first.row").alias("text_row"), "copy", "label", "n", "weight")
    _compared(documents, groups, folder, similarity).write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    labels = components(compared.select(F.col("copy").alias("a"), F.col("other").alias("b")), f"{folder}/classes")
    linked = compared.groupBy("copy").agg(F.sum("links").alias("links"))
    named = (sets.select("copy", "least", "weight").join(linked, "copy", "left").join(labels.withColumnRenamed("node", "copy"), "copy", "left")
             .withColumn("label", F.coalesce("label", "copy")))
    classes = named.groupBy("label").agg(F.min("least").alias("class_id"))
    told = named.join(classes, "label").select("copy", "class_id", F.col("label").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    return rows.select("doc_id", "row", "copy").join(told, "copy").select("doc_id", "row", "class_id", "n_links", "group")


def keep_one(documents: DataFrame, folder: str, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class of near duplicates, with all its columns.

    It is the one with the smallest id; without ids, with the smallest hash of its text.
    """
    found = near_duplicates(documents, folder, similarity)
    kept = found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("kept")).select(
        F.col("kept.doc_id").alias("of"), F.col("kept.row").alias("text_row"))
    same = documents["doc_id"].cast("long").eqNullSafe(kept["of"]) & F.xxhash64(documents["text"]).eqNullSafe(kept["text_row"])
    columns = [documents[c] for c in documents.columns]
    return documents.join(kept, same).dropDuplicates(["of", "text_row"]).select(*columns)
