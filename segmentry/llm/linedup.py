"""Lines that repeat across documents, up to one word.

Two lines are within one word of each other if leaving out at most one word from
each can make them equal. So every line emits itself and all its variants with one
word left out, as hashed keys; lines with an equal key are joined, the edit
distance is verified, and the earliest line stays.

A line has as many variants as words. To emit them only where it can matter, lines
first emit their halves: of two lines within one word of each other, either the
first or the second half is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from segmentry.llm.text import Words, mix, slices, split_words, word_hashes

#: Lines of fewer words are left alone: single words such as "Yes" or "Contents" repeat by nature.
LEAST_WORDS = 2
#: Lines of fewer words must be equal: short ones a word apart, "Chapter one" and "Chapter two", mostly say different things.
LEAST_NEAR = 10
#: Size of the filter that spares most other lines the second reading; any size is right.
FILTER_BITS = 1 << 24
LINE = "doc_id long, row long, line int, hash long"


def _lines(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of all lines, the text of each line and its number there."""
    parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    return split_words(parts.flatten(), "full"), owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _sums(hashed: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Running sums of words bound to their places: differences are hashes of runs."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashed + mix(place.astype(np.uint64))), dtype=np.uint64)))


def line_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each line, and the four keys of its halves.

    A line is halved for its own length and for one word more, as the longer of two
    lines decides where both are cut.
    """
    hashed = word_hashes(words.vocabulary)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    first, last = words.starts[:-1], words.starts[1:]
    size = last - first
    at = np.arange(len(hashed))
    ahead = _sums(hashed, at - np.repeat(first, size))
    back = _sums(hashed, np.repeat(last, size) - at + (1 << 32))
    keys = []
    for whole in (size, size + 1):
        half = whole // 2
        mark = mix(whole.astype(np.uint64))
        keys += [mix(ahead[np.minimum(first + half, last)] - ahead[first] + mark), mix(back[last] - back[np.maximum(last - (whole - half), first)] + mark)]
    return mix(ahead[last] - ahead[first]), np.stack(keys, axis=1)


def variants(words: np.ndarray) -> np.ndarray:
    """Hashes of a line (given by its words' hashes) without each of its words; last, of the line itself."""
    kept = _sums(words, np.arange(len(words)))
    moved = _sums(words, np.arange(len(words)) - 1)
    return mix(np.append(kept[:-1] + (moved[-1] - moved[1:]), kept[-1]))


def within_one(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether replacing, adding or leaving out at most one word turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    short = min(len(a), len(b))
    apart = np.flatnonzero(a[:short] != b[:short])
    if not len(apart):
        return True
    at = int(apart[0])
    return np.array_equal(a[at + (len(a) >= len(b)):], b[at + (len(b) >= len(a)):])


def _batch(columns: list, names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names.split())


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text")


def _read(documents: DataFrame, least_words: int, least_near: int) -> DataFrame:
    """All lines of enough words, with the keys of their halves where they may be near others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, owner, number = _lines(batch.column("text"))
            size = np.diff(words.starts)
            whole, halves = line_hashes(words)
            kept = np.flatnonzero(size >= least_words)
            near = size[kept] >= least_near
            ends = np.concatenate(([0], np.cumsum(near * 4))).astype(np.int32)
            yield _batch([batch.column("doc_id").take(pa.array(owner[kept])), batch.column("row").take(pa.array(owner[kept])),
                          number[kept].astype(np.int32), _signed(whole[kept]),
                          pa.ListArray.from_arrays(pa.array(ends), pa.array(_signed(halves[kept][near]).ravel()))],
                         "doc_id row line hash halves")

    return _keyed(documents).mapInArrow(run, f"{LINE}, halves array<long>")


def _words_of(documents: DataFrame, wanted: DataFrame, least_near: int) -> DataFrame:
    """Word hashes of the lines ``wanted`` by hash, and of a few others that a filter lets pass."""
    width = FILTER_BITS // 64
    bits = (wanted.select(F.pmod("hash", F.lit(FILTER_BITS)).alias("bit")).groupBy(F.expr("bit div 64").alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow())
    mask = np.zeros(width, np.uint64)
    mask[bits.column("at").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)
    sent = documents.sparkSession.sparkContext.broadcast(mask)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, owner, number = _lines(batch.column("text"))
            whole = line_hashes(words)[0]
            bit = whole.view(np.int64) % FILTER_BITS
            kept = np.flatnonzero((np.diff(words.starts) >= least_near) & (sent.value[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1) > 0))
            hashed = word_hashes(words.vocabulary)
            held = [hashed[words.codes[a:b]].tobytes() for a, b in zip(words.starts[kept], words.starts[kept + 1], strict=True)]
            yield _batch([batch.column("doc_id").take(pa.array(owner[kept])), batch.column("row").take(pa.array(owner[kept])),
                          number[kept].astype(np.int32), _signed(whole[kept]), pa.array(held, pa.binary())], "doc_id row line hash words")

    return _keyed(documents).mapInArrow(run, f"{LINE}, words binary")


def _earlier(keys: DataFrame) -> DataFrame:
    """(hash, other): lines with the earliest line that each of their keys links them to."""
    # lines that lack different words are one word apart only by way of the variant itself
    same = keys.groupBy("key", "left_out").agg(F.min("own").alias("first"))
    whole = same.where("left_out = -1").select("key", F.col("first").alias("whole"))
    shorter = same.where("left_out >= 0").groupBy("key").agg(F.min("first").alias("shorter"))
    pairs = keys.join(same, ["key", "left_out"]).join(whole, "key", "left").join(shorter, "key", "left").select(
        "hash", "own", F.explode(F.array("first", "whole", F.when(F.col("left_out") == -1, F.col("shorter")))).alias("earlier"))
    return pairs.where("earlier < own").select("hash", F.col("earlier.hash").alias("other")).distinct()


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The lines in ``pairs`` that are truly within one word of the other."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [within_one(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))
                    for a, b in zip(batch.column("words").to_pylist(), batch.column("those").to_pylist(), strict=True)]
            yield _batch([batch.column("hash").filter(pa.array(good, pa.bool_()))], "hash")

    return (pairs.join(texts, "hash").join(texts.select(F.col("hash").alias("other"), F.col("words").alias("those")), "other")
            .select("hash", "words", "those").mapInArrow(verify, "hash long").distinct())


def _near(documents: DataFrame, lines: DataFrame, firsts: DataFrame, folder: str, least_near: int) -> DataFrame:
    """Hashes of the lines that have an earlier line within one word which stays.

    Lines are settled in rounds. In each, lines without an earlier partner stay, and those
    linked to a line that stays go. What is left, such as the end of a chain of
    lines that each differ from the one before, goes on with the lines that have not gone.
    """
    spark = documents.sparkSession
    halves = lines.select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high")
    halves.join(shared.select("half"), "half").select("hash").distinct().write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted").join(firsts, "hash").select("hash", "place")
    read = _words_of(documents, spark.read.parquet(f"{folder}/wanted"), least_near).withColumn("seen", _place())
    read.join(wanted, "hash").where("seen = place").select("hash", "place", "words").dropDuplicates(["hash"]).write.parquet(f"{folder}/near-words")
    held = spark.read.parquet(f"{folder}/near-words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                keys = [variants(np.frombuffer(w, np.uint64)) for w in part.column("words").to_pylist()]
                sizes = np.array([len(k) for k in keys])
                left_out = np.concatenate([np.append(np.arange(n - 1), -1) for n in sizes]).astype(np.int32)
                yield _batch([_signed(np.concatenate(keys)), left_out, part.column("hash").take(pa.array(np.repeat(np.arange(len(keys)), sizes)))],
                             "key left_out hash")

    held.select("hash", "words").mapInArrow(run, "key long, left_out int, hash long").write.parquet(f"{folder}/variants")
    keys = spark.read.parquet(f"{folder}/variants")
    met = keys.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high").select("key")
    keys.join(met, "key").write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    places = held.select("hash", F.struct("place", "hash").alias("own"))
    texts, gone, number, left = held.select("hash", "words"), [], 0, None
    pairs = _earlier(keys.join(places, "hash"))
    while True:
        pairs.write.parquet(f"{folder}/pairs-{number}")
        pairs = spark.read.parquet(f"{folder}/pairs-{number}")
        open_lines = pairs.select("hash").distinct()
        settled = pairs.join(open_lines.withColumnRenamed("hash", "other"), "other", "left_anti")
        _verified(settled, texts).write.parquet(f"{folder}/gone-{number}")
        gone.append(f"{folder}/gone-{number}")
        dropped = spark.read.parquet(*gone)
        rest = open_lines.join(dropped, "hash", "left_anti")
        rest.write.parquet(f"{folder}/rest-{number}")
        rest = spark.read.parquet(f"{folder}/rest-{number}")
        before, left = left, rest.count()
        # the earliest open line is settled in each round, unless a key stood for two different lines
        if left in (0, before):
            return dropped
        touched = keys.join(rest, "hash", "left_semi").select("key").distinct()
        live = keys.join(touched, "key", "left_semi").join(dropped, "hash", "left_anti")
        pairs = _earlier(live.join(places, "hash")).join(rest, "hash", "left_semi")
        number += 1


def _place() -> Column:
    return F.struct("doc_id", "row", "line")


def drop_repeated_lines(documents: DataFrame, folder: str, least_words: int = LEAST_WORDS, least_near: int = LEAST_NEAR) -> DataFrame:
    """All columns of ``documents``, the text without repeated lines, and ``n_dropped``.

    Lines are ordered by doc_id (null first), then by the hash of their text, then by
    number. A line goes if an earlier one that stays has the same words (lower case), or,
    from ``least_near`` words on, all but one. Lines of fewer than ``least_words`` words stay. Texts without repeated lines, null ones too, are left
    as they are; rows alike in id and text are one document. A column ``n_dropped`` is
    replaced. The new ``folder`` takes what is written on the way.
    """
    spark = documents.sparkSession
    _read(documents, least_words, least_near).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    lines.groupBy("hash").agg(F.min(_place()).alias("place"), F.max(_place()).alias("last")).write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")
    near = _near(documents, lines, firsts, folder, least_near).withColumn("near", F.lit(True))
    judged = firsts.join(near, "hash", "left").where("near or place < last").select("hash", "near", "place")
    dropped = (lines.select("doc_id", "row", "line", "hash").join(judged, "hash").where(F.col("near").isNotNull() | (_place() > F.col("place")))
               .groupBy("doc_id", "row").agg(F.collect_set("line").alias("drop"))
               .select(F.col("doc_id").alias("of"), F.col("row").alias("text_row"), "drop"))
    kept = documents.drop("n_dropped")
    columns, at = kept.columns, kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            drops = batch.column(len(columns)).to_pylist()
            texts = batch.column(at).to_pylist()
            for i, drop in enumerate(drops):
                if drop:
                    gone = set(drop)
                    texts[i] = "\n".join(line for k, line in enumerate(texts[i].split("\n")) if k not in gone)
            arrays = batch.columns[:len(columns)]
            arrays[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*arrays, pa.array([len(set(d or ())) for d in drops], pa.int64())], names=[*columns, "n_dropped"])

    joined = kept.join(dropped, kept["doc_id"].cast("long").eqNullSafe(dropped["of"]) & (F.xxhash64(kept["text"]) == dropped["text_row"]), "left")
    return (joined.select(*(kept[c] for c in columns), dropped["drop"].alias("lines to drop"))
            .mapInArrow(run, StructType([*kept.schema.fields, StructField("n_dropped", LongType())])))
