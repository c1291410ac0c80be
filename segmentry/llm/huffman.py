"""Token ids of a corpus in compact files: canonical Huffman codes in blocks.

The code lengths come from the id counts of the whole corpus, limited to 16 bits
by package-merge, so that one table of 65,536 entries decodes any code in one
look-up. The files are a folder in shared storage:

* ``ids``: the ids of each document as they come from the tokenizer;
* ``codes``: token id and code length; canonical order gives the codes back;
* ``blocks``: rows of ``part`` and ``block`` (their order is the corpus order),
  ``start`` (ids before the block within its part), ``doc_ids``,
  ``doc_tokens`` (ids of each document, end id included), ``checkpoints`` (bit
  offset of every 128th id) and ``bits``.

A block holds whole documents and decodes on its own; its stretches between
checkpoints are decoded side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.text import slices
from segmentry.llm.tokens import END_ID, encoder

LIMIT = 16
EVERY = 128
BLOCK_TOKENS = 1 << 17
BLOCKS = ("part int, block int, start long, doc_ids array<long>, doc_tokens array<long>, "
          "checkpoints binary, bits binary")


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Length of each symbol's code, none over ``limit``, by package-merge."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes of over {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, merged = [], leaves
    is_leaf = np.ones(n, bool)
    for _ in range(limit):
        levels.append(is_leaf)
        packages = merged[0:len(merged) - 1:2] + merged[1::2]
        both = np.concatenate((leaves, packages))
        by = np.argsort(both, kind="stable")
        merged, is_leaf = both[by], by < n
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """Canonical code: by length, then by token id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        spans = 1 << (LIMIT - self.lengths)
        firsts = np.cumsum(spans) - spans
        size = int(self.ids.max()) + 1 if len(ids) else 1
        self.code_of, self.length_of = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.code_of[self.ids] = firsts >> (LIMIT - self.lengths)
        self.length_of[self.ids] = self.lengths
        self.table = np.zeros(1 << LIMIT, np.int64)
        self.table[:spans.sum()] = np.repeat(self.ids << 5 | self.lengths, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Checkpoints (unsigned 64-bit bit offsets) and the bits."""
        offsets, kept, first, written = [], [], 0.0, 0
        for at in range(0, len(ids), 1 << 16):
            part = ids[at:at + (1 << 16)]
            length = self.length_of[part]
            ends = (written & 7) + np.cumsum(length)
            begins = ends - length
            offsets.append((written - (written & 7) + begins)[::EVERY])
            # a code touches three bytes at most; codes share no bit, so sums put them together
            byte, bits = begins >> 3, self.code_of[part] << (24 - (begins & 7) - length)
            size = int(ends[-1] + 7 >> 3)
            out = sum(np.bincount(byte + k, bits >> (16 - 8 * k) & 255, size)[:size] for k in range(3))
            out[0] += first
            written += int(ends[-1]) - (written & 7)
            whole = size if at + (1 << 16) >= len(ids) or not written & 7 else size - 1
            first = out[-1] if whole < size else 0.0
            kept.append(out[:whole].astype(np.uint8).tobytes())
        return np.concatenate(offsets or [np.zeros(0)]).astype("<u8").tobytes(), b"".join(kept)

    def decode(self, checkpoints: bytes, bits: bytes, count: int) -> np.ndarray:
        at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
        data = np.frombuffer(bits + b"\0\0\0", np.uint8).astype(np.int64)
        out = np.zeros((EVERY, len(at)), np.uint32)
        for k in range(EVERY):
            byte = np.minimum(at >> 3, len(data) - 3)  # the last stretch may end early
            seen = (data[byte] << 16 | data[byte + 1] << 8 | data[byte + 2]) >> (8 - (at & 7)) & 0xFFFF
            found = self.table[seen]
            out[k] = found >> 5
            at = at + (found & 31)
        return out.T.reshape(-1)[:count]


def id_type(tokenizer: str) -> np.dtype:
    """The smallest little-endian integer type for all ids of a tokenizer."""
    return np.dtype("<u2" if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


def write_ids(documents: DataFrame, tokenizer: str, kind: np.dtype, folder: str) -> None:
    """Write doc_id and ids (integers of ``kind``, end id included) of all texts to the new ``folder``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, starts = encoder(tokenizer).encode(batch.column("text"))
            places = pa.py_buffer((starts * kind.itemsize).astype(np.int64))
            texts = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, places, pa.py_buffer(ids.astype(kind).tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts.cast(pa.binary())], names=["doc_id", "ids"])

    documents.mapInArrow(run, "doc_id long, ids binary").write.option("compression", "zstd").parquet(folder)


def token_counts(ids: DataFrame, kind: np.dtype) -> DataFrame:
    """How often each token id occurs in all documents (id, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in slices(batches, "ids"):
            found = np.bincount(_flat(batch.column("ids"), kind)[0])
            size = max(len(total), len(found))
            total = np.pad(total, (0, size - len(total))) + np.pad(found, (0, size - len(found)))
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    return ids.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _flat(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column in a row, and where each document's start."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // kind.itemsize
    return np.frombuffer(b"".join(column.to_pylist()), kind), np.concatenate(([0], np.cumsum(sizes)))


def write_corpus(documents: DataFrame, tokenizer: str, folder: str) -> None:
    """Write the ids of all ``documents`` to the new ``folder``, ascending by doc_id.

    Texts are tokenized once, into the table ``ids`` of the folder; the counts and
    the coded blocks are made from it. Rows with equal doc_id follow each other by
    their ids, null doc_id comes first; a null text counts as empty and has its end
    id only. Other columns are ignored.
    """
    spark, kind = documents.sparkSession, id_type(tokenizer)
    write_ids(documents.selectExpr("cast(doc_id as long) as doc_id", "text"), tokenizer, kind, f"{folder}/ids")
    found = spark.read.parquet(f"{folder}/ids")
    # one row for each id of the vocabulary, whatever the size of the corpus
    counts = np.array([tuple(r) for r in token_counts(found, kind).collect()], np.int64).reshape(-1, 2)
    counts = counts[np.argsort(counts[:, 0])]
    lengths = code_lengths(counts[:, 1])
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(counts[:, 0], lengths, strict=True)],
                          "id long, length int").coalesce(1).write.parquet(f"{folder}/codes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, block, before = Code(counts[:, 0], lengths), TaskContext.get().partitionId(), 0, 0
        for batch in slices(batches, "ids"):
            ids, starts = _flat(batch.column("ids"), kind)
            names, first = batch.column("doc_id"), 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_TOKENS, side="right")) - 1)
                checkpoints, bits = code.encode(ids[starts[first]:starts[last]])
                row = {"part": part, "block": block, "start": before, "doc_ids": names.slice(first, last - first).to_pylist(),
                       "doc_tokens": np.diff(starts[first:last + 1]).tolist(), "checkpoints": checkpoints, "bits": bits}
                yield pa.RecordBatch.from_pylist([row], schema=_BLOCKS)
                before, block, first = before + int(starts[last] - starts[first]), block + 1, last

    ordered = found.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


_BLOCKS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                     ("doc_tokens", pa.list_(pa.int64())), ("checkpoints", pa.binary()), ("bits", pa.binary())])


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a written corpus: doc_id, start, n_tokens and the checksum of the ids.

    ``start`` counts the ids of all documents before, ``n_tokens`` includes the
    end id, ``ids_crc32`` is over the ids as little-endian 32-bit integers.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    codes = np.array([tuple(r) for r in spark.read.parquet(f"{folder}/codes").collect()], np.int64).reshape(-1, 2)
    # one number for each written part
    sizes = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(doc_tokens, 0L, (a, x) -> a + x)"))).collect()
    before, total = {}, 0
    for part, size in sorted(sizes):
        before[part], total = total, total + size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(codes[:, 0], codes[:, 1])
        for batch in batches:
            for row in batch.to_pylist():
                tokens = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(tokens)
                ids = code.decode(row["checkpoints"], row["bits"], int(ends[-1]))
                if (ids[ends - 1] != END_ID).any():
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), tokens.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(before[row["part"]] + row["start"] + ends - tokens),
                     pa.array(tokens), pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
