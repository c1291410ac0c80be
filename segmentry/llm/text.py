"""Arrow and numpy helpers for text columns inside Python tasks.

Words are the runs of characters other than ASCII white space. A slice of
texts is split once into a vocabulary and one code per word, so that the costly
work (hashing, tokenizing) is done once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 12 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in each.

    A row is never cut; a text longer than the limit comes alone.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """Words of several texts: text ``i`` has ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split_words(texts: pa.Array, lower: str = "") -> Words:
    """Split texts at ASCII white space; null counts as empty.

    ``lower`` is "ascii" (A-Z only), "full" (all letters) or "" (as written).
    """
    texts = pc.fill_null(texts, "")
    if lower == "ascii":
        texts = pc.ascii_lower(texts)
    parts = pc.ascii_split_whitespace(texts)
    lengths = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    encoded = parts.flatten().dictionary_encode()
    codes, vocabulary = encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary
    starts = np.concatenate(([0], np.cumsum(lengths)))
    if lower == "full":
        lowered = pc.utf8_lower(vocabulary).dictionary_encode()
        codes, vocabulary = lowered.indices.to_numpy(zero_copy_only=False)[codes], lowered.dictionary
    blank = pc.index(vocabulary, pa.scalar("", vocabulary.type)).as_py() if len(vocabulary) else -1
    if blank >= 0:
        kept = codes != blank
        starts = np.concatenate(([0], np.cumsum(kept)))[starts]
        codes = codes[kept]
        codes = codes - (codes > blank)
        vocabulary = pa.concat_arrays([vocabulary[:blank], vocabulary[blank + 1:]])
    return Words(codes.astype(np.int64), starts.astype(np.int64), vocabulary)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(vocabulary):
        return np.zeros(0, np.uint64)
    words, digest = vocabulary.cast(pa.binary()), xxhash.xxh3_64_intdigest
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].tolist()
    data = (words.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    return np.fromiter((digest(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of splitmix64)."""
    z = values.astype(np.uint64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs start.

    A text of fewer words (but at least one) has one shingle of all its words.
    """
    lengths = np.diff(words.starts)
    if not len(words.codes):
        return np.zeros(0, np.uint64), np.zeros(len(lengths) + 1, np.int64)
    hashed = word_hashes(words.vocabulary)[words.codes]
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    starts = np.concatenate(([0], np.cumsum(counts))).astype(np.int64)
    first = np.repeat(words.starts[:-1] - starts[:-1], counts) + np.arange(starts[-1])
    ends = np.repeat(words.starts[1:], counts)
    out = np.zeros(starts[-1], np.uint64)
    for k in range(size):
        at = first + k
        inside = at < ends
        term = np.where(inside, hashed[np.minimum(at, len(hashed) - 1)], np.uint64(0x9E3779B97F4A7C15))
        out = mix(out * np.uint64(0x100000001B3) + term)
    return out, starts
