"""Token ids, packing and the compact token files against plain versions."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from segmentry.llm.huffman import Code, code_lengths, read_corpus, write_corpus
from segmentry.llm.packing import best_fit, pack
from segmentry.llm.tokens import WordEncoder
from segmentry.session import new_run_dir

# Texts made up for the test: odd white space, marks, accents and control characters.
ODD = [None, "", " ", "the cat.", "It's  the\tCAT's, don't\r\n", "über Straße, ÉTÉ. İstanbul", "a\x1cb c d",
       "x" * 3000, "word " * 6000, "12 34.5 ,.,. <|endoftext|> the<|endoftext|>", "été ́x", "日本語 text ΟΔΟΣ ÅÅ Straßenbahn, İ, ǅ ª Éèç.", "the cat."]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain(tokenizer):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer)
    return lambda text: np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4")


def test_words_give_the_ids_of_whole_texts(tokenizer, plain):
    ids, starts = WordEncoder(tokenizer).encode(pa.array(ODD))
    for i, text in enumerate(ODD):
        assert ids[starts[i]:starts[i + 1]].tolist() == plain(text).tolist(), text


def _frame(spark):
    rows = [(i if i != 3 else None, t, "clash", 0) for i, t in enumerate(ODD)] + [(12, "the cat.", "clash", 0)]
    random.Random(1).shuffle(rows)
    return rows, spark.createDataFrame(rows, "doc_id long, text string, start string, part int").repartition(3)


def test_pieces_cover_every_id_once(spark, tokenizer, plain):
    rows, frame = _frame(spark)
    pieces = pack(frame, tokenizer).collect()
    texts = {i: plain(t) for i, t, *_ in rows}
    seen = {}
    for p in pieces:
        ids = texts[p.doc_id]
        assert p.doc_tokens == len(ids) and 0 < p.length <= 2048
        assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
        seen[p.doc_id] = seen.get(p.doc_id, 0) + p.length
    assert seen == {i: len(ids) * (2 if i == 12 else 1) for i, ids in texts.items()}
    by = {}
    for p in pieces:
        by.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in by.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_best_fit_takes_the_tightest_window():
    draw = np.random.default_rng(5)
    for _ in range(30):
        lengths, capacity = draw.integers(1, 65, 80), 64
        window, offset, opened = best_fit(lengths, capacity)
        rooms, expected = [], {}
        for i in np.argsort(-lengths, kind="stable"):
            fits = [(room, w) for w, room in enumerate(rooms) if room >= lengths[i]]
            room = min(fits)[0] if fits else capacity
            assert capacity - offset[i] == room
            expected[i] = room
            if not fits:
                rooms.append(capacity)
            rooms[window[i]] -= lengths[i]
        assert opened == len(rooms) and min(rooms) >= 0


def test_code_is_optimal_and_limited():
    draw = np.random.default_rng(3)
    for n in (1, 2, 3, 50, 3000):
        counts = (draw.pareto(0.4, n) * 10).astype(np.int64).clip(1, 10**12)
        lengths = code_lengths(counts)
        assert lengths.max() <= 16 and (0.5**lengths).sum() <= 1
        code = Code(np.arange(n) * 7, lengths)
        ids = draw.integers(0, n, 70_000) * 7
        assert (code.decode(*code.encode(ids), len(ids)) == ids).all()
    assert code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]
    assert code_lengths(np.array([1, 1, 2, 4]), 2).tolist() == [2, 2, 2, 2]


def test_files_give_the_ids_back_in_order(spark, tokenizer, plain):
    rows, frame = _frame(spark)
    folder = new_run_dir(spark, "corpus")
    write_corpus(frame, tokenizer, folder)
    found = sorted(read_corpus(spark, folder).collect(), key=lambda r: r.start)
    expected, at = [], 0
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = plain(text)
        expected.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert [tuple(r) for r in found] == expected


def test_empty_table(spark, tokenizer):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(empty, tokenizer).count() == 0
    folder = new_run_dir(spark, "corpus")
    write_corpus(empty, tokenizer, folder)
    assert read_corpus(spark, folder).count() == 0
