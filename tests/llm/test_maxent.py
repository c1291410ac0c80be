"""The language model: exact counts, a true distribution, and held-out accuracy."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa

from segmentry.llm.maxent import UNITS, Choices, Model, Tokens, held_out, score, train
from segmentry.session import new_run_dir


def _scored(spark, documents):
    folder = new_run_dir(spark, "model")
    model = train(documents.where(~held_out()), f"{folder}/counts")
    return model, score(documents, model, spark.read.parquet(f"{folder}/counts"), f"{folder}/scores").collect()


def _tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_base_scores_match_plain_counts_and_the_model_beats_them(spark, data_root, monkeypatch):
    monkeypatch.setattr("segmentry.llm.maxent.KNOWN", 40_000)  # so that rare words are joined here, too
    documents = spark.read.parquet(str(data_root / "sf0.01/documents.parquet")).select("doc_id", "text")
    texts = {r.doc_id: r.text for r in documents.collect()}
    counts = Counter(t for i, text in texts.items() if zlib.crc32(str(i).encode()) % 10 for t in _tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    model, rows = _scored(spark, documents)
    assert len(rows) == len(texts)
    for r in rows:
        words = _tokens(texts[r.doc_id])
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert abs(r.base_score - base) < 1e-6 * abs(base)
    held = [r for r in rows if r.held_out]
    tokens = sum(r.n_tokens for r in held)
    print("base", sum(r.base_score for r in held) / tokens, "model", sum(r.score for r in held) / tokens)
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * tokens


def test_probabilities_sum_to_one(spark):
    documents = spark.createDataFrame([(i, f"the cat sat on mat{i % 7} . die katze sass") for i in range(60)], "doc_id long, text string")
    model, _ = _scored(spark, documents)
    known = model.known
    context = Tokens.of(pa.array(["the cat"]))
    unit = known.look_up(context.words, context.tails)[1][context.codes]
    every = np.arange(len(known.mass))
    texts = np.column_stack([np.tile(unit[:2], (len(every), 1)), every])
    chance = 10 ** model.log_chances(texts.ravel(), np.arange(len(every) + 1) * 3)[2::3]
    assert abs(chance.sum() - 1) < 1e-5
    # within a group of rare words: all of its words and one unseen
    assert np.isclose((known.mass[UNITS:] + 0.1 * known.spread[UNITS:] + 0.1) / (known.mass + 0.1 * (known.spread + 1))[UNITS:], 1).all()


def test_words_of_one_class_depend_on_the_words_before(spark):
    rows = [(i, "red apple . blue plum . " * 20 if i % 2 else "blue plum . red apple . " * 20) for i in range(200)]
    model, _ = _scored(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    # all units in one class: what is left to learn is the choice within it
    one = Model.new(model.known, Choices.of(model.known.mass + 0.1, np.zeros(len(model.known.mass), np.int64)))
    found = Tokens.of(pa.array(["red apple . blue plum", "red plum . blue apple"]))
    unit = one.known.look_up(found.words, found.tails)[1][found.codes]
    seen = Model.new(one.known, one.ways)
    text = Tokens.of(pa.array([text for _, text in rows]))
    for _ in range(20):
        one.learn(one.known.look_up(text.words, text.tails)[1][text.codes], text.starts, seen)
    for trained in (model, one):
        chance = trained.log_chances(unit, found.starts)
        assert chance[1] > chance[7] + 0.5 and chance[4] > chance[10] + 0.5


def test_odd_rows(spark):
    rows = [(None, "A b", 1), (1, None, 1), (1, None, 1), (2, "", 1), (3, "word " * 90_000, 1), (4, "É é K", 1)]
    _, got = _scored(spark, spark.createDataFrame(rows, "doc_id long, text string, score int"))
    assert sorted(r.n_tokens for r in got) == [1, 1, 1, 3, 4, 90_001] and all(np.isfinite(r.score) for r in got)
    _, got = _scored(spark, spark.createDataFrame([], "doc_id long, text string"))
    assert not got
