"""Nearest codes and benchmark leaks against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from segmentry.llm.decontaminate import BlockIndex, find_leaks
from segmentry.llm.hamming import MultiIndex, codes, nearest


def test_index_finds_the_nearest_codes():
    draw = np.random.default_rng(2)
    for n in (1, 5, 300, 5000):
        table = draw.integers(0, 2**63, n).astype(np.uint64)
        table[n // 2:] = table[0] ^ (np.uint64(1) << draw.integers(0, 64, n - n // 2).astype(np.uint64))
        index = MultiIndex(table)
        for code in [*table[:8], *draw.integers(0, 2**63, 8).astype(np.uint64)]:
            distance = np.bitwise_count(table ^ code).astype(int)
            row, far = index.search(code, 10)
            best = np.lexsort((np.arange(n), distance))[:10]
            assert row.tolist() == best.tolist() and far.tolist() == distance[best].tolist()


def test_nearest_matches_brute_force(spark):
    draw = np.random.default_rng(6)
    rows = [(i, draw.standard_normal(20).tolist(), "clash") for i in range(400)]
    rows += [(i, rows[7][1], "") for i in range(400, 460)] + [(5, rows[5][1], ""), (None, rows[0][1], ""), (900, None, ""),
                                                              (901, [float("nan")] * 20, ""), (902, [], ""), (903, [1.0, 2.0], "")]
    table = codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(5)).cache()
    held = {r.vec_id: r.code for r in table.collect()}
    assert set(held) == {*range(460), 902, 903}
    got = {}
    for r in nearest(table, table.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.vec_id))
    mask = 2**64 - 1
    assert got == {q: sorted(((held[q] ^ c) & mask).bit_count() * 1_000_000 + i for i, c in held.items() if i != q)[:7]
                   and [divmod(x, 1_000_000) for x in
                        sorted(((held[q] ^ c) & mask).bit_count() * 1_000_000 + i for i, c in held.items() if i != q)[:7]]
                   for q in held if q % 20 == 0}
    assert nearest(table.limit(0), table, 7).count() == 0 and nearest(table, table.limit(0), 7).count() == 0


def test_leaks(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    text = lambda n: [word() for _ in range(n)]
    items = {i: text(n) for i, n in enumerate((12, 15, 23, 40, 59, 200, 5, 3))}
    edited = items[5][:100] + ["changed"] + items[5][101:]
    documents = [
        (0, " ".join(text(90) + items[0] + text(30)), []), (0, " ".join(text(9)), []), (1, " ".join(items[3]).upper(), []),
        (2, " ".join(text(70_000) + items[4] + ["\n"] + text(40) + items[1]), []), (3, " ".join(text(300) + edited), []),
        (4, None, []), (5, "", []), (6, " ".join(items[2][:11] + text(30)), []), (None, " ".join(items[2][1:] + text(3)), []),
        (7, " ".join(items[6]), []), (8, " ".join(["x", *items[7], "y"]), []), (10, " ".join(items[7]), []), (9, " ".join(items[1] * 3), []),
    ]
    benchmark = [(i, " ".join(t), "") for i, t in items.items()] + [(None, "a b", ""), (50, None, ""), (51, " ", ""), (0, " ".join(items[0]), "")]
    frame = spark.createDataFrame(documents, "doc_id long, text string, leaks array<int>").repartition(3)
    found = find_leaks(frame, spark.createDataFrame(benchmark, "item_id long, text string, leaks string"))
    got = {(r.doc_id, x.item_id) for r in found.collect() for x in r.leaks}
    assert got == {(0, 0), (1, 3), (2, 4), (2, 1), (3, 5), (None, 2), (7, 6), (9, 1), (10, 7)}
    assert found.count() == len(documents)
    place = next(x for r in found.where("doc_id = 2").collect() for x in r.leaks if x.item_id == 4)
    assert (place.start, place.n_words, round(place.similarity, 6)) == (70_000, 59, 1.0)
    assert find_leaks(frame, spark.createDataFrame([], "item_id long, text string")).where("size(leaks) > 0").count() == 0
    assert find_leaks(frame.limit(0), spark.createDataFrame(benchmark, "item_id long, text string, x string")).count() == 0


def test_near_fingerprints_are_all_found():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 2**63, 500).astype(np.uint64)
    prints[250:] = prints[:250] ^ (np.uint64(1) << draw.integers(0, 64, 250).astype(np.uint64)) ^ (np.uint64(1) << draw.integers(0, 64, 250).astype(np.uint64))
    place, found = BlockIndex(prints).near(prints[:300])
    apart = np.bitwise_count(prints[:300, None] ^ prints)
    assert set(zip(place.tolist(), found.tolist(), strict=True)) == set(zip(*map(np.ndarray.tolist, np.nonzero(apart <= 3)), strict=True))


def test_items_with_repeated_parts_are_found(spark):
    draw = random.Random(3)
    text = lambda n: ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]
    items = [(text(25) * 9)[:size] for size in (60, 175, 225)] + [text(100) + text(50) * 3]
    documents = [(i, " ".join(text(40) + item + text(40))) for i, item in enumerate(items)]
    found = find_leaks(spark.createDataFrame(documents, "doc_id long, text string"),
                       spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, x.item_id) for r in found.collect() for x in r.leaks if x.item_id == r.doc_id} == {(i, i) for i in range(4)}


@pytest.mark.parametrize("size", [50, 59, 90, 200, 300])
def test_edited_copies_are_found(spark, size):
    draw = random.Random(size)
    text = lambda n: ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]
    runs = lambda words: {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    items, documents, expected = [text(size) for _ in range(60)], [], set()
    for i, item in enumerate(items):
        copy, kind, at = list(item), i % 4, draw.randrange(5, size - size // 6 - 5)
        if kind == 0:  # a run of words replaced
            n = draw.randrange(1, size // 9)
            copy[at:at + n] = text(n)
        elif kind == 1:  # words added
            copy[at:at] = text(draw.randrange(1, size // 6))
        elif kind == 2:  # words left out
            del copy[at:at + draw.randrange(1, size // 6)]
        else:  # single words changed in several places
            for k in draw.sample(range(size), max(1, size // 45)):
                copy[k] = "changed"
        if len(runs(copy) & runs(item)) >= 0.8 * len(runs(copy) | runs(item)):
            expected.add((i, i))
        documents.append((i, " ".join(text(draw.randrange(200)) + copy + text(draw.randrange(200)))))
    assert len(expected) > 20
    found = find_leaks(spark.createDataFrame(documents, "doc_id long, text string"),
                       spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    leaks = [(r.doc_id, r.text.split(), x) for r in found.collect() for x in r.leaks]
    assert expected <= {(doc, x.item_id) for doc, _, x in leaks}
    for _, words, x in leaks:
        passage, item = runs(words[x.start:x.start + x.n_words]), runs(items[x.item_id])
        assert abs(len(passage & item) / len(passage | item) - x.similarity) < 1e-6 and x.similarity >= 0.8


def test_weights_do_not_depend_on_blocks(spark, monkeypatch):
    draw = random.Random(4)
    text = lambda n: ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]
    common = text(30)  # in all items
    items = [common + text(40) for _ in range(40)]
    documents = spark.createDataFrame([(i, " ".join(text(20) + t[:66 - i % 9] + text(20))) for i, t in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = lambda: sorted((r.doc_id, x.item_id, x.similarity) for r in find_leaks(documents, benchmark).collect() for x in r.leaks)
    whole = found()
    monkeypatch.setattr("segmentry.llm.decontaminate.ITEM_BLOCK", 15)
    assert whole and found() == whole
