"""Repeated lines against a comparison of each line with all earlier ones."""

from __future__ import annotations

import random

import numpy as np

from segmentry.llm.linedup import drop_repeated_lines, variants, within_one
from segmentry.session import new_run_dir


def _near(a: list, b: list) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_near_lines_share_a_variant():
    draw = random.Random(2)
    for _ in range(3000):
        a = [draw.randrange(3) for _ in range(draw.randrange(1, 7))]
        b = [draw.randrange(3) for _ in range(draw.randrange(1, 7))]
        x, y = np.array(a, np.uint64), np.array(b, np.uint64)
        assert within_one(x, y) == _near(a, b), (a, b)
        if _near(a, b):
            assert set(variants(x).tolist()) & set(variants(y).tolist())


def _row(spark, texts):
    return [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").selectExpr("xxhash64(t)").collect()]


def test_matches_a_plain_scan(spark):
    draw = random.Random(5)
    line = lambda n: [f"w{draw.randrange(900)}" for _ in range(n)]
    known = [line(n) for n in (1, 2, 3, 9, 10, 11, 14, 30, 30, 60)]

    def changed(words):
        words, at = list(words), draw.randrange(len(words))
        kind = draw.randrange(5)
        if kind == 0:
            del words[at]
        elif kind == 1:
            words.insert(at, "new")
        elif kind == 2:
            words[at] = f"x{draw.randrange(3)}"
        elif kind == 3 and len(words) > 4:
            words[1], words[3] = "two", "changes"
        return words

    texts = ["\n".join(" ".join(draw.choice(known) and changed(draw.choice(known)) if draw.random() < 0.7 else line(draw.randrange(1, 40)))
                       for _ in range(draw.randrange(1, 9))) for _ in range(60)]
    texts += [None, "", "\n\n", texts[3], texts[3].upper(), "a b\r\na  b\n", "\n".join(["same line here"] * 3_000)]
    rows = [(i if i != 7 else None, t, "clash", i) for i, t in enumerate(texts)]
    order = _row(spark, texts)
    expected, earlier = {}, []
    for (i, text, *_), _ in sorted(zip(rows, order, strict=True), key=lambda r: (r[0][0] is not None, r[0][0] or 0, r[1])):
        kept = []
        for raw in (text or "").split("\n"):
            words = raw.lower().split()
            gone = len(words) >= 2 and any(w == words or min(len(w), len(words)) >= 10 and _near(w, words) for w in earlier)
            if not gone and len(words) >= 2:
                earlier.append(words)
            if not gone:
                kept.append(raw)
        expected[i] = None if text is None else "\n".join(kept)
    frame = spark.createDataFrame(rows, "doc_id long, text string, drop string, row long").repartition(4)
    got = drop_repeated_lines(frame, new_run_dir(spark, "lines"))
    assert got.columns == ["doc_id", "text", "drop", "row", "n_dropped"]
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_a_dropped_line_has_a_near_one_that_stays(spark):
    words = [f"w{i}" for i in range(12)]
    chain = [" ".join([f"x{i}" for i in range(n)] + words[n:]) for n in range(12)]  # each is one word from the one before
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(chain)], "doc_id long, text string")
    kept = [r.text for r in drop_repeated_lines(frame, new_run_dir(spark, "lines")).orderBy("doc_id").collect()]
    assert [bool(t) for t in kept] == [True, False] * 6


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string"), new_run_dir(spark, "lines")).count() == 0
