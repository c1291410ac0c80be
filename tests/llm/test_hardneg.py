"""Hard negatives against a plain search with exact integers."""

from __future__ import annotations

import math
import random

import numpy as np

from segmentry.llm.hardneg import exact_products, mine
from segmentry.session import new_run_dir

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def plain(rows, anchors, k=5):
    whole = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v, _ in rows
             if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, a in [r for r in whole if anchors(r[0])]:
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, y) for i, y, v in whole)
        for top, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:k]:
            fits = [s for s in scored if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top][:k]
            out += [(anchor, positive, n, i, -top, -s) for n, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def check(spark, rows, parts=5):
    table = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    found = mine(table, table.where("vec_id % 10 = 0"), new_run_dir(spark, "negatives"))
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_products_are_exact():
    draw = np.random.default_rng(3)
    for width, top in ((1, 9), (64, 200), (1_500, 30_000), (3, 9_000_000)):
        a, b = (draw.integers(-top, top, (n, width)) for n in (7, 11))
        assert (exact_products(a, b) == a @ b.T).all()
    assert exact_products(np.zeros((2, 0), int), np.zeros((3, 0), int)).tolist() == [[0] * 3] * 2


def test_equals_plain_search(spark):
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = [(i, draw.choice([c, c, (c + 1) % 4]), [x + draw.gauss(0, 0.4) for x in centres[c]], "clash")
            for i, c in enumerate(draw.choices(range(4), k=600))]
    check(spark, rows)


def test_odd_rows(spark):
    same = [(i, i % 3, [0.5, 0.25], None) for i in range(200)]  # nothing but ties
    check(spark, same)
    nan, inf = float("nan"), float("inf")
    odd = [(1, 0, None, ""), (2, 0, [None, 1.0], ""), (3, 1, [nan, 1.0], ""), (4, 1, [1.0, -inf], ""), (None, 1, [1.0, 1.0], ""),
           (10, None, [1.0, 1.0], ""), (20, 1, [1.0, 1.0], ""), (21, 1, [1.0, 1.0], ""), (21, 1, [1.0, 1.0], ""), (22, 0, [0.9, 1.0], ""),
           (22, 0, [0.9, 1.0], ""), (30, 2, [-1.0, -1.0], ""), (31, 2, [1.0, 0.0], ""), (32, 0, [1.0], ""), (40, 5, [], "")]
    check(spark, odd)
    check(spark, [], 1)
