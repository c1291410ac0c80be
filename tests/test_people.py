"""People and shared keys of audiences against plain versions."""

from __future__ import annotations

import random
import tempfile
from itertools import combinations
from segmentry.operators import people as PE
from segmentry.runs import Run

SCHEMA = "audience_id string, email string, maid string, n bigint"


def plain_people(rows):
    """Merge the keys of each member into what they touch so far."""
    found = {}
    for audience, email, maid, n in rows:
        total, unkeyed, persons = found.get(audience, (0, 0, []))
        keys = {(kind, v) for kind, v in (("email", email), ("maid", maid)) if v is not None}
        if keys:
            near = [p for p in persons if p & keys]
            persons = [p for p in persons if not p & keys] + [keys.union(*near)]
        found[audience] = total + n, unkeyed + (0 if keys else n), persons
    return {(a, t, u, len(p), max(map(len, p), default=0)) for a, (t, u, p) in found.items()}


def plain_overlap(rows):
    held = {}
    for audience, email, maid, _ in rows:
        held.setdefault(audience, (set(), set()))
        for own, value in zip(held[audience], (email, maid), strict=True):
            own.update({value} - {None})
    shared = {(a, b, *(len(x & y) for x, y in zip(held[a], held[b], strict=True))) for a, b in combinations(sorted(held, key=str.encode), 2)}
    return {s for s in shared if s[2] or s[3]}


def test_people_and_overlap(spark):
    draw = random.Random(7)
    value = lambda n: draw.choice([None, "same", *(f"v{draw.randrange(n)}" for _ in range(6))])
    rows = [(draw.choice(["a", "b", "é", "Z"]), value(90), value(90), draw.randrange(1, 4)) for _ in range(300)]
    rows += [("chain", f"e{i // 2}", f"m{(i + 1) // 2}", 1) for i in range(100)] + [("none", None, None, 5)]
    keys = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in PE.audience_people(Run(spark, tempfile.mkdtemp(prefix="people-test-")), keys).collect()} == plain_people(rows)
    assert {tuple(r) for r in PE.audience_overlap(keys).collect()} == plain_overlap(rows)
