"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from segmentry.llm.components import components
from segmentry.llm.jaccard import near_duplicates
from segmentry.session import new_run_dir


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (7, 3)]
    random.Random(1).shuffle(links)
    got = components(spark.createDataFrame(links, "a long, b long"), new_run_dir(spark, "graph")).collect()
    assert {r.node: r.label for r in got} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def _corpus():
    draw = random.Random(3)
    text = lambda n: [f"w{draw.randrange(4000)}" for _ in range(n)]
    shared, rows = text(60), []
    for size in (2, 3, 9, 40):  # groups of near copies
        base = text(150)
        for k in range(size):
            own = list(base)
            for _ in range(draw.randrange(5)):
                own[draw.randrange(150)] = "changed"
            rows.append(" ".join(own))
        rows += [rows[-1]] * size  # and exact ones
    chain = text(120)
    for k in range(6):  # each like the next, the ends are not alike
        rows.append(" ".join(chain[6 * k:6 * k + 80]))
    rows += [" ".join(text(40) + shared + text(40)) for _ in range(45)]  # a passage in many texts
    rows += [" ".join(text(n)) for n in (1, 2, 4, 5, 6, 30_000)] + ["a b c", "A  b\nc", "a b", "", None, " \n"]
    draw.shuffle(rows)
    return [(i, t, "clash", 5) for i, t in enumerate(rows)] + [(0, rows[1], "", 5), (None, rows[2], "", 5)]


@pytest.mark.parametrize("block", [1_000, 7])
def test_classes_and_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("segmentry.llm.jaccard.BLOCK", block)
    rows = _corpus()
    held = []
    for _, text, *_ in rows:
        words = (text or "").lower().split()
        held.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))})
    n = len(rows)
    near = [[i != j and len(held[i] & held[j]) >= 0.8 * len(held[i] | held[j]) for j in range(n)] for i in range(n)]
    label = list(range(n))
    while (better := [min([label[i], *(label[j] for j in range(n) if near[i][j])]) for i in range(n)]) != label:
        label = better
    names = {}
    for i, (doc, *_) in enumerate(rows):
        names.setdefault(label[i], []).append(doc)
    least = {k: min((d for d in v if d is not None), default=None) for k, v in names.items()}
    expected = sorted(str((doc, least[label[i]], sum(near[i]))) for i, (doc, *_) in enumerate(rows))
    frame = spark.createDataFrame(rows, "doc_id long, text string, copy string, row long").repartition(5)
    got = near_duplicates(frame, new_run_dir(spark, "near")).collect()
    assert sorted(str((r.doc_id, r.class_id, r.n_links)) for r in got) == expected


@pytest.mark.parametrize("small", [1_000, 150])
def test_pairs_among_texts_with_a_common_passage(spark, monkeypatch, small):
    monkeypatch.setattr("segmentry.llm.jaccard.SMALL", small)
    draw = random.Random(6)
    text = lambda n: [f"w{draw.randrange(100_000)}" for _ in range(n)]
    shared, rows = text(60), []
    for i in range(3_000):
        own = text(40)
        rows.append((i, " ".join(shared + own)))
        if i < 300:  # a run of six words differs: similarity 0.81
            rows.append((10_000 + i, " ".join(shared + own[:15] + text(6) + own[21:])))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in near_duplicates(frame, new_run_dir(spark, "near")).collect()}
    assert all(got[i] == i for i in range(3_000))
    assert sum(got[10_000 + i] != i for i in range(300)) <= 1


def test_large_group_of_near_copies(spark):
    draw = random.Random(8)
    base, rows = [f"w{i}" for i in range(150)], []
    for i in range(2_500):  # one word of each differs
        own = list(base)
        own[draw.randrange(150)] = f"own{i}"
        rows.append((i, " ".join(own)))
    far = [*base[:14], *(f"far{i}" for i in range(9)), *base[23:]]  # near some of the others only
    rows.append((5_000, " ".join(far)))
    held = {i: {tuple(words[k:k + 5]) for k in range(146)} for i, words in ((i, text.split()) for i, text in rows)}
    like_far = [i for i in held if i != 5_000 and len(held[i] & held[5_000]) >= 0.8 * len(held[i] | held[5_000])]
    assert 0 < len(like_far) < 1_000
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), new_run_dir(spark, "near")).collect()}
    assert got == {i: (0, 2_499 + (i in like_far)) for i in range(2_500)} | {5_000: (0, len(like_far))}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string"), new_run_dir(spark, "near")).count() == 0
