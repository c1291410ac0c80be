"""Merkle proofs against a plain tree of the same rows."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from segmentry.llm.merkle import fold, leaf, manifest
from segmentry.session import new_run_dir


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for every node its siblings on the way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            path.append(nodes[i ^ 1] if i ^ 1 < len(nodes) else "")
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def check(spark, rows, levels):
    table = spark.createDataFrame(rows, "tree string, id long, text string, size long, proof int, `a.b` string")
    leaves = table.withColumn("leaf", leaf(F.col("id"), F.col("tree"), F.col("text"), F.col("size")))
    found = manifest(leaves.withColumnRenamed("proof", "others"), new_run_dir(spark, "merkle"), levels)
    got = found.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == len(rows)

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    trees = {}
    for tree, i, text, size, *_ in rows:
        trees.setdefault(tree, []).append((i is not None, i or 0, digest(*map(field, (i, tree, text, size)))))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    below = {t: plain_tree([d for *_, d in sorted(trees[t])]) for t in names}
    root, above = plain_tree([below[t][0] for t in names])
    expected = []
    for t, over in zip(names, above, strict=True):
        expected += [(str(t), d, below[t][0], root, tuple(path + over)) for (*_, d), path in zip(sorted(trees[t]), below[t][1], strict=True)]
    assert sorted(expected) == sorted((str(r.tree), r.leaf, r.subroot, r.root, tuple(s.digest for s in r.proof)) for r in got)
    assert all(r.folded == r.root for r in got)
    assert sorted(str(r[5]) for r in rows) == sorted(str(r["a.b"]) for r in got)


def test_trees_of_all_sizes(spark):
    sizes = {"a": 1, "b": 2, "c": 3, "é": 7, "Z": 8, "": 9, None: 33, "hot": 150}
    rows = [(t, i * 3, f"text {i}", i, 1, "x") for t, n in sizes.items() for i in range(n)]
    check(spark, rows, 2)
    check(spark, rows, 10)


def test_odd_rows(spark):
    check(spark, [("a", None, None, None, None, None), ("a", None, "", 0, 2, "y"), ("a", 5, "same", 1, 2, ""), ("a", 5, "same", 1, 2, ""),
                  ("a", 5, "other", 1, 2, ""), (None, -4, "é😀" * 50_000, 1, 0, "")], 1)
    check(spark, [("one", 1, "leaf", 1, 1, "")], 10)


def test_changed_row_leads_elsewhere(spark):
    table = spark.range(100).select(F.lit("t").alias("tree"), "id", leaf(F.col("id")).alias("leaf"), leaf(F.col("id") + 1).alias("changed"))
    found = manifest(table, new_run_dir(spark, "merkle"))
    assert found.where(fold(F.col("changed"), F.col("proof")) == F.col("root")).count() == 0


def test_empty_table(spark):
    empty = spark.createDataFrame([], "tree string, id long, leaf string")
    assert manifest(empty, new_run_dir(spark, "merkle")).count() == 0
