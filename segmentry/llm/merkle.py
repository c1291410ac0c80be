"""A Merkle manifest of a dataset: one digest that stands for all rows, and a proof for each row.

Rows are the leaves of one tree for each value of a column, such as a language, in the
order of their ids. Two neighbours are hashed into their parent, level by level, up to
the tree's root; the last node of an odd level is hashed alone. The trees' roots are in turn
the leaves of one top tree, whose root stands for the whole dataset.

Only every LEVELS-th level is stored. A proof needs the nodes between, so each aligned
subtree of 2**LEVELS stored nodes computes its inner nodes again, gives every stored node
its siblings, and forgets them. No task holds more than such a subtree, however large
a tree is, and no stored level but the leaves takes much room.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LEVELS = 10
PROOF = "array<struct<digest: string, left: boolean>>"


def leaf(*columns: Column) -> Column:
    """The digest of a row: SHA-256 of its values in this order, in small hex digits.

    A value counts as its length in UTF-8 bytes, a colon and its text, and null as a dash,
    so that no two different rows have the same input.
    """
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(start: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, start, lambda node, by: F.sha2(
        F.when(by["left"], F.concat(by["digest"], node)).otherwise(F.concat(node, by["digest"])), 256))


def _levels(nodes: list[str], count: int) -> list[list[str]]:
    """The given nodes and ``count`` levels above them."""
    found = [nodes]
    for _ in range(count):
        below = found[-1]
        found.append([sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return found


def _height(size: int, levels: int) -> int:
    """How many levels to add to ``size`` nodes of a tree: up to its root, or ``levels``."""
    return min((size - 1).bit_length(), levels)


def _numbered(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add ``place``, from 0 in each tree, and the tree's ``size``.

    Rows are sorted into ranges first; each range is numbered on its own and starts
    where those before it end, so that one tree may hold most rows.
    """
    spark = nodes.sparkSession
    ranges = nodes.repartitionByRange("tree", *[F.col(c).asc_nulls_first() for c in order])
    ranges.withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")
    before = Window.partitionBy("tree").orderBy("part")
    counts = (ranges.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"))
              .select("tree", "part", (F.sum("rows").over(before) - F.col("rows")).alias("first"),
                      F.sum("rows").over(Window.partitionBy("tree")).alias("size")))
    within = Window.partitionBy("tree", "part").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (ranges.withColumn("within", F.row_number().over(within) - 1)
            .join(counts.withColumnRenamed("tree", "its_tree").withColumnRenamed("part", "its_part"),
                  F.col("tree").eqNullSafe(F.col("its_tree")) & (F.col("part") == F.col("its_part")))
            .withColumn("place", F.col("first") + F.col("within"))
            .drop("its_tree", "its_part", "part", "within", "first"))


def _above(nodes: DataFrame, levels: int) -> DataFrame:
    """The stored level above ``nodes`` (tree, place, size, node)."""

    def run(block: pa.Table) -> pa.Table:
        size = block.column("size")[0].as_py()
        height = _height(size, levels)
        top = _levels(block.sort_by("place").column("node").to_pylist(), height)[-1]
        return pa.table({"tree": block.column("tree")[:1], "place": [block.column("place")[0].as_py() >> levels],
                         "size": [-(-size >> height)], "node": top})

    return (nodes.select("tree", "place", "size", "node").groupBy("tree", F.shiftright("place", levels).alias("block"))
            .applyInArrow(run, "tree string, place long, size long, node string"))


def _with_proofs(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their proofs and roots, from those of the stored level above them."""
    kept = [f for f in nodes.schema.fields if f.name != "size"]
    columns = [f.name for f in kept]

    def run(block: pa.Table, over: pa.Table) -> pa.Table:
        rows = block.num_rows
        height = _height(block.column("size")[0].as_py(), levels) if rows else 0
        block = block.sort_by("place")
        inner = _levels(block.column("node").to_pylist(), height)[:height]
        upper = over.column("proof").combine_chunks().flatten()
        digests = pa.array([d for level in inner for d in level] + ["", *upper.field("digest").to_pylist()], pa.string())
        lefts = np.array([*upper.field("left").to_pylist()], bool)
        own, first = np.arange(rows), 0
        taken, left = np.empty((rows, height + len(lefts)), np.int64), np.zeros((rows, height + len(lefts)), bool)
        none = sum(map(len, inner))
        for k, level in enumerate(inner):
            beside = (own >> k) ^ 1
            taken[:, k] = np.where(beside < len(level), beside + first, none)
            left[:, k] = (own >> k) & 1
            first += len(level)
        taken[:, height:] = none + 1 + np.arange(len(lefts))
        left[:, height:] = lefts
        steps = pa.StructArray.from_arrays([digests.take(pa.array(taken.ravel())), pa.array(left.ravel())], names=["digest", "left"])
        proofs = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * taken.shape[1], pa.int32()), steps)
        found = block.select(columns).append_column("proof", proofs)
        for name in ("subroot", "root"):
            found = found.append_column(name, pa.repeat(over.column(name)[0], rows))
        return found

    schema = StructType([*kept, *[above.schema[name] for name in ("proof", "subroot", "root")]])
    left = nodes.withColumn("block", F.shiftright("place", levels)).groupBy("tree", "block")
    right = above.select("tree", F.col("place").alias("block"), "proof", "subroot", "root").groupBy("tree", "block")
    return left.cogroup(right).applyInArrow(run, schema)


def _grown(leaves: DataFrame, folder: str, levels: int) -> list[DataFrame]:
    """Numbered leaves and the stored levels above them, the last of which has one node for each tree."""
    spark = leaves.sparkSession
    leaves.write.parquet(f"{folder}/level-0")
    stored = [spark.read.parquet(f"{folder}/level-0")]
    while len(stored) == 1 or not stored[-1].where("size > 1").isEmpty():
        _above(stored[-1], levels).write.parquet(f"{folder}/level-{len(stored) * levels}")
        stored.append(spark.read.parquet(f"{folder}/level-{len(stored) * levels}"))
    return stored


def _proven(stored: list[DataFrame], top: DataFrame, folder: str, levels: int) -> DataFrame:
    """The lowest stored level with proofs that go on from those of the highest, ``top``."""
    for number in range(len(stored) - 2, -1, -1):
        top = _with_proofs(stored[number], top, levels)
        if number:  # the leaves' proofs are many times the leaves, so they aren't stored
            top.write.parquet(f"{folder}/proofs-{number * levels}")
            top = stored[0].sparkSession.read.parquet(f"{folder}/proofs-{number * levels}")
    return top


def manifest(leaves: DataFrame, folder: str, levels: int = LEVELS) -> DataFrame:
    """The proof of every row, for ``leaves`` with columns tree, id, leaf and any others.

    Returns all columns and ``subroot`` (the root of the row's tree), ``root`` (of all
    trees) and ``proof``: the siblings on the way from the leaf to the root, each with its
    digest and whether it stands on the left; a node hashed alone has an empty digest there.
    :func:`fold` leads from a leaf and its proof to the root. The new ``folder`` keeps the
    stored levels: ``rows/level-0``, ``rows/level-10`` and so on, and ``trees`` for the top tree.

    Trees are in the order of their names, and null is a tree of its own and comes first.
    Within a tree, rows without id come first, and rows of one id are in the order of their
    leaves. Repeated rows are leaves of their own. An empty table gives no rows.
    """
    spark = leaves.sparkSession
    others = [c for c in leaves.columns if c not in ("tree", "id", "leaf")]
    packed = leaves.select(F.col("tree").cast("string").alias("tree"), "id", F.col("leaf").alias("node"),
                           F.struct(*[f"`{c}`" for c in others], F.lit(0).alias("end of row")).alias("others"))
    stored = _grown(_numbered(packed, ["id", "node"], f"{folder}/rows"), f"{folder}/rows", levels)
    # the roots of all trees are the leaves of the top tree
    roots = stored[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "node")
    trees = _grown(_numbered(roots, ["id"], f"{folder}/trees"), f"{folder}/trees", levels)
    top = trees[-1].select("tree", "place", F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    _proven(trees, top, f"{folder}/trees", levels).write.parquet(f"{folder}/trees/proofs-0")
    tops = spark.read.parquet(f"{folder}/trees/proofs-0").select(
        F.col("id").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("node").alias("subroot"), "root")
    return _proven(stored, tops, f"{folder}/rows", levels).select(
        "tree", "id", F.col("node").alias("leaf"), *[F.col("others")[c].alias(c) for c in others], "subroot", "root", "proof")
