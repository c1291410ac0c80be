"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node of each node's component (node, label), for ``links`` (a, b).

    In each round a node takes the smallest label next to it, then the label that
    this label has by now, so that long chains shrink by half. Every round is written
    to the new ``folder``, which cuts the lineage. Nodes without links have no row.
    """
    spark = links.sparkSession
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b")
    both.groupBy("a", "b").agg(F.lit(1).alias("one")).drop("one").write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")).write.parquet(f"{folder}/round-0")
    number = 0
    while True:
        labels = spark.read.parquet(f"{folder}/round-{number}")
        beside = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("beside"))
        over = labels.select(F.col("node").alias("label"), F.col("label").alias("over"))
        number += 1
        (labels.join(beside, "node").join(over, "label")
         .select("node", F.least("label", "beside", "over").alias("label"),
                 (F.least("label", "beside", "over") < F.col("label")).alias("changed"))
         .write.parquet(f"{folder}/round-{number}"))
        labels = spark.read.parquet(f"{folder}/round-{number}")
        if labels.where("changed").isEmpty():
            return labels.select("node", "label")
