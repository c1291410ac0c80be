"""JSON Lines sources: subscription delivery files.

A line is kept when it is exactly one JSON value (see
:func:`segmentry.functions.json.parse_strict`); blank, cut-off, single-quoted
or junk-trailed lines are dropped and counted. Any valid value is kept, even a
bare number, ``null`` or ``[]``: it becomes an all-null member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentry.functions.json import with_parsed
from segmentry.runs import Run
from segmentry.session import ensure_conf

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add variant column ``parsed`` (null when the line is not one JSON value)."""
    ensure_conf(lines.sparkSession)
    return with_parsed(lines, line_col, "parsed")


def scan_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep only the lines that are one JSON value, with their parsed value.

    The parse runs once per line: rows are produced by exploding a one-element
    array that is null for a bad line, so the optimizer cannot copy the parse
    into a separate filter.
    """
    ensure_conf(lines.sparkSession)
    keep = [F.col(c) for c in lines.columns]
    parsed = with_parsed(lines, line_col, "_parsed")
    return parsed.select(*keep, F.explode(F.when(F.col("_parsed").isNotNull(), F.array("_parsed"))).alias("parsed"))


def scan_jsonl(lines: DataFrame) -> DataFrame:
    """(revision, file, line_no, record): the kept lines, text unchanged."""
    return (scan_lines(lines)
            .select("revision", "file", "line_no", F.col("line").alias("record")))


def read_jsonl_files(spark: SparkSession, paths: list[str] | str, index_dir: str) -> DataFrame:
    """Read raw JSON Lines files as (path, file, line_no, line), keeping file order.

    The text is read with an explicit one-column schema (no inference). Each
    split of a file is read in order by one task; ``line_no`` numbers the lines 1, 2, ... in
    each ``path``, so files of the same name in different folders stay apart. How many
    lines lie before each split is counted once and kept in ``index_dir``; reading the same files with
    the same index again counts nothing. No file is handled by a single task.
    """
    ensure_conf(spark)
    raw = (spark.read.schema(LINE_SCHEMA).text(paths)
           .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
                   F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")))

    def before() -> DataFrame:
        earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
        counts = raw.groupBy("path", "split").agg(F.count(F.lit(1)).alias("lines"))
        return counts.select("path", "split", "lines", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))

    index = Run(spark, index_dir).table("lines-before-splits", before)
    split = Window.partitionBy("path", "split")
    numbered = (raw.withColumns({"within": F.row_number().over(split.orderBy("row")), "found": F.count(F.lit(1)).over(split)})
                .join(index, ["path", "split"], "left"))
    # splits depend on the session's settings and on the files that are read together
    fits = F.assert_true(F.coalesce(F.col("found") == F.col("lines"), F.lit(False)), F.lit("the index is of other files or splits: use a new index_dir"))
    return numbered.where(fits.isNull()).select(
        "path", F.regexp_extract("path", r"([^/]+)$", 1).alias("file"), (F.col("before") + F.col("within")).cast("bigint").alias("line_no"), "line")
