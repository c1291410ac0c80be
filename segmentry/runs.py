"""Runs that go on where they stopped.

A run is a folder with one table for each finished step. Starting the same run
again reads the tables that are there and works only on what is missing. A step
that was stopped half-way leaves an unfinished attempt, which nobody reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(root)) if fs.exists(root) else []


def _exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


class Run:
    """The steps of one run, kept as tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def finished(self, name: str) -> str | None:
        """Where the table of a finished step lies, if it is there."""
        for attempt in _folders(self.spark, f"{self.folder}/{name}"):
            if _exists(self.spark, f"{self.folder}/{name}/{attempt}/_SUCCESS"):
                return f"{self.folder}/{name}/{attempt}"
        return None

    def table(self, name: str, build: Callable[[], DataFrame], by: str | None = None) -> DataFrame:
        """The table of the step ``name``; it is built and written only if no earlier start has done so.

        With ``by`` the table has one folder for each value of that text column.
        """
        self.store(name, build, by)
        return self.read(name, by)

    def store(self, name: str, build: Callable[[], DataFrame], by: str | None = None) -> None:
        """Like :meth:`table`, for a step that isn't read again; to read a table lists all of its folders."""
        if self.finished(name) is None:
            made = build()
            writer = made.write.partitionBy(by) if by else made.write
            writer.parquet(f"{self.folder}/{name}/attempt-{uuid.uuid4().hex[:12]}")

    def read(self, name: str, by: str | None = None) -> DataFrame:
        """The table of a step that must be finished."""
        path = self.finished(name)
        if path is None:
            raise FileNotFoundError(f"{self.folder} has no finished step {name}")
        found = self.spark.read.parquet(path)
        if by:  # folder names that look like numbers are text all the same
            fields = [StructField(by, StringType()) if f.name == by else f for f in found.schema]
            found = self.spark.read.schema(StructType(fields)).parquet(path)
        return found

    def within(self, name: str) -> Run:
        """A run inside this one, for a part with steps of its own."""
        return Run(self.spark, f"{self.folder}/{name}")


MERGE_EVERY = 50


class Changes:
    """A table with a unique key, kept as the rows that each version has changed.

    A version costs what it changes, not what the table holds. Every MERGE_EVERY
    versions the changes are merged into a whole table, from which reading goes on.
    """

    def __init__(self, run: Run, name: str, key: str, first: DataFrame):
        self.run, self.name, self.key, self.first = run, name, key, first

    def _merged(self, start: int, version: int) -> DataFrame:
        """The table before ``version``, from the whole one before ``start``."""
        base = self.run.within(f"version-{start}").read(f"whole-{self.name}") if start else self.first
        paths = [self.run.within(f"version-{v}").finished(self.name) for v in range(start, version)]
        paths = [p for p in paths if p]
        if not paths:
            return base
        latest = (self.run.spark.read.parquet(*paths).groupBy(self.key)
                  .agg(F.max_by(F.struct(*[c for c in base.columns if c != self.key]), "version").alias("row"))
                  .select(self.key, "row.*"))
        return base.join(latest, self.key, "left_anti").unionByName(latest)

    def before(self, version: int) -> DataFrame:
        """The table as the versions before this one have left it."""
        return self._merged(version - version % MERGE_EVERY, version)

    def write(self, version: int, rows: DataFrame) -> DataFrame:
        """Store new and changed rows, whole; returns them."""
        found = self.run.within(f"version-{version}").table(self.name, lambda: rows.withColumn("version", F.lit(version)))
        following = version + 1
        if following % MERGE_EVERY == 0:
            self.run.within(f"version-{following}").table(
                f"whole-{self.name}", lambda: self._merged(following - MERGE_EVERY, following))
        return found.drop("version")

    def versions(self) -> int:
        """How many versions there are."""
        numbers = [int(n.removeprefix("version-")) for n in _folders(self.run.spark, self.run.folder) if n.startswith("version-")]
        written = [n for n in numbers if self.run.within(f"version-{n}").finished(self.name)]
        return max(written, default=-1) + 1
