"""Readers for the service's tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentry.session import ensure_conf

TABLES = (
    "delivery_lines", "snapshot_rows", "delivery_events", "file_listings", "connections",
    "profiles", "profile_directory", "ad_accounts", "audience_settings", "commands",
    "queue_jobs", "log_lines", "delivery_tails", "destination_errors",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A file-stream path for a table.

    A file source watches a folder; a table kept as one Parquet file is
    matched with a one-file glob instead, which the source also accepts.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    ensure_conf(spark)
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, d).queue_jobs``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
