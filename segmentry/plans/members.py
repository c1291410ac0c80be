"""Member pipelines over the subscription delivery lines and snapshot rows.

These compose the sources and operators into the frames the delivery jobs
and reports share: kept lines, members, batched members and payloads.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators import batching as B
from segmentry.operators import identity as I
from segmentry.runs import Run
from segmentry.sources import jsonl
from segmentry.sources.parquet import read_snapshot_files

LINE_KEYS = ("revision", "file")
SNAPSHOT_KEYS = ("snapshot_id", "file")


def subscription_members(delivery_lines: DataFrame) -> DataFrame:
    """(revision, file, line_no, ten keys) for every kept line, legacy layout."""
    kept = jsonl.scan_lines(delivery_lines.select("revision", "file", "line_no", "line"))
    return I.normalize_members(kept, layout="legacy")


def _dealt_members(delivery_lines: DataFrame) -> DataFrame:
    lines = B.deal(delivery_lines.select(*LINE_KEYS, "line_no", "line"), LINE_KEYS, "line_no")
    return I.normalize_members(jsonl.scan_lines(lines), layout="legacy", lineage=(*LINE_KEYS, "line_no", B.BUCKET))


def subscription_batched(delivery_lines: DataFrame, size: int = B.BATCH_SIZE) -> DataFrame:
    return B.assign_batches(_dealt_members(delivery_lines), LINE_KEYS, "line_no", size)


def stored_subscription_batches(run: Run, delivery_lines: DataFrame) -> DataFrame:
    """:func:`subscription_batched` for jobs: lines are parsed once, into the step ``members``."""
    return _stored_batches(run, "members", lambda: _dealt_members(delivery_lines), LINE_KEYS, "line_no")


def stored_snapshot_batches(run: Run, snapshot_rows: DataFrame) -> DataFrame:
    """The batched members of snapshot rows, made once, into the step ``snapshot-members``."""
    def members() -> DataFrame:
        return I.normalize_struct_members(B.deal(snapshot_rows, SNAPSHOT_KEYS, "row_index"), (*SNAPSHOT_KEYS, "row_index", B.BUCKET))
    return _stored_batches(run, "snapshot-members", members, SNAPSHOT_KEYS, "row_index")


def _stored_batches(run: Run, name: str, members: Callable[[], DataFrame], keys: tuple[str, ...], order: str) -> DataFrame:
    placed = run.table(name, lambda: B.place_within(members(), keys, order))
    starts = run.table(f"{name}-starts", lambda: B.range_starts(placed, keys))
    return B.place_in_batches(placed, starts, keys)


def subscription_payloads(delivery_lines: DataFrame, size: int = B.BATCH_SIZE) -> DataFrame:
    """(revision, file, batch_no, n_members, schema, data) per upload batch."""
    return B.batch_payloads(subscription_batched(delivery_lines, size), LINE_KEYS, "line_no")


def snapshot_members(snapshot_rows: DataFrame) -> DataFrame:
    """(dataset_id, snapshot_id, file, row_index, ten keys), dataset layout."""
    return I.normalize_struct_members(snapshot_rows, ("dataset_id", "snapshot_id", "file", "row_index"))


def snapshot_payloads(snapshot_rows: DataFrame, size: int = B.BATCH_SIZE) -> DataFrame:
    """(snapshot_id, file, batch_no, n_members, schema, data) per upload batch."""
    batched = B.assign_batches(snapshot_members(snapshot_rows).drop("dataset_id"),
                               SNAPSHOT_KEYS, "row_index", size)
    return B.batch_payloads(batched, SNAPSHOT_KEYS, "row_index")


def file_member_counts(delivery_lines: DataFrame) -> DataFrame:
    """Per (revision, file) present: n_lines, n_dropped, n_members, n_empty_members."""
    parsed = jsonl.parse_lines(delivery_lines.select("revision", "file", "line_no", "line"))
    members = I.normalize_members(parsed, layout="legacy", lineage=("revision", "file", "parsed"))
    kept = F.col("parsed").isNotNull()
    return (members.groupBy(*LINE_KEYS).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~kept).alias("n_dropped"),
        F.count_if(kept).alias("n_members"),
        F.count_if(kept & I.members_all_null()).alias("n_empty_members")))


def snapshot_members_from_files(spark, paths, dataset_id: int | None = None, snapshot_id: int | None = None,
                                accept_dates: bool = False) -> DataFrame:
    """Members of snapshot Parquet files whose columns may differ in type.

    Each schema group is normalised on its own (a field of an unexpected type
    reads as missing), then the members are unioned.
    """
    frames = []
    for df in read_snapshot_files(spark, paths):
        df = df.withColumn("dataset_id", F.lit(dataset_id).cast("bigint")) \
            .withColumn("snapshot_id", F.lit(snapshot_id).cast("bigint"))
        frames.append(I.normalize_struct_members(
            df, ("dataset_id", "snapshot_id", "path", "file", "row_index"), accept_dates))
    return reduce(lambda a, b: a.unionByName(b), frames)
