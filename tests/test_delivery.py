"""Delivery through a destination: ledger outcomes, retries, and resume."""

from __future__ import annotations

import json
import os
import tempfile
import time
import uuid

import brute
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from segmentry.operators import ledger as LG
from segmentry.plans import operations as OPS


class RecordingDestination:
    """Records every call as a file; fails as told.

    ``fatal`` holds (revision, file, batch_no) of batches answered with a fatal
    error; ``flaky`` keys answer with a retryable error on the first call of
    each task and succeed after.
    """

    def __init__(self, root: str, fatal=(), flaky=()):
        self.root = root
        self.fatal = {f"{r}::{f}-{b}" for r, f, b in fatal}
        self.flaky = {f"{r}::{f}-{b}" for r, f, b in flaky}
        self.seen: set[str] = set()

    def send(self, audience_id: str, payload: str, key: str = "") -> str | None:
        os.makedirs(self.root, exist_ok=True)
        with open(os.path.join(self.root, f"{key}.{uuid.uuid4().hex}"), "w") as fh:
            fh.write(audience_id)
        # Made-up destination error replies for the test.
        if key in self.fatal:
            return json.dumps({"error": {"code": 100, "message": "Invalid parameter"}})
        if key in self.flaky and key not in self.seen:
            self.seen.add(key)
            return json.dumps({"error": {"code": 17, "message": "User request limit reached"}})
        return None

    def create_audience(self, ad_account: str, name: str, description: str, key: str) -> str:
        self.send(name, "", f"create {key}")
        return f"made for {key}"


def calls(root: str) -> dict[str, int]:
    out: dict[str, int] = {}
    for name in os.listdir(root) if os.path.isdir(root) else []:
        key = name.rsplit(".", 1)[0]
        out[key] = out.get(key, 0) + 1
    return out


def inputs(spark):
    # Made-up delivery: revision 1 has a file of 25,000 members and one of 3;
    # revision 2 has one file but no stored audience setting.
    lines = ([(1, "big.jsonl", i, '{"data": {"hl7_gender": {"gender": "male"}}}') for i in range(1, 25001)]
             + [(1, "small.jsonl", i, '{"data": {"iso_3166_1_country": "US"}}') for i in range(1, 4)]
             + [(2, "other.jsonl", 1, "{}"), (1, "junk.jsonl", 1, "not a record")])
    lines_df = spark.createDataFrame(lines, "revision bigint, file string, line_no bigint, line string")
    status = lambda files: json.dumps({"type": "processing_files", "files": {f: "pending" for f in files}})
    now = "2026-03-02 00:00:00"
    commands = spark.createDataFrame(
        [(1, "{}", "profile_p:subscription_s1", status(["big.jsonl", "small.jsonl", "unlisted.jsonl", "junk.jsonl"]), now, now),
         (2, "{}", "profile_p:subscription_s2", status(["other.jsonl"]), now, now)],
        "event_revision bigint, payload string, settings_id string, status string, created_at string, "
        "updated_at string").withColumn("created_at", F.col("created_at").cast("timestamp")) \
        .withColumn("updated_at", F.col("updated_at").cast("timestamp"))
    settings = spark.createDataFrame([("profile_p:subscription_s1", "aud1", now, now)],
                                     "id string, audience_id string, created_at string, updated_at string") \
        .withColumn("created_at", F.col("created_at").cast("timestamp")) \
        .withColumn("updated_at", F.col("updated_at").cast("timestamp"))
    return lines_df, commands, settings


def ledger(run):
    return {(r.event_revision, r.file): r.status for r in LG.ledger_files(run.read("commands")).collect()}


def states(run):
    return {(r.revision, r.file, r.batch_no): (r.state, r.sends, r.error_class) for r in run.read("batches").collect()}


class CrashingDestination(RecordingDestination):
    """Ends the task that sends a certain batch, as a lost executor does."""

    def send(self, audience_id: str, payload: str, key: str = "") -> str | None:
        if key == "1::big.jsonl-2":
            os._exit(1)
        return super().send(audience_id, payload, key)


class SilentDestination:
    """Never answers."""

    def send(self, audience_id: str, payload: str, key: str = "") -> str | None:
        time.sleep(60)
        return None


def test_upserts_are_idempotent(spark):
    _, commands, settings = inputs(spark)
    now = "2026-03-03 00:00:00"
    changes = spark.createDataFrame([(2, "other", "{}", {"other.jsonl": "pending"}), (3, "profile_q:subscription_s3", "{3}", {})],
                                    "event_revision bigint, settings_id string, payload string, files map<string,string>")
    once = LG.merge_commands(commands, changes, now)
    assert once.columns == commands.columns
    assert sorted(map(str, once.collect())) == sorted(map(str, LG.merge_commands(once, changes, now).collect()))
    rows = {r.event_revision: r for r in once.collect()}
    assert set(rows) == {1, 2, 3} and rows[2].settings_id == "profile_p:subscription_s2" and rows[3].payload == "{3}"
    assert str(rows[2].created_at) < str(rows[2].updated_at) == str(rows[3].created_at)
    s_changes = spark.createDataFrame([("profile_p:subscription_s1", "aud9", 1), ("new", "aud2", 5)],
                                      "id string, audience_id string, first_revision bigint")
    s1 = LG.upsert_settings(settings, s_changes, now)
    s2 = LG.upsert_settings(s1, s_changes, now)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    kept = {r.id: r for r in s1.collect()}
    assert kept["profile_p:subscription_s1"].audience_id == "aud9"
    assert str(kept["profile_p:subscription_s1"].created_at).startswith("2026-03-02")


class BusyDestination:
    """Refuses every batch with a retryable error, or none."""

    def __init__(self, busy: bool):
        self.busy = busy

    def send(self, audience_id: str, payload: str, key: str = "") -> str | None:
        # Made-up destination error reply for the test.
        return json.dumps({"error": {"code": 17, "message": "User request limit reached"}}) if self.busy else None


def test_retries_take_the_same_rounds_at_every_file_size(spark):
    lines, commands, settings = inputs(spark)
    event = json.dumps({"payload_type": "PerformDelivery", "payload": {"profileId": "p", "subscriptionId": "s1"}})
    error = BusyDestination(True).send("", "")
    jobs = spark.createDataFrame(
        [(i, json.dumps({"event_revision": 1, "file": f}), "2026-03-02", "2026-03-02", "2026-03-02", "failed", error, 0)
         for i, f in enumerate(["big.jsonl", "small.jsonl"])],
        "id bigint, payload string, enqueued_at string, started_at string, finished_at string, outcome string, error string, batches_sent int")
    for name in ("enqueued_at", "started_at", "finished_at"):
        jobs = jobs.withColumn(name, F.to_timestamp(name))
    connections = spark.createDataFrame([], "connection_id string, profile_id string, dataset_id bigint, quick_settings string")
    snapshots = spark.createDataFrame([], "dataset_id bigint, snapshot_id bigint, file string, row_index bigint, email string")
    profiles = spark.createDataFrame([("p",)], "id string")
    for busy, rounds, outcome in ((True, 5, "failed"), (False, 1, "delivered")):
        found = OPS.retry_until_settled(jobs, commands.withColumn("payload", F.lit(event)), connections, settings, profiles,
                                        lines, snapshots, BusyDestination(busy))
        assert {(r.file, r.rounds, r.outcome) for r in found.collect()} == {
            ("big.jsonl", rounds, outcome), ("small.jsonl", rounds, outcome)}


def test_metric_points_are_numbered_over_all_ranges(spark):
    # Made-up queue: one waiting job for each of 2,500 subscriptions.
    ids = spark.range(2500)
    event = F.to_json(F.struct(F.lit("PerformDelivery").alias("payload_type"),
                               F.struct(F.sha1(F.col("id").cast("string")).alias("subscriptionId")).alias("payload")))
    commands = ids.select(F.col("id").alias("event_revision"), event.alias("payload"), F.lit("{}").alias("status"))
    jobs = LG.queue_rows(ids.select(F.col("id").alias("revision"), F.lit("a").alias("file"),
                                    F.lit(None).cast("bigint").alias("snapshot_id")))
    points = OPS.export_metrics(jobs, commands, F.current_timestamp(), "test").collect()
    ordered = sorted(points, key=lambda p: (p.name, p.dimension_value or ""))
    assert len(points) == 2501
    assert [p.chunk_no for p in ordered] == [i // 1000 for i in range(2501)]
