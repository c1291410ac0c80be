"""Streams equal their batch forms, across a stop and restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from test_delivery import RecordingDestination, calls
from segmentry import queries as Q
from segmentry.operators import ledger as LG
from segmentry import runs
from segmentry.runs import Run
from segmentry.sources.tables import Tables
from segmentry.streaming import monitors as SM
from segmentry.streaming import worker as SW


def split_table(src, folder: str, parts: int) -> None:
    """Write a table as ``parts`` files, in row order, into ``folder``."""
    pdf = pd.read_parquet(src)
    size = -(-len(pdf) // parts)
    for i in range(parts):
        pdf.iloc[i * size:(i + 1) * size].to_parquet(f"{folder}/part-{i:03d}.parquet", index=False)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def _logs_in_two_steps(spark, data_root, scratch, start, result, batch_view):
    src = data_root / "sf0.01" / "log_lines.parquet"
    staged = f"{scratch}/logs"
    os.makedirs(staged)
    pdf = pd.read_parquet(src)
    half = len(pdf) // 2
    pdf.iloc[:half].to_parquet(f"{staged}/part-000.parquet", index=False)
    # First run sees half the rows, in two micro-batches.
    start(SM.read_log_stream(spark, staged, files_per_batch=1), f"{scratch}/out", f"{scratch}/ck")
    pdf.iloc[half:].to_parquet(f"{staged}/part-001.parquet", index=False)
    # The restart continues from the checkpoint with the rest.
    start(SM.read_log_stream(spark, staged, files_per_batch=1), f"{scratch}/out", f"{scratch}/ck")
    # A second restart with no new input changes nothing.
    start(SM.read_log_stream(spark, staged, files_per_batch=1), f"{scratch}/out", f"{scratch}/ck")
    got = result(spark, f"{scratch}/out")
    want = batch_view(spark, str(data_root / "sf0.01"))
    return got, want


def test_worker_stream_equals_intake(spark, data_root, scratch):
    tables_dir = str(data_root / "sf0.01")
    t = Tables(spark, tables_dir)
    staged = f"{scratch}/events"
    os.makedirs(staged)
    split_table(data_root / "sf0.01" / "delivery_events.parquet", staged, 3)
    tables = SW.WorkerTables(listings=t.file_listings, connections=t.connections, commands=t.commands,
                             settings=t.audience_settings, profiles=t.profiles, ad_accounts=t.ad_accounts)
    now = Q.ledger_time(spark, tables_dir)
    for _ in range(2):
        events = SW.read_event_stream(spark, staged, files_per_batch=1)
        SW.start_worker(events, tables, f"{scratch}/out", f"{scratch}/ck", now)
    got = SW.planned_jobs(spark, tables, f"{scratch}/out")
    want = Q.plan_file_jobs(spark, tables_dir).select("revision", "kind", "file", "snapshot_id", "occurrence") \
        .unionByName(Q.plan_backfill(spark, tables_dir).selectExpr(
            "revision", "'connection' AS kind", "file", "snapshot_id", "1 AS occurrence"))
    assert_same(got, want.toPandas())


def test_worker_settles_every_planned_file_once(spark, data_root, scratch):
    tables_dir = str(data_root / "sf0.001")
    t = Tables(spark, tables_dir)
    none = t.audience_settings.limit(0)
    # Made-up setting: every new connection asks for the earlier files of its dataset.
    connections = t.connections.withColumn("quick_settings", F.lit('{"historical_data_enabled": true}'))
    tables = SW.WorkerTables(listings=t.file_listings, connections=connections, commands=t.commands.limit(0),
                             settings=none, profiles=t.profiles, ad_accounts=t.ad_accounts,
                             delivery_lines=t.delivery_lines, snapshot_rows=t.snapshot_rows)
    destination = RecordingDestination(f"{scratch}/calls")
    handle = SW.micro_batch_handler(tables, f"{scratch}/out", "2026-04-01 00:00:00", destination=destination)
    middle = t.delivery_events.agg({"revision": "avg"}).first()[0]
    older, newer = (t.delivery_events.where(f"revision {sign} {middle}") for sign in ("<=", ">"))
    for batch_id, events in ((0, older), (0, older), (1, newer)):   # the first one runs again after a failure
        handle(events, batch_id)
    sent = calls(f"{scratch}/calls")
    assert sent and set(sent.values()) == {1}

    jobs = {(r.revision, r.file): r.kind for r in SW.planned_jobs(spark, tables, f"{scratch}/out").collect()}
    assert set(jobs.values()) == {"subscription", "snapshot", "connection"}
    commands, settings, queue = (SW.latest_version(spark, tables, f"{scratch}/out", name) for name in SW.KEYS)
    ledger = {(r.event_revision, r.file): r.status for r in LG.ledger_files(commands).collect()}
    assert set(ledger) == set(jobs)
    choices = {r.id: r.audience_id for r in settings.collect()}
    made = {f"made for {key.removeprefix('create ')}" for key in sent if key.startswith("create ")}
    assert made and made <= set(choices.values())
    keys = {r.event_revision: r.settings_id for r in commands.collect()}
    assert all(status == ("delivered" if choices.get(keys[revision]) else "failed") for (revision, _), status in ledger.items())
    assert queue.where("started_at is null").isEmpty() and queue.select("id").distinct().count() == queue.count() >= len(jobs)
    # a micro-batch writes what it changes, not the whole ledger
    second = Run(spark, f"{scratch}/out/version-1")
    assert second.read("commands").count() == second.read("merged").count() < commands.count()
    assert [(p.name, p.value) for p in second.read("metrics").collect()] == [("QueueSize", 0.0)]


def test_queue_worker_settles_each_job_once(spark, data_root, scratch):
    """One micro-batch, and four with a restart and repeated jobs, end alike."""
    t = Tables(spark, str(data_root / "sf0.001"))
    tables = SW.WorkerTables(listings=None, ad_accounts=None, connections=t.connections, commands=t.commands, settings=t.audience_settings,
                             profiles=t.profiles, delivery_lines=t.delivery_lines, snapshot_rows=t.snapshot_rows)
    whole, parts = (f"{scratch}/{name}" for name in ("whole", "parts"))
    for folder, n in ((whole, 1), (parts, 2)):
        os.makedirs(f"{folder}/jobs")
        split_table(data_root / "sf0.001" / "queue_jobs.parquet", f"{folder}/jobs", n)

    def start(folder):
        jobs = SW.read_queue_stream(spark, f"{folder}/jobs", files_per_batch=1)
        SW.start_queue_worker(jobs, tables, f"{folder}/out", f"{folder}/ck", RecordingDestination(f"{folder}/calls"), faults=t.destination_errors)
        return sorted(map(str, SW.settled_jobs(spark, tables, f"{folder}/out").collect()))

    expected = start(whole)
    start(parts)
    shutil.copy(f"{parts}/jobs/part-000.parquet", f"{parts}/jobs/part-002.parquet")  # all of them again
    assert start(parts) == expected and len(expected) == t.queue_jobs.count()
    assert calls(f"{parts}/calls") == calls(f"{whole}/calls") and set(calls(f"{whole}/calls").values()) == {1}
    status = [{(r.event_revision, r.file): r.status for r in LG.ledger_files(SW.latest_version(spark, tables, f"{f}/out", "commands")).collect()}
              for f in (whole, parts)]
    assert status[0].keys() == status[1].keys() and "delivered" in status[0].values()


def test_changes_are_merged_now_and_then(spark, scratch, monkeypatch):
    monkeypatch.setattr(runs, "MERGE_EVERY", 3)
    schema = "id long, text string"
    changes = runs.Changes(Run(spark, scratch), "notes", "id", spark.createDataFrame([(0, "first"), (1, "first")], schema))
    expected = {0: "first", 1: "first"}
    for version in range(7):
        assert dict(map(tuple, changes.before(version).collect())) == expected
        changes.write(version, spark.createDataFrame([(version + 10, "new"), (1, f"version {version}")], schema))
        expected |= {version + 10: "new", 1: f"version {version}"}
    assert changes.versions() == 7 and Run(spark, f"{scratch}/version-6").finished("whole-notes")


def test_backlog_monitor_equals_batch_also_for_late_jobs(spark, data_root, scratch):
    jobs = pd.read_parquet(data_root / "sf0.01" / "queue_jobs.parquet").sample(frac=1, random_state=2)
    os.makedirs(f"{scratch}/jobs")
    for part in range(3):  # shuffled rows: jobs arrive long after they were enqueued
        jobs.iloc[part::3].to_parquet(f"{scratch}/jobs/part-{part}.parquet", index=False)
        if part:
            SM.start_backlog_monitor(SM.read_queue_stream(spark, f"{scratch}/jobs", files_per_batch=1), f"{scratch}/out", f"{scratch}/ck")
    want = Q.backlog_alerts(spark, str(data_root / "sf0.01"))
    assert_same(SM.backlog_alert_result(spark, f"{scratch}/out"), want.toPandas())


def test_backlog_monitor_goes_on_without_jobs(spark, scratch):
    # Made-up queue: one job that waits, then nothing but the clock.
    handle = SM.backlog_batch_handler(f"{scratch}/out")
    rows = [("2026-03-02 00:00:00", None), (None, "2026-03-02 01:00:00"), (None, "2026-03-02 01:10:00")]
    for version, (enqueued, now) in enumerate(rows):
        batch = spark.createDataFrame([(enqueued, None, now)], "enqueued_at string, started_at string, now string")
        handle(batch.select(*[F.to_timestamp(c).alias(c) for c in batch.columns]), version)
    alerts = SM.backlog_alert_result(spark, f"{scratch}/out").orderBy("ts").collect()
    assert [(str(r.ts)[11:16], r.not_changing, r.out_of_control) for r in alerts] == [(t, True, True) for t in ("01:00", "01:05", "01:10")]
