"""Small hand-computed cases of replays, the intake's tables and the per-file summary."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from segmentry.operators import ledger as LG
from segmentry.plans import operations as OPS

# All events, profiles and audiences here are made up for the test.
PROFILE, SUBSCRIPTION, CONNECTION = (f"{i}0000000-0000-4000-8000-000000000000" for i in "123")


def commands(spark, files):
    rows = [(r, "{}", f"profile_p:subscription_{r}", json.dumps({"type": "processing_files", "files": f})) for r, f in files.items()]
    rows.append((99, "{}", "x", '{"type": "invalid_token", "details": "expired"}'))
    frame = spark.createDataFrame(rows, "event_revision bigint, payload string, settings_id string, status string")
    return frame.withColumns({"created_at": F.current_timestamp(), "updated_at": F.current_timestamp()})


def queue(spark, rows):
    columns = "id bigint, payload string, enqueued_at timestamp, started_at timestamp, finished_at timestamp, outcome string, error string, batches_sent int"
    times = "2026-03-02 00:00:0"
    named = [(i, json.dumps(p), f"{times}{i}", f"{times}{i}", f"{times}{i}" if outcome else None, outcome, None, 0) for i, p, outcome in rows]
    text = spark.createDataFrame(named, columns.replace("timestamp", "string"))
    return text.select(*[F.to_timestamp(c).alias(c) if c.endswith("_at") else c for c in text.columns])


def test_replays_keep_the_first_snapshot_id(spark):
    ledger = commands(spark, {1: {"a": "failed", "b": "delivered"}, 2: {"c": "pending"}, 3: {"a": "failed"}})
    jobs = queue(spark, [(1, {"event_revision": 1, "file": "a", "snapshot_id": 7}, "failed"),
                         (2, {"type": "file", "event_revision": "1", "file": "a"}, "failed"),
                         (3, {"event_revision": 2, "file": "c", "snapshot_id": 8}, None)])
    requests = spark.createDataFrame([(1, None), (1, "a"), (2, "unknown"), (3, "a"), (99, None), (50, None)], "revision bigint, file string")
    assert sorted(map(tuple, LG.replay_jobs(ledger, jobs, requests).collect()), key=str) == [(1, "a", 7), (1, "b", None), (3, "a", None)]
    run = tempfile.mkdtemp(prefix="replay-test-") + "/run"
    OPS.replay_to_queue(ledger, jobs, OPS.replay_requests_for_failed(ledger), run)
    new = spark.read.parquet(f"{run}/queue_append").collect()
    assert {(json.loads(r.payload)["event_revision"], json.loads(r.payload)["file"], json.loads(r.payload).get("snapshot_id")) for r in new} == {
        (1, "a", 7), (3, "a", None)}
    assert min(r.id for r in new) > 3 and all(r.started_at is None for r in new)
