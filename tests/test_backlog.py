"""Queue percentiles within their rank tolerance, and small queue cases."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest

from segmentry import queries as Q
from segmentry.operators import backlog as BL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wait_percentiles_within_rank_tolerance(spark, data_root, scale):
    tables = data_root / scale
    jobs = pd.read_parquet(tables / "queue_jobs.parquet")
    jobs = jobs[jobs["started_at"].notna()]
    waits = defaultdict(list)
    for enq, start in zip(jobs["enqueued_at"], jobs["started_at"]):
        day = enq.tz_convert("UTC").date()
        waits[day].append((start - enq).total_seconds())
    got = {r.day: r for r in Q.job_wait_percentiles(spark, str(tables)).collect()}
    assert set(got) == set(waits)
    for day, values in waits.items():
        values.sort()
        n = len(values)
        assert got[day].n_started == n
        for q, value in [(0.5, got[day].p50_s), (0.9, got[day].p90_s), (0.99, got[day].p99_s)]:
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-6]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(0.01 * n, 1)


def _jobs(spark, rows):
    # Made-up queue rows: (id, payload, enqueued, started).
    return spark.createDataFrame(
        [(i, p, pd.Timestamp(e, tz="UTC").to_pydatetime(),
          pd.Timestamp(s, tz="UTC").to_pydatetime() if s else None, None, None, None, None)
         for i, p, e, s in rows],
        "id bigint, payload string, enqueued_at timestamp, started_at timestamp, finished_at timestamp, "
        "outcome string, error string, batches_sent int")


def test_empty_queue_counts_zero(spark):
    empty = _jobs(spark, [])
    assert BL.backlog_total(empty, "2026-03-02 00:00:00").collect()[0].n_queued == 0


def test_series_counts_queued_jobs_per_grid_point(spark):
    jobs = _jobs(spark, [
        (1, '{"event_revision": 1, "file": "a"}', "2026-03-02 00:01:00", "2026-03-02 00:12:00"),
        (2, '{"event_revision": "1", "file": "b"}', "2026-03-02 00:05:00", None),
        (3, '{"event_revision": 2, "file": "c"}', "2026-03-02 00:10:00", "2026-03-02 00:10:00"),
    ])
    got = [(r.ts.strftime("%H:%M"), r.size) for r in BL.backlog_series(jobs).orderBy("ts").collect()]
    assert got == [("00:00", 0), ("00:05", 2), ("00:10", 2)]
    assert [r.revision for r in BL.parse_jobs(jobs).orderBy("id").collect()] == [1, 1, 2]
