"""Plan shape checks: the heavy paths stay in the JVM and never funnel data."""

from __future__ import annotations

from segmentry import queries as Q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_member_windows_are_partitioned(spark, data_root):
    plan = Q.assign_batches(spark, str(data_root / "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    # Every window over member rows is partitioned by the file keys and a line-number range.
    for line in plan.splitlines():
        if "row_number()" in line:
            assert "revision" in line and "file" in line and "_bucket" in line


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_text(Q.backlog_by_connection(spark, str(data_root / "sf0.01")))
    assert "ReadSchema: struct<id:" not in plan  # queue scan skips unused columns
    assert "outcome" not in plan.split("ReadSchema")[1].split("\n")[0]
