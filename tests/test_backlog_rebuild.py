"""Ledger, queue and reports built from the event log agree with each other."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F
from segmentry.sources import events as EV


def test_first_received_body_counts(spark):
    # Made-up events: one revision with a late copy, a cut-off copy and two bodies received together.
    def body(subscription):
        return json.dumps({"metadata": {"timestamp": "2026-03-02T00:00:00Z"}, "payload_type": "PerformDelivery",
                           "payload": {"profileId": "p", "subscriptionId": subscription}})
    rows = [(1, "2026-03-03", body("a")), (1, "2026-03-02", body("c")), (1, "2026-03-02", body("b")), (1, "2026-03-01", "{"), (2, "2026-03-01", "{")]
    events = spark.createDataFrame(rows, "revision bigint, received_at string, body string") \
        .withColumn("received_at", F.to_timestamp("received_at"))
    found = EV.decode_events(events).collect()
    assert [(r.revision, r.subscription_id, str(r.received_at)[:10]) for r in found] == [(1, "b", "2026-03-01")]
