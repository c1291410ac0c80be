"""The delivery event log: decode, route by kind, and quarantine the rest.

Each event body is ``{"metadata":{"revision","timestamp"},"payload_type",
"payload"}``. Three kinds are known:

* ``PerformDelivery`` (kind ``subscription``): camelCase payload with
  ``profileId``, ``subscriptionId``, ``transactionBatchId`` and optional
  ``quickSettings``;
* ``snapshot-appended`` (kind ``snapshot``): ``connection_id``,
  ``snapshot_id`` and ``dataset_id``;
* ``connection-created`` (kind ``connection``): ``connection_id``.

Events may be redelivered (same revision, later receipt); decoding keeps one
row per revision with its earliest receipt time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions import json as J
from segmentry.functions.keys import instant_to_utc_ntz
from segmentry.session import ensure_conf

# payload_type text of each event kind.
EVENT_KINDS = {
    "PerformDelivery": "subscription",
    "snapshot-appended": "snapshot",
    "connection-created": "connection",
}

_UUID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def lower_uuid(text: Column) -> Column:
    """Lower-case a UUID-shaped id; other text is left as it is."""
    return F.when(text.rlike(_UUID), F.lower(text)).otherwise(text)


def _classified(events: DataFrame) -> DataFrame:
    ensure_conf(events.sparkSession)
    v = F.col("_v")
    parsed = J.with_parsed(events.select("revision", "received_at", "body"), "body", "_v")
    ptype = J.get_string(v, "$.payload_type")
    kind = F.lit(None).cast("string")
    for text, name in EVENT_KINDS.items():
        kind = F.when(ptype == F.lit(text), F.lit(name)).otherwise(kind)
    staged = parsed.select(
        "revision", "received_at", "body", "_v", ptype.alias("payload_type"), kind.alias("kind"),
        J.is_object(v).alias("_is_object"),
        J.get_string(v, "$.payload.profileId").alias("_profile"),
        J.get_string(v, "$.payload.subscriptionId").alias("_subscription"),
        J.get_string(v, "$.payload.transactionBatchId").alias("_batch"),
        J.get_string(v, "$.payload.connection_id").alias("_connection"),
        J.get_integer(v, "$.payload.snapshot_id").alias("_snapshot"),
        J.get_integer(v, "$.payload.dataset_id").alias("_dataset"),
        J.get_string(v, "$.metadata.timestamp").alias("_ts_text"),
        J.kind(v, "$.payload.quickSettings").alias("_qs_kind"),
        J.compact_at(F.col("body"), v, "$.payload.quickSettings").alias("_qs"),
    )
    k = F.col("kind")
    has_fields = (
        ((k == "subscription") & F.col("_profile").isNotNull() & F.col("_subscription").isNotNull())
        | ((k == "snapshot") & F.col("_connection").isNotNull() & F.col("_snapshot").isNotNull())
        | ((k == "connection") & F.col("_connection").isNotNull()))
    event_ts = instant_to_utc_ntz(F.col("_ts_text")).cast("timestamp")
    reason = (F.when(~F.col("_is_object"), F.lit("malformed"))
              .when(k.isNull(), F.lit("unknown_type"))
              .when(~F.coalesce(has_fields, F.lit(False)) | event_ts.isNull(), F.lit("missing_field")))
    return staged.select("*", event_ts.alias("event_ts"), reason.alias("reason"))


EVENT_COLUMNS = ["revision", "kind", "event_ts", "received_at", "profile_id", "subscription_id", "transaction_batch_id",
                 "connection_id", "snapshot_id", "dataset_id", "quick_settings"]


def events_with_payload(events: DataFrame) -> DataFrame:
    """Decoded events with ``payload``, the event text as the ledger stores it (ids in lower case).

    Of differing decodable bodies of a revision the one received first counts,
    of those received together the least text.
    """
    is_sub = F.col("kind") == "subscription"
    payload = F.col("body")
    for name in ("_profile", "_subscription", "_batch", "_connection"):
        payload = F.replace(payload, F.coalesce(F.col(name), F.lit("")), F.coalesce(lower_uuid(F.col(name)), F.lit("")))
    event = F.struct(
        "kind", "event_ts",
        F.when(is_sub, lower_uuid(F.col("_profile"))).alias("profile_id"),
        F.when(is_sub, lower_uuid(F.col("_subscription"))).alias("subscription_id"),
        F.when(is_sub, lower_uuid(F.col("_batch"))).alias("transaction_batch_id"),
        F.when(~is_sub, lower_uuid(F.col("_connection"))).alias("connection_id"),
        F.when(F.col("kind") == "snapshot", F.col("_snapshot")).alias("snapshot_id"),
        F.when(F.col("kind") == "snapshot", F.col("_dataset")).alias("dataset_id"),
        F.when(F.col("_qs_kind") != "VOID", F.col("_qs")).alias("quick_settings"),
        payload.alias("payload"))
    rows = _classified(events).select("revision", "received_at", event.alias("_event"),
                                      F.when(F.col("reason").isNull(), F.struct("received_at", "body")).alias("_order"))
    first = rows.groupBy("revision").agg(F.min("received_at").alias("received_at"),
                                         F.min_by("_event", "_order").alias("_event"))
    return first.where(F.col("_event").isNotNull()).select("revision", "received_at", "_event.*") \
        .select(*EVENT_COLUMNS, "payload")


def decode_events(events: DataFrame) -> DataFrame:
    """One typed row per revision that has at least one decodable row.

    Columns: revision, kind, event_ts, received_at (earliest receipt of the
    revision), profile_id, subscription_id, transaction_batch_id,
    connection_id, snapshot_id, dataset_id, quick_settings (compact JSON).
    """
    return events_with_payload(events).select(*EVENT_COLUMNS)


def decodable(events: DataFrame) -> DataFrame:
    """The rows that decode (revision, received_at, body)."""
    return J.keep_where(_classified(events), F.col("reason").isNull(), ["revision", "received_at", "body"])


def event_rejects(events: DataFrame) -> DataFrame:
    """Rows that do not decode, one per row, with the reason.

    reason: ``malformed`` (body not a JSON object), ``unknown_type``
    (payload_type missing or unknown) or ``missing_field``.
    """
    rows = _classified(events)
    return J.keep_where(rows, F.col("reason").isNotNull(), ["revision", "received_at", "reason", "payload_type"])
