"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement reads the service tables as views named like the tables and
is kept beside the library as ``segmentry/sql/<query>.sql``; tests compare
the Spark query with it. Only queries whose result SQL can state exactly have
a statement here.
"""

from __future__ import annotations

from importlib import resources

_UUID = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_INSTANT = ("[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?([Zz]|[+-][0-9]{2}:[0-9]{2})")

# Decoded events: one row per revision with a decodable row (earliest such row).
DECODED_EVENTS_CTE = f"""
ev_rows AS (
  SELECT revision, received_at, CASE WHEN json_valid(body) THEN body END AS jb
  FROM delivery_events
), ev_obj AS (
  SELECT revision, received_at, CASE WHEN json_type(jb) = 'OBJECT' THEN jb END AS body, json_type(jb) = 'OBJECT' AS is_obj
  FROM ev_rows
), ev_typed AS (
  SELECT revision, received_at,
    CASE WHEN is_obj AND json_type(body, '$.payload_type') = 'VARCHAR'
         THEN json_extract_string(body, '$.payload_type') END AS ptype,
    CASE WHEN is_obj AND json_type(body, '$.payload.profileId') = 'VARCHAR'
         THEN json_extract_string(body, '$.payload.profileId') END AS p_profile,
    CASE WHEN is_obj AND json_type(body, '$.payload.subscriptionId') = 'VARCHAR'
         THEN json_extract_string(body, '$.payload.subscriptionId') END AS p_sub,
    CASE WHEN is_obj AND json_type(body, '$.payload.transactionBatchId') = 'VARCHAR'
         THEN json_extract_string(body, '$.payload.transactionBatchId') END AS p_batch,
    CASE WHEN is_obj AND json_type(body, '$.payload.connection_id') = 'VARCHAR'
         THEN json_extract_string(body, '$.payload.connection_id') END AS p_conn,
    CASE WHEN is_obj AND json_type(body, '$.payload.snapshot_id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(body, '$.payload.snapshot_id') AS BIGINT) END AS p_snap,
    CASE WHEN is_obj AND json_type(body, '$.payload.dataset_id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(body, '$.payload.dataset_id') AS BIGINT) END AS p_dataset,
    CASE WHEN is_obj AND json_type(body, '$.metadata.timestamp') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(body, '$.metadata.timestamp'), '{_INSTANT}')
         THEN TRY_CAST(json_extract_string(body, '$.metadata.timestamp') AS TIMESTAMPTZ) END AS event_ts,
    CASE WHEN is_obj AND json_type(body, '$.payload.quickSettings') <> 'NULL'
         THEN CAST(json_extract(body, '$.payload.quickSettings') AS VARCHAR) END AS qs
  FROM ev_obj
), ev_kind AS (
  SELECT *, CASE ptype WHEN 'PerformDelivery' THEN 'subscription' WHEN 'snapshot-appended' THEN 'snapshot'
                       WHEN 'connection-created' THEN 'connection' END AS kind
  FROM ev_typed
), ev_good AS (
  SELECT *, row_number() OVER (PARTITION BY revision ORDER BY received_at, kind) AS n
  FROM ev_kind
  WHERE event_ts IS NOT NULL AND (
        (kind = 'subscription' AND p_profile IS NOT NULL AND p_sub IS NOT NULL)
     OR (kind = 'snapshot' AND p_conn IS NOT NULL AND p_snap IS NOT NULL)
     OR (kind = 'connection' AND p_conn IS NOT NULL))
), decoded AS (
  SELECT g.revision, g.kind, g.event_ts, f.received_at,
    CASE WHEN kind = 'subscription' THEN CASE WHEN regexp_full_match(p_profile, '{_UUID}') THEN lower(p_profile) ELSE p_profile END END AS profile_id,
    CASE WHEN kind = 'subscription' THEN CASE WHEN regexp_full_match(p_sub, '{_UUID}') THEN lower(p_sub) ELSE p_sub END END AS subscription_id,
    CASE WHEN kind = 'subscription' THEN CASE WHEN regexp_full_match(p_batch, '{_UUID}') THEN lower(p_batch) ELSE p_batch END END AS transaction_batch_id,
    CASE WHEN kind <> 'subscription' THEN CASE WHEN regexp_full_match(p_conn, '{_UUID}') THEN lower(p_conn) ELSE p_conn END END AS connection_id,
    CASE WHEN kind = 'snapshot' THEN p_snap END AS snapshot_id,
    CASE WHEN kind = 'snapshot' THEN p_dataset END AS dataset_id,
    qs AS quick_settings
  FROM ev_good g JOIN (SELECT revision, min(received_at) AS received_at FROM delivery_events GROUP BY revision) f
       USING (revision)
  WHERE g.n = 1
)"""

# Connections with their quick settings decoded (valid flag and history switch).
CONNECTIONS_CTE = """
conn_json AS (
  SELECT *, CASE WHEN json_valid(quick_settings) THEN quick_settings END AS qj FROM connections
), conn AS (
  SELECT lower(connection_id) AS cid, connection_id, profile_id, dataset_id, quick_settings,
    quick_settings IS NULL OR coalesce(json_type(qj) = 'OBJECT'
      AND coalesce(json_type(qj, '$.audience_id') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(qj, '$.audience_name') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(qj, '$.historical_data_enabled') IN ('BOOLEAN', 'NULL'), true), false)
      AS qs_valid,
    CASE WHEN json_type(qj, '$.historical_data_enabled') = 'BOOLEAN'
         THEN CAST(json_extract(qj, '$.historical_data_enabled') AS BOOLEAN) ELSE false END AS qs_history,
    qj
  FROM conn_json
)"""

# Subscription events and connection events whose connection exists.
PLANNED_CTE = """
planned AS (
  SELECT d.*, c.dataset_id AS c_dataset, c.qs_valid, c.qs_history
  FROM decoded d LEFT JOIN conn c ON lower(d.connection_id) = c.cid
  WHERE d.kind = 'subscription' OR c.cid IS NOT NULL
)"""

DECODE_EVENTS_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT * FROM decoded
"""

ATTACH_CONNECTIONS_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {CONNECTIONS_CTE}
SELECT d.revision, d.kind, d.connection_id, c.cid IS NOT NULL AS matched, c.profile_id, c.dataset_id,
       c.quick_settings
FROM decoded d LEFT JOIN conn c ON lower(d.connection_id) = c.cid
WHERE d.kind IN ('snapshot', 'connection')
"""

PLAN_FILE_JOBS_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {CONNECTIONS_CTE}, {PLANNED_CTE},
jobs AS (
  SELECT p.revision, p.kind, r.file, CAST(NULL AS BIGINT) AS snapshot_id
  FROM planned p
  JOIN (SELECT DISTINCT revision, file, size_bytes, listed_at FROM file_listings
        WHERE listing_kind = 'revision') r USING (revision)
  WHERE p.kind = 'subscription'
  UNION ALL
  SELECT p.revision, p.kind, s.file, s.snapshot_id
  FROM planned p
  JOIN (SELECT DISTINCT snapshot_id, file FROM file_listings WHERE listing_kind = 'dataset') s USING (snapshot_id)
  WHERE p.kind = 'snapshot'
)
SELECT revision, kind, file, snapshot_id,
       CAST(row_number() OVER (PARTITION BY revision, file ORDER BY snapshot_id) AS INTEGER) AS occurrence
FROM jobs
"""

BACKFILL_CTE = """
backfill AS (
  SELECT DISTINCT p.revision, p.connection_id, p.c_dataset AS dataset_id, l.snapshot_id, l.file
  FROM planned p
  JOIN file_listings l ON l.listing_kind = 'dataset' AND l.dataset_id = p.c_dataset AND l.listed_at < p.event_ts
  WHERE p.kind = 'connection' AND p.qs_valid AND p.qs_history
)"""

PLAN_BACKFILL_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {CONNECTIONS_CTE}, {PLANNED_CTE}, {BACKFILL_CTE}
SELECT * FROM backfill
"""

BACKFILL_VOLUME_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {CONNECTIONS_CTE}, {PLANNED_CTE},
files AS (
  SELECT p.revision, p.connection_id, l.snapshot_id, l.file, max(l.size_bytes) AS size
  FROM planned p
  JOIN file_listings l ON l.listing_kind = 'dataset' AND l.dataset_id = p.c_dataset AND l.listed_at < p.event_ts
  WHERE p.kind = 'connection' AND p.qs_valid AND p.qs_history
  GROUP BY ALL
)
SELECT revision, connection_id, count(*) AS n_files, count(DISTINCT snapshot_id) AS n_snapshots,
       sum(size) AS total_bytes
FROM files GROUP BY ALL
"""

SUBSCRIPTION_DAILY_VOLUME_SQL = f"""
WITH {DECODED_EVENTS_CTE},
rev AS (
  SELECT revision, count(*) AS n, sum(size_bytes) AS b
  FROM (SELECT DISTINCT revision, file, size_bytes, listed_at FROM file_listings WHERE listing_kind = 'revision')
  GROUP BY revision
)
SELECT d.subscription_id, CAST(timezone('UTC', d.event_ts) AS DATE) AS day, count(*) AS n_events,
       coalesce(sum(r.n), 0) AS n_files, coalesce(sum(r.b), 0) AS total_bytes
FROM decoded d LEFT JOIN rev r USING (revision)
WHERE d.kind = 'subscription'
GROUP BY ALL
"""

QUICK_SETTINGS_SQL = f"""
WITH {CONNECTIONS_CTE}
SELECT connection_id,
       CASE WHEN qs_valid AND json_type(qj, '$.audience_id') = 'VARCHAR'
            THEN json_extract_string(qj, '$.audience_id') END AS audience_id,
       CASE WHEN qs_valid AND json_type(qj, '$.audience_name') = 'VARCHAR'
            THEN json_extract_string(qj, '$.audience_name') END AS audience_name,
       qs_valid AND qs_history AS historical_data_enabled,
       CASE WHEN NOT qs_valid THEN 'invalid_quick_settings' END AS error
FROM conn
"""

# Planned events with settings key and the quick settings that apply.
KEYED_CTE = """
keyed AS (
  SELECT p.revision, p.kind, p.event_ts, p.subscription_id, p.connection_id,
    CASE WHEN p.kind = 'subscription' THEN p.profile_id ELSE c.profile_id END AS profile_id,
    CASE WHEN p.kind = 'subscription'
         THEN 'profile_' || p.profile_id || ':subscription_' || p.subscription_id
         ELSE 'profile_' || c.profile_id || ':connection_' || p.connection_id END AS settings_id,
    CASE WHEN p.kind = 'subscription' THEN p.quick_settings ELSE c.quick_settings END AS qs_text
  FROM planned p LEFT JOIN conn c ON lower(p.connection_id) = c.cid
), keyed_qs AS (
  SELECT *, CASE WHEN json_valid(qs_text) THEN qs_text END AS qj FROM keyed
), keyed_dec AS (
  SELECT *,
    qs_text IS NULL OR coalesce(json_type(qj) = 'OBJECT'
      AND coalesce(json_type(qj, '$.audience_id') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(qj, '$.audience_name') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(qj, '$.historical_data_enabled') IN ('BOOLEAN', 'NULL'), true), false) AS valid,
    CASE WHEN json_type(qj, '$.audience_id') = 'VARCHAR' THEN json_extract_string(qj, '$.audience_id') END AS q_audience,
    CASE WHEN json_type(qj, '$.audience_name') = 'VARCHAR' THEN json_extract_string(qj, '$.audience_name') END AS q_name
  FROM keyed_qs
)"""

RESOLVED_CTE = f"""
{DECODED_EVENTS_CTE}, {CONNECTIONS_CTE}, {PLANNED_CTE}, {KEYED_CTE},
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settings_id ORDER BY revision) AS n FROM keyed_dec)
  WHERE n = 1
), known AS (
  SELECT DISTINCT a.id FROM (SELECT unnest(audiences) AS a FROM ad_accounts) WHERE a.id IS NOT NULL
), decided AS (
  SELECT f.settings_id, f.revision AS first_revision, f.profile_id,
    CASE WHEN NOT f.valid THEN 'invalid_quick_settings' WHEN p.id IS NULL THEN 'missing_profile' END AS error,
    CASE WHEN NOT f.valid OR p.id IS NULL THEN NULL
         WHEN s.id IS NOT NULL THEN 'stored' WHEN p.audience_id IS NOT NULL THEN 'profile'
         WHEN f.valid AND f.q_audience IS NOT NULL THEN 'quick_settings' ELSE 'create' END AS source,
    s.audience_id AS s_audience, p.audience_id AS p_audience, f.q_audience, f.q_name, f.kind,
    f.subscription_id, f.connection_id
  FROM first f LEFT JOIN profiles p ON p.id = f.profile_id LEFT JOIN audience_settings s ON s.id = f.settings_id
), chosen AS (
  SELECT *, CASE source WHEN 'stored' THEN s_audience WHEN 'profile' THEN p_audience
                        WHEN 'quick_settings' THEN q_audience END AS audience_id
  FROM decided
), resolved AS (
  SELECT settings_id, first_revision, profile_id, source, c.audience_id,
         CASE WHEN source = 'create' THEN coalesce(q_name,
              CASE WHEN kind = 'subscription' THEN 'Subscription ' || subscription_id || ' Audience'
                   ELSE 'Connection ' || connection_id || ' Audience' END) END AS audience_name,
         CASE WHEN error IS NOT NULL THEN error
              WHEN c.audience_id IS NOT NULL AND k.id IS NULL THEN 'unknown_audience' ELSE 'ok' END AS status
  FROM chosen c LEFT JOIN known k ON k.id = c.audience_id
)"""

RESOLVE_AUDIENCES_SQL = f"""
WITH {RESOLVED_CTE}
SELECT * FROM resolved
"""

# The latest time any of the ledger, the event log or the settings records.
LEDGER_NOW_CTE = """
ledger_now AS (
  SELECT greatest(
    (SELECT greatest(max(created_at), max(updated_at)) FROM commands),
    (SELECT max(received_at) FROM delivery_events),
    (SELECT greatest(max(created_at), max(updated_at)) FROM audience_settings)) AS now
)"""

UPSERT_SETTINGS_SQL = f"""
WITH {RESOLVED_CTE}, {LEDGER_NOW_CTE},
ch AS (
  SELECT settings_id AS id, audience_id FROM resolved
  WHERE status = 'ok' AND source IN ('profile', 'quick_settings')
)
SELECT coalesce(s.id, ch.id) AS id,
       CASE WHEN ch.id IS NOT NULL THEN ch.audience_id ELSE s.audience_id END AS audience_id,
       CASE WHEN s.created_at IS NOT NULL THEN s.created_at ELSE (SELECT now FROM ledger_now) END AS created_at,
       CASE WHEN ch.id IS NOT NULL THEN (SELECT now FROM ledger_now) ELSE s.updated_at END AS updated_at
FROM audience_settings s FULL OUTER JOIN ch ON s.id = ch.id
"""

COMMAND_MANIFEST_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {CONNECTIONS_CTE}, {PLANNED_CTE}, {BACKFILL_CTE}, {KEYED_CTE},
jobs AS (
  SELECT p.revision, r.file
  FROM planned p
  JOIN (SELECT DISTINCT revision, file, size_bytes, listed_at FROM file_listings
        WHERE listing_kind = 'revision') r USING (revision)
  WHERE p.kind = 'subscription'
  UNION ALL
  SELECT p.revision, s.file
  FROM planned p
  JOIN (SELECT DISTINCT snapshot_id, file FROM file_listings WHERE listing_kind = 'dataset') s USING (snapshot_id)
  WHERE p.kind = 'snapshot'
  UNION ALL
  SELECT revision, file FROM backfill
), per AS (
  SELECT revision, count(*) AS n_jobs, list_sort(list(DISTINCT file)) AS files FROM jobs GROUP BY revision
), ev AS (
  SELECT k.revision, k.settings_id FROM keyed_dec k JOIN planned p USING (revision)
  WHERE p.kind IN ('subscription', 'snapshot') OR (p.kind = 'connection' AND p.qs_valid AND p.qs_history)
)
SELECT ev.revision AS event_revision, ev.settings_id,
       map_from_entries(list_transform(coalesce(per.files, []), lambda f: struct_pack(k := f, v := 'pending'))) AS files,
       coalesce(per.n_jobs, 0) AS n_jobs
FROM ev LEFT JOIN per USING (revision)
"""

JOB_CONTEXT_SQL = """
WITH jobs AS (
  SELECT id,
         CASE WHEN json_type(payload, '$.event_revision') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(payload, '$.event_revision') AS BIGINT)
              WHEN json_type(payload, '$.event_revision') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(payload, '$.event_revision'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(payload, '$.event_revision') AS BIGINT) END AS revision,
         CASE WHEN json_type(payload, '$.file') = 'VARCHAR' THEN json_extract_string(payload, '$.file') END AS file,
         CASE WHEN json_type(payload, '$.snapshot_id') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(payload, '$.snapshot_id') AS BIGINT) END AS snapshot_id
  FROM queue_jobs
), cmd AS (
  SELECT event_revision, settings_id,
         CASE WHEN json_type(payload, '$.payload_type') = 'VARCHAR' THEN json_extract_string(payload, '$.payload_type') END AS kind,
         CASE WHEN json_type(payload, '$.payload.profileId') = 'VARCHAR' THEN json_extract_string(payload, '$.payload.profileId') END AS p_profile,
         CASE WHEN json_type(payload, '$.payload.connection_id') = 'VARCHAR' THEN json_extract_string(payload, '$.payload.connection_id') END AS p_conn
  FROM commands
), j AS (
  SELECT jobs.*, cmd.event_revision, cmd.settings_id, cmd.kind, c.connection_id AS cid, s.id AS sid,
         s.audience_id,
         CASE WHEN cmd.kind = 'PerformDelivery' THEN cmd.p_profile ELSE c.profile_id END AS profile
  FROM jobs LEFT JOIN cmd ON cmd.event_revision = jobs.revision
  LEFT JOIN connections c ON lower(c.connection_id) = lower(cmd.p_conn)
  LEFT JOIN audience_settings s ON s.id = cmd.settings_id
)
SELECT j.id, j.revision, j.file, j.snapshot_id, j.kind, p.id AS profile_id, j.audience_id,
  CASE WHEN j.event_revision IS NULL THEN 'no_command'
       WHEN j.kind IN ('snapshot-appended', 'connection-created') AND j.cid IS NULL THEN 'no_connection'
       WHEN j.sid IS NULL THEN 'no_settings'
       WHEN p.id IS NULL THEN 'no_profile'
       WHEN j.kind IN ('snapshot-appended', 'connection-created') AND j.snapshot_id IS NULL THEN 'no_snapshot_id'
  END AS failure_reason
FROM j LEFT JOIN profiles p ON p.id = j.profile
"""

LATE_EVENTS_SQL = f"""
WITH {DECODED_EVENTS_CTE},
ordered AS (
  SELECT revision, event_ts, received_at,
         min(received_at) OVER (ORDER BY revision DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later
  FROM decoded
)
SELECT revision, event_ts, received_at, (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS delay_s,
       coalesce(later < received_at, false) AS out_of_order
FROM ordered
WHERE (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 > 3600 OR coalesce(later < received_at, false)
"""

_QUEUE_T = "SELECT greatest(max(enqueued_at), max(started_at), max(finished_at)) AS t FROM queue_jobs"
_QUEUED = f"""
q AS (
  SELECT CASE WHEN json_type(payload, '$.event_revision') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(payload, '$.event_revision') AS BIGINT)
              WHEN json_type(payload, '$.event_revision') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(payload, '$.event_revision'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(payload, '$.event_revision') AS BIGINT) END AS revision
  FROM queue_jobs
  WHERE enqueued_at <= ({_QUEUE_T}) AND (started_at IS NULL OR started_at > ({_QUEUE_T}))
), c AS (
  SELECT event_revision, json_extract_string(payload, '$.payload_type') AS ptype,
         CASE WHEN json_type(payload, '$.payload.subscriptionId') = 'VARCHAR'
              THEN json_extract_string(payload, '$.payload.subscriptionId') END AS sub,
         CASE WHEN json_type(payload, '$.payload.connection_id') = 'VARCHAR'
              THEN json_extract_string(payload, '$.payload.connection_id') END AS conn
  FROM commands
), points AS (
  SELECT 'QueueSize' AS name, CAST(NULL AS VARCHAR) AS dimension_name, CAST(NULL AS VARCHAR) AS dimension_value,
         CAST(count(*) AS DOUBLE) AS value FROM q
  UNION ALL
  SELECT 'LegacyDeliveryQueueSize', 'SubscriptionId', c.sub, CAST(count(*) AS DOUBLE)
  FROM q JOIN c ON c.event_revision = q.revision WHERE c.ptype = 'PerformDelivery' GROUP BY c.sub
  UNION ALL
  SELECT 'DeliveryQueueSize', 'ConnectionId', c.conn, CAST(count(*) AS DOUBLE)
  FROM q JOIN c ON c.event_revision = q.revision WHERE c.ptype = 'snapshot-appended' GROUP BY c.conn
)"""

BACKLOG_METRICS_SQL = f"""
WITH {_QUEUED}
SELECT name, 'production' AS stage, dimension_name, dimension_value, value, 'Count' AS unit,
       ({_QUEUE_T}) AS ts
FROM points
"""

EXPORT_METRICS_SQL = f"""
WITH {_QUEUED}
SELECT name, 'production' AS stage, dimension_name, dimension_value, value, 'Count' AS unit,
       ({_QUEUE_T}) AS ts,
       CAST((row_number() OVER (ORDER BY name, dimension_value NULLS FIRST) - 1) // 1000 AS INTEGER) AS chunk_no
FROM points
"""

_COMPOSED = {
    "backlog_metrics": BACKLOG_METRICS_SQL,
    "export_metrics": EXPORT_METRICS_SQL,
    "command_manifest": COMMAND_MANIFEST_SQL,
    "attach_connections": ATTACH_CONNECTIONS_SQL,
    "plan_file_jobs": PLAN_FILE_JOBS_SQL,
    "plan_backfill": PLAN_BACKFILL_SQL,
    "quick_settings": QUICK_SETTINGS_SQL,
}


def all_sql() -> dict[str, str]:
    """Query name -> SQL text, for every statement shipped with the library."""
    folder = resources.files("segmentry") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    out.update(_COMPOSED)
    return dict(sorted(out.items()))
