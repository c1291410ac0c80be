-- Event rows that do not decode, with the reason.
WITH r AS (
  SELECT revision, received_at, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
                                     THEN body END AS b
  FROM delivery_events
), t AS (
  SELECT revision, received_at, b,
         CASE WHEN json_type(b, '$.payload_type') = 'VARCHAR' THEN json_extract_string(b, '$.payload_type') END AS payload_type
  FROM r
), k AS (
  SELECT *, CASE payload_type WHEN 'PerformDelivery' THEN 'subscription' WHEN 'snapshot-appended' THEN 'snapshot'
                              WHEN 'connection-created' THEN 'connection' END AS kind,
         json_type(b, '$.metadata.timestamp') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(b, '$.metadata.timestamp'),
                                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?([Zz]|[+-][0-9]{2}:[0-9]{2})')
           AND TRY_CAST(json_extract_string(b, '$.metadata.timestamp') AS TIMESTAMPTZ) IS NOT NULL AS ts_ok,
         json_type(b, '$.payload.profileId') = 'VARCHAR' AS has_profile,
         json_type(b, '$.payload.subscriptionId') = 'VARCHAR' AS has_sub,
         json_type(b, '$.payload.connection_id') = 'VARCHAR' AS has_conn,
         json_type(b, '$.payload.snapshot_id') IN ('BIGINT', 'UBIGINT') AS has_snap
  FROM t
)
SELECT revision, received_at,
       CASE WHEN b IS NULL THEN 'malformed' WHEN kind IS NULL THEN 'unknown_type' ELSE 'missing_field' END AS reason,
       payload_type
FROM k
WHERE b IS NULL OR kind IS NULL OR NOT coalesce(ts_ok, false) OR NOT coalesce(
      (kind = 'subscription' AND has_profile AND has_sub) OR (kind = 'snapshot' AND has_conn AND has_snap)
      OR (kind = 'connection' AND has_conn), false)
