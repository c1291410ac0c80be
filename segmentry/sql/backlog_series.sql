-- Queue size on every five-minute grid point of the enqueue span.
WITH b AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, min(enqueued_at)::TIMESTAMP) AS lo,
         time_bucket(INTERVAL 5 MINUTE, max(enqueued_at)::TIMESTAMP) AS hi
  FROM queue_jobs
), g AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS ts FROM b
)
SELECT g.ts,
       (SELECT count(*) FROM queue_jobs q
        WHERE q.enqueued_at::TIMESTAMP <= g.ts
          AND (q.started_at IS NULL OR q.started_at::TIMESTAMP > g.ts)) AS size
FROM g
