-- Out-of-control monitor over each trailing hour of the five-minute queue-size series.
WITH b AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, min(enqueued_at)::TIMESTAMP) AS lo,
         time_bucket(INTERVAL 5 MINUTE, max(enqueued_at)::TIMESTAMP) AS hi
  FROM queue_jobs
), g AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS ts FROM b
), s AS (
  SELECT g.ts,
         (SELECT count(*) FROM queue_jobs q
          WHERE q.enqueued_at::TIMESTAMP <= g.ts
            AND (q.started_at IS NULL OR q.started_at::TIMESTAMP > g.ts)) AS size
  FROM g
), d AS (
  SELECT ts, size, size - lag(size) OVER (ORDER BY ts) AS d, row_number() OVER (ORDER BY ts) AS i FROM s
), w AS (
  SELECT ts, i, min(d) OVER (ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS min_d,
         min(size) OVER (ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS min_size
  FROM d
)
SELECT ts, min_d > 0 AS growing, min_d = 0 AS not_changing, min_size > 0 AS not_empty,
       (min_d > 0) OR (min_size > 0 AND min_d = 0) AS out_of_control
FROM w WHERE i > 12
