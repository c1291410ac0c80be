-- Jobs queued at the latest time the queue history records.
WITH t AS (
  SELECT greatest(max(enqueued_at), max(started_at), max(finished_at)) AS t FROM queue_jobs
)
SELECT count(*) AS n_queued
FROM queue_jobs
WHERE enqueued_at <= (SELECT t FROM t) AND (started_at IS NULL OR started_at > (SELECT t FROM t))
