-- Revisions received more than once.
SELECT revision, count(*) AS n_copies, min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT body) = 1 AS same_body
FROM delivery_events GROUP BY revision HAVING count(*) > 1
