WITH totals AS (
    SELECT delivery_id, feed_id, run_id, outcome,
           count(*) OVER so_far AS sent_attempts,
           count(*) FILTER (outcome = 'confirmed') OVER so_far AS confirmed,
           count(*) FILTER (outcome = 'error') OVER so_far AS errors,
           replace(strftime(sent_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS last_update,
           row_number() OVER (PARTITION BY run_id ORDER BY sent_at DESC, delivery_id DESC) AS from_end
    FROM sends
    WINDOW so_far AS (PARTITION BY feed_id ORDER BY sent_at, delivery_id)
)
SELECT delivery_id, reason, feed_id, run_id, sent_attempts, confirmed, errors, last_update
FROM (
    SELECT *, 'periodic' AS reason FROM totals WHERE outcome = 'confirmed' AND confirmed % 10 = 0
    UNION ALL
    SELECT *, 'run_end' FROM totals
    WHERE from_end = 1 AND run_id IN (SELECT run_id FROM publisher_runs WHERE end_reason = 'stopped')
)
