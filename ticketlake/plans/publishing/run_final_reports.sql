WITH own AS (
    SELECT run_id, r.feed_id, started_at,
           count(delivery_id) AS run_sent,
           count(*) FILTER (outcome = 'confirmed') AS run_confirmed,
           count(*) FILTER (outcome = 'error') AS run_errors
    FROM publisher_runs r
    LEFT JOIN sends USING (run_id)
    GROUP BY ALL
)
SELECT run_id, feed_id, run_sent, run_confirmed, run_errors,
       (sum(run_sent) OVER so_far)::BIGINT AS sent_attempts,
       (sum(run_confirmed) OVER so_far)::BIGINT AS confirmed,
       (sum(run_errors) OVER so_far)::BIGINT AS errors,
       replace(strftime(min(started_at) OVER so_far, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           AS start_time
FROM own
WINDOW so_far AS (PARTITION BY feed_id ORDER BY started_at, run_id)
