WITH numbered AS (
    SELECT *, row_number() OVER in_feed AS place, lead(sent_at) OVER in_feed AS next_sent_at,
           row_number() OVER (PARTITION BY feed_id, outcome ORDER BY sent_at, delivery_id) AS alike
    FROM sends
    WHERE outcome IN ('confirmed', 'error')
    WINDOW in_feed AS (PARTITION BY feed_id ORDER BY sent_at, delivery_id)
)
SELECT arg_min(delivery_id, place) AS first_delivery_id, feed_id, count(*) AS errors,
       count(DISTINCT ticket_id) AS tickets, min(sent_at) AS started_at,
       max(sent_at) AS last_error_at, arg_max_null(next_sent_at, place) AS recovered_at
FROM numbered
WHERE outcome = 'error'
GROUP BY feed_id, place - alike
HAVING count(*) >= 3
