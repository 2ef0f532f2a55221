WITH marked AS (
    SELECT client_id, msg_time, priority,
           msg_time > lag(msg_time) OVER (PARTITION BY client_id ORDER BY msg_time)
                      + INTERVAL 30 MINUTE AS after_gap
    FROM decoded_messages
    WHERE client_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY client_id ORDER BY msg_time) AS session
    FROM marked
)
SELECT client_id, min(msg_time) AS first_at, max(msg_time) AS last_at, count(*) AS messages,
       count(*) FILTER (priority = 'CRITIQUE') AS critical
FROM numbered
GROUP BY client_id, session
