SELECT date_trunc('hour', coalesce(created_at, msg_time)) AS hour_start, support_team,
       count(*) AS messages, count(*) FILTER (priority = 'CRITIQUE') AS critical
FROM decoded_messages
GROUP BY ALL
