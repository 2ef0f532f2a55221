SELECT support_team,
       time_bucket(INTERVAL 10 MINUTE, msg_time) - to_minutes(minutes_back) AS window_start,
       window_start + INTERVAL 30 MINUTE AS window_end,
       count(*) AS messages, count(*) FILTER (priority = 'CRITIQUE') AS critical
FROM (SELECT *, unnest([0, 10, 20]) AS minutes_back FROM decoded_messages)
GROUP BY support_team, window_start
HAVING critical >= 3 AND 3 * critical >= messages
