SELECT feed_id, count(*) AS sent_attempts,
       count(*) FILTER (outcome = 'confirmed') AS confirmed,
       count(*) FILTER (outcome = 'error') AS errors,
       count(*) FILTER (outcome NOT IN ('confirmed', 'error')) AS pending,
       replace(strftime(min(sent_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS start_time
FROM sends
GROUP BY feed_id
