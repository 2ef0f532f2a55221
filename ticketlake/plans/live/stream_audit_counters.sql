SELECT feed_id, count(*) AS sent_attempts, count(*) FILTER (outcome = 'confirmed') AS confirmed,
       count(*) FILTER (outcome = 'error') AS errors,
       replace(strftime(min(sent_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS start_time,
       replace(strftime(greatest(max(sent_at), max(answered_at)), '%Y-%m-%dT%H:%M:%S.%f'),
               '.000000', '') AS last_update
FROM sends
GROUP BY feed_id
