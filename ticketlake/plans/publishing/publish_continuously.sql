SELECT feed_id, count(*) AS sent_attempts, count(*) AS confirmed, 0::BIGINT AS errors,
       count(*) AS published
FROM outbox_entries
GROUP BY feed_id
