SELECT feed_id,
       coalesce(sent_attempts, 0) + published AS sent_attempts,
       coalesce(confirmed, 0) + published AS confirmed,
       coalesce(errors, 0) AS errors,
       published,
       CASE WHEN is_object THEN start_time ELSE '2025-04-14T00:00:00' END AS start_time
FROM (SELECT feed_id, count(*) AS published FROM outbox_entries GROUP BY feed_id)
LEFT JOIN (SELECT * FROM parsed_saves WHERE is_latest) USING (feed_id)
